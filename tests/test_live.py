from functools import partial

import pytest

from aerosent.plans import live as jobs
from tests.oracle import assert_same, duck, norm

CASES = [
    (partial(jobs.filter_comments, airline="NimbusAirways", sentiment="negative"), jobs.FILTER_COMMENTS_SQL),
    (jobs.bucket_counts, jobs.BUCKET_COUNTS_SQL),
    (partial(jobs.airline_bucket_counts, airline="NimbusAirways"), jobs.AIRLINE_BUCKET_COUNTS_SQL),
    (jobs.airline_hourly_counts, jobs.AIRLINE_HOURLY_COUNTS_SQL),
    (jobs.bucket_scores, jobs.BUCKET_SCORES_SQL),
    (jobs.latest_buckets, jobs.LATEST_BUCKETS_SQL),
    (jobs.keep_latest_buckets, jobs.KEEP_LATEST_BUCKETS_SQL),
    (jobs.densify_series, jobs.DENSIFY_SERIES_SQL),
    (jobs.collect_series, jobs.COLLECT_SERIES_SQL),
    (jobs.sentiment_trend, jobs.SENTIMENT_TREND_SQL),
    (partial(jobs.airline_trend, airline="NimbusAirways"), jobs.AIRLINE_TREND_SQL),
    (jobs.all_airline_trends, jobs.ALL_AIRLINE_TRENDS_SQL),
    (jobs.score_trend, jobs.SCORE_TREND_SQL),
    (jobs.latest_comments, jobs.LATEST_COMMENTS_SQL),
    (jobs.latest_comments_by_airline, jobs.LATEST_COMMENTS_BY_AIRLINE_SQL),
    (jobs.live_airline_scores, jobs.LIVE_AIRLINE_SCORES_SQL),
    (jobs.assign_ids, jobs.ASSIGN_IDS_SQL),
    (jobs.lateness_profile, jobs.LATENESS_PROFILE_SQL),
    (jobs.hourly_score_trend, jobs.HOURLY_SCORE_TREND_SQL),
    (jobs.find_sentiment_incidents, jobs.FIND_SENTIMENT_INCIDENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[getattr(c[0], "func", c[0]).__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_live_matches_sql(spark, which, job, sql, tables_dir, odd_dir):
    d = tables_dir if which == "sf0.01" else odd_dir
    assert_same(job(spark, d), duck(d), sql, "live job")


def test_lateness_quantiles_within_rank_error(spark, tables_dir):
    con = duck(tables_dir)
    values = sorted(r[1] for r in con.execute(
        "SELECT airline, lateness FROM (" + jobs._LATENESS_SQL + ")").fetchall())
    n = len(values)
    got = {r.q: r.lateness_seconds for r in jobs.approx_lateness_quantiles(spark, tables_dir).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for q, v in got.items():
        lo = values[max(0, int(q * n - 0.01 * n) - 1)]
        hi = values[min(n - 1, int(q * n + 0.01 * n))]
        assert lo <= v <= hi, (q, v, lo, hi)
