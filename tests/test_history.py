import pytest

from aerosent.plans import history as jobs
from tests.oracle import assert_same, duck

CASES = [
    (jobs.normalize_posts, jobs.NORMALIZE_POSTS_SQL),
    (jobs.sentiment_counts, jobs.SENTIMENT_COUNTS_SQL),
    (jobs.airline_scores, jobs.AIRLINE_SCORES_SQL),
    (jobs.reason_counts, jobs.REASON_COUNTS_SQL),
    (jobs.negative_reason_counts, jobs.NEGATIVE_REASON_COUNTS_SQL),
    (jobs.sentiment_totals, jobs.SENTIMENT_TOTALS_SQL),
    (jobs.airline_rankings, jobs.AIRLINE_RANKINGS_SQL),
    (jobs.reason_ranking, jobs.REASON_RANKING_SQL),
    (jobs.sentiment_drilldown, jobs.SENTIMENT_DRILLDOWN_SQL),
    (jobs.negative_reasons_by_airline, jobs.NEGATIVE_REASONS_BY_AIRLINE_SQL),
    (jobs.nested_reasons_by_airline, jobs.NESTED_REASONS_BY_AIRLINE_SQL),
    (jobs.prepare_training, jobs.PREPARE_TRAINING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_history_matches_sql(spark, which, job, sql, tables_dir, odd_dir):
    d = tables_dir if which == "sf0.01" else odd_dir
    assert_same(job(spark, d), duck(d), sql, job.__name__)


def test_scores_lie_in_unit_interval(spark, odd_dir):
    rows = jobs.airline_scores(spark, odd_dir).collect()
    assert all(r.avg_score is None or 0.0 <= r.avg_score <= 1.0 for r in rows)


def test_totals_equal_column_sums(spark, odd_dir):
    tot = jobs.sentiment_totals(spark, odd_dir).collect()
    assert len(tot) == 1
    counts = jobs.sentiment_counts(spark, odd_dir).collect()
    assert tot[0].positive == sum(r.total_positive for r in counts)
    assert tot[0].negative == sum(r.total_negative for r in counts)
