import pytest

from aerosent.plans import ingest as jobs
from tests.oracle import assert_same, duck

CASES = [
    (jobs.explode_listing, jobs.EXPLODE_LISTING_SQL),
    (jobs.listing_rejects, jobs.LISTING_REJECTS_SQL),
    (jobs.page_status_summary, jobs.PAGE_STATUS_SUMMARY_SQL),
    (jobs.tag_airline, jobs.TAG_AIRLINE_SQL),
    (jobs.dedupe_comments, jobs.DEDUPE_COMMENTS_SQL),
    (jobs.clean_comments, jobs.CLEAN_COMMENTS_SQL),
    (jobs.repeat_sightings, jobs.REPEAT_SIGHTINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_ingest_matches_sql(spark, which, job, sql, tables_dir, odd_dir):
    d = tables_dir if which == "sf0.01" else odd_dir
    assert_same(job(spark, d), duck(d), sql, job.__name__)


MESSAGE_CASES = [
    (jobs.decode_comment_messages, jobs.DECODE_COMMENT_MESSAGES_SQL),
    (jobs.message_rejects, jobs.MESSAGE_REJECTS_SQL),
    (jobs.merge_comments_into_table, jobs.MERGE_COMMENTS_INTO_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", MESSAGE_CASES, ids=[c[0].__name__ for c in MESSAGE_CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_messages_match_sql(spark, which, job, sql, tables_dir, odd_dir):
    d = tables_dir if which == "sf0.01" else odd_dir
    assert_same(job(spark, d), duck(d), sql, job.__name__)


def test_decoded_and_rejects_cover_every_record(spark, odd_dir):
    n_all = spark.read.parquet(f"{odd_dir}/comment_messages.parquet").count()
    n_ok = jobs.decode_comment_messages(spark, odd_dir).count()
    n_bad = jobs.message_rejects(spark, odd_dir).count()
    assert n_ok + n_bad == n_all


def test_merge_is_idempotent(spark, tables_dir, scratch):
    merged = jobs.merge_comments_into_table(spark, tables_dir, target=f"{scratch}/merged")
    n = merged.count()
    assert jobs.merge_comments_into_table(spark, tables_dir, target=f"{scratch}/merged").count() == n
    assert merged.select("id").distinct().count() == merged.count()
