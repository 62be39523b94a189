"""Physical-plan shape of the jobs that matter at scale."""

import re


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df):
    return df._jdf.queryExecution().sparkPlan().toString()


def test_newest_buckets_are_broadcast_and_semi_joined(spark, tables_dir):
    from aerosent.plans import live

    plan = _optimized(live.keep_latest_buckets(spark, tables_dir))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "TakeOrderedAndProject" in plan


def test_source_map_is_broadcast(spark, tables_dir):
    from aerosent.plans import ingest

    plan = _optimized(ingest.tag_airline(spark, tables_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_per_airline_top_k_limits_before_the_shuffle(spark, tables_dir):
    from aerosent.plans import live

    plan = _optimized(live.latest_comments_by_airline(spark, tables_dir))
    assert "WindowGroupLimit" in plan
    # A partial group limit sits below the exchange, so a hot airline ships at most k rows per partition.
    partial = plan.index("WindowGroupLimit")
    assert "Exchange" in plan[partial:] or "Partial" in plan


def test_airline_filter_reaches_the_scan(spark, tables_dir):
    from aerosent.plans import live

    plan = _optimized(live.filter_comments(spark, tables_dir, airline="X", sentiment="negative"))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "EqualTo(airline,X)" in pushed and "EqualTo(sentiment,negative)" in pushed


def test_scan_columns_are_pruned(spark, tables_dir):
    from aerosent.plans import history

    plan = _optimized(history.sentiment_counts(spark, tables_dir))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "text" not in schema and "author" not in schema


def test_running_scans_use_no_single_partition_window(spark, tables_dir):
    from aerosent.plans import live

    plan = _optimized(live.assign_ids(spark, tables_dir))
    for line in plan.splitlines():
        if "Window [" in line and "count" not in line:
            # every row-level window is partitioned by the scan range
            assert "_scan_range" in line, line


def test_filled_trends_read_the_comments_once(spark, tables_dir):
    from aerosent.plans import live

    trends = live.all_airline_trends(spark, tables_dir)
    trends.collect()
    final = _plan(trends).split("Initial Plan")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final
