"""Physical plan shape: no Python in relational queries, pushed filters, top-k limits."""

import time

import pytest
from pyspark.sql import functions as F

from shoplens.functions.spreading import PARTS, busy_keys, spread_join, with_slices
from shoplens.operators import engagement, recommendations, sequences
from shoplens.plans import lifecycle_reports, metric_reports, segment_reports, sequence_reports
from shoplens.sources import tables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "run",
    [
        metric_reports.run_daily_conversion,
        sequence_reports.run_event_gaps,
        lifecycle_reports.run_funnel_by_source,
        segment_reports.run_rfm_segments,
    ],
)
def test_no_python_evaluation(spark, data_root, run):
    text = plan(run(spark, f"{data_root}/sf0.001"))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_status_filter_reaches_the_scan(spark, data_root):
    df = metric_reports.run_daily_gmv(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,completed)]" in text


def test_top_k_uses_a_partial_group_limit(spark, data_root):
    df = lifecycle_reports.run_top_spenders_first_touch(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text


def test_scan_reads_only_needed_columns(spark, data_root):
    df = metric_reports.run_daily_active_users(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<user_id:bigint,event_date:date>" in text


def test_event_windows_are_split_by_user_and_day(spark, data_root):
    import re

    df = sequence_reports.run_event_gaps(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Window \[.*\], \[_entity#\d+L, _no_entity#\d+, event_date#\d+, _slice#\d+L\]", text)
    assert not re.search(r"Window \[lag\(event_type.*\], \[_entity#\d+L, _no_entity#\d+\], \[event_date", text)


def test_global_ranks_do_not_use_a_single_partition_over_buyers(spark, data_root):
    df = segment_reports.run_rfm_segments(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "percentile_approx" in text and "_bucket" in text


def test_viewer_conversion_of_a_busy_day_is_linear(spark):
    events = spark.range(100_001).selectExpr(
        "id AS event_id", "1L AS user_id", "timestamp_micros(1735732800000000 + id * 1000) AS event_ts", "DATE'2025-01-01' AS event_date",
        "if(id = 0, 'view_product', 'purchase') AS event_type",
    )
    started = time.monotonic()
    assert [(r.view_users, r.converted_users) for r in engagement.daily_viewer_conversion(events).collect()] == [(1, 1)]
    assert time.monotonic() - started < 30


def test_event_rows_are_shuffled_once_for_window_and_join(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = sequences.event_gaps(tables.user_events(spark, f"{data_root}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning(_entity") <= 4, plan


def test_a_busy_user_is_joined_in_many_tasks(spark):
    many = spark.range(40_000).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("user_id"), F.col("id").alias("event_id"))
    counts = many.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    busy = busy_keys(counts, "n", "user_id")
    assert [tuple(r) for r in busy.collect()] == [(0, PARTS // 2)]
    joined = spread_join(many, counts, "user_id", "event_id", busy)
    assert joined.count() == 40_000 and joined.distinct().count() == 40_000
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = spread_join(many, counts, "user_id", "event_id", busy).where("user_id = 0").groupBy(F.spark_partition_id()).count()
        assert tasks.count() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("user", [7, None])
def test_a_busy_day_is_cut_into_slices_in_order(spark, user, monkeypatch):
    # One user (or all visitors without an id) has half of a day's events.
    events = spark.range(20_000).select(
        F.when(F.col("id") % 2 == 0, F.lit(user).cast("long")).otherwise(F.col("id") + 100).alias("user_id"),
        F.col("id").alias("event_id"),
        F.expr("date_add(DATE'2025-01-01', cast(id div 15000 as int))").alias("event_date"),
        F.concat(F.lit("t"), (F.col("id") % 1000).cast("string")).alias("event_type"),
        F.lit(0).alias("received_ts"),
    )
    sliced = with_slices(events, "user_id", "event_date", "event_id", least_rows=500)
    sizes = sliced.where(F.col("user_id").eqNullSafe(F.lit(user))).groupBy("event_date", "_slice").agg(F.count("*").alias("n"), F.min("event_id").alias("low"), F.max("event_id").alias("high"))
    sizes = sorted(tuple(r) for r in sizes.collect())
    assert len(sizes) == 20 and max(r[2] for r in sizes) <= 501
    assert all(a[4] < b[3] for a, b in zip(sizes, sizes[1:]))
    monkeypatch.setattr(sequences, "with_slices", lambda df, *key: with_slices(df, *key, least_rows=500))
    for operator, step, column in ((sequences.event_gaps, -2, "last_event_type"), (sequences.next_event, 2, "next_event_type")):
        found = operator(events).where(F.col("user_id").eqNullSafe(F.lit(user))).select("event_id", column).collect()
        assert {r[0]: r[1] for r in found} == {k: f"t{(k + step) % 1000}" if 0 <= k + step < 20_000 else None for k in range(0, 20_000, 2)}


def shuffled_rows(node):
    """Rows written by each shuffle of a plan that has run without adaptive execution."""
    written = node.metrics().get("shuffleRecordsWritten")
    below = [n for i in range(node.children().size()) for n in shuffled_rows(node.children().apply(i))]
    return below + ([written.get().value()] if written.isDefined() else [])


def test_pairs_of_products_are_counted_where_they_arise(spark):
    users, products = 16, 200
    events = spark.range(users * products).selectExpr(
        f"id % {users} AS user_id", "'view_product' AS event_type", f"format_string('/p/%03d?from=mail', id div {users}) AS page_url"
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        related = recommendations.related_products(events)
        rows = related.collect()
        shuffled = shuffled_rows(related._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    names = [f"/p/{i:03d}" for i in range(products)]
    expected = {(a, b, users, rank) for a in names for rank, b in enumerate([n for n in names[:11] if n != a][:10], 1)}
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
    assert users * products <= max(shuffled) < products * (products - 1) // 2, shuffled
