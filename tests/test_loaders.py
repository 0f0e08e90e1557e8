"""Schema checks, quarantine and rerun stability of the loading jobs."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.plans import publish
from shoplens.sources.loaders import conform, read_raw
from shoplens.sources.schemas import SHOP_ORDERS
from shoplens.sources.sinks import read_current_version


def test_text_rows_failing_the_schema_are_quarantined(spark, scratch):
    # Made-up raw profile deliveries, two of them deliberately malformed.
    lines = [
        {"user_id": "1", "signup_date": "2024-01-01", "country": "US", "device": "mobile"},
        {"user_id": "two", "signup_date": "2024-01-01", "country": "US", "device": "mobile"},
        {"user_id": "3", "signup_date": "not a date", "country": " US", "device": None},
        {"user_id": None, "signup_date": "2024-01-03", "country": "DE", "device": "tablet"},
    ]
    path = os.path.join(scratch, "users.json")
    with open(path, "w") as fh:
        fh.write("\n".join(json.dumps(x) for x in lines))
    good, bad = conform(read_raw(spark, path, "app_users", "json"), "app_users")
    assert [r.user_id for r in good.collect()] == [1]
    reasons = sorted(r.reason for r in bad.collect())
    assert reasons == ["null user_id", "unreadable signup_date", "unreadable user_id"]


def test_loading_twice_gives_the_same_table(spark, data_root, scratch):
    first = publish.run_load_user_events(spark, f"{data_root}/odd", f"{scratch}/a")
    first_rows = sorted(first.collect(), key=lambda r: r.event_id)
    assert len(first_rows) == len({r.event_id for r in first_rows})
    again = publish.run_load_user_events(spark, f"{data_root}/odd", f"{scratch}/a")
    assert sorted(again.collect(), key=lambda r: r.event_id) == first_rows


def test_kpi_rerun_for_some_days_replaces_only_them(spark, data_root, scratch):
    before = {r.day: r for r in publish.run_daily_kpi_table(spark, f"{data_root}/sf0.001", scratch).collect()}
    some = sorted(before)[:2]
    after = publish.run_daily_kpi_table(spark, f"{data_root}/sf0.001", scratch, [str(d) for d in some])
    assert {r.day: r for r in after.collect()} == before


def test_files_with_other_schemas_load(spark, scratch):
    path = os.path.join(scratch, "mixed")
    # Made-up deliveries: one file has text ids, one lacks a nullable column.
    spark.sql("SELECT 1L user_id, DATE'2024-01-01' signup_date, 'US' country, 'mobile' device").write.parquet(f"{path}/a")
    spark.sql("SELECT explode(array('2', 'x')) user_id, DATE'2024-01-01' signup_date, 'US' country, 'mobile' device").write.parquet(f"{path}/b")
    spark.sql("SELECT 3L user_id, DATE'2024-01-01' signup_date, 'US' country").write.parquet(f"{path}/c")
    good, bad = conform(read_raw(spark, f"{path}/*", "app_users"), "app_users")
    assert sorted((r.user_id, r.device) for r in good.collect()) == [(1, "mobile"), (2, "mobile"), (3, None)]
    assert [r.user_id for r in bad.collect()] == ["x"]
    lacking, _ = conform(read_raw(spark, f"{path}/[ac]", "app_users"), "app_users")
    assert sorted((r.user_id, r.device) for r in lacking.collect()) == [(1, "mobile"), (3, None)]


def test_kpi_rerun_removes_a_day_that_became_empty(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    before = {r.day: r for r in publish.run_daily_kpi_table(spark, root, f"{scratch}/out").collect()}
    gone = sorted(before)[3]
    for table, day in (("user_events", "event_date"), ("shop_orders", "order_date")):
        frame = spark.read.parquet(f"{root}/{table}.parquet")
        frame.where(frame[day] != gone).write.parquet(f"{scratch}/tables/{table}.parquet")
    after = publish.run_daily_kpi_table(spark, f"{scratch}/tables", f"{scratch}/out", [str(gone)])
    assert {r.day: r for r in after.collect()} == {d: r for d, r in before.items() if d != gone}


def test_a_stopped_merge_keeps_the_stored_orders(spark, scratch, monkeypatch):
    day, ts = dt.date(2025, 1, 5), dt.datetime(2025, 1, 5, 12)
    order = lambda key, status, hours: (key, 1, day, Decimal("9.50"), status, ts + dt.timedelta(hours=hours))
    frame = lambda *rows: spark.createDataFrame(rows, SHOP_ORDERS)
    read = lambda df: sorted(tuple(r) for r in df.collect())
    store, old = f"{scratch}/orders", [order(1, "pending", 0), order(2, "shipped", 0)]
    assert read(publish.upsert_orders(spark, store, frame(*old))) == old

    fails = F.udf(lambda s: 1 // 0, "string")
    with pytest.raises(Exception):
        publish.upsert_orders(spark, store, frame(order(1, "completed", 1)).withColumn("status", fails("status")))
    assert read(read_current_version(spark, store, SHOP_ORDERS)) == old

    batch = frame(order(1, "completed", 1), order(2, "pending", -1), order(3, "pending", 0))
    new = [order(1, "completed", 1), order(2, "shipped", 0), order(3, "pending", 0)]
    assert read(publish.upsert_orders(spark, store, batch)) == new
    assert read(publish.upsert_orders(spark, store, batch)) == new
