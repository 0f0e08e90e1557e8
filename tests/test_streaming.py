"""Streaming jobs stopped and resumed from their checkpoint equal the batch answers."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.operators import engagement
from shoplens.operators.cleaning import first_deliveries
from shoplens.operators.sessions import user_sessions
from shoplens.sources import tables
from shoplens.sources.schemas import SHOP_ORDERS, USER_EVENTS
from shoplens.streaming import jobs


def land_in_arrival_order(df, column, landing, files):
    ordered = df.withColumn("_k", F.ntile(files).over(Window.orderBy(column)))
    return [ordered.where(F.col("_k") == i + 1).drop("_k") for i in range(files)]


def run_two_phases(parts, landing, start):
    half = len(parts) // 2
    for idx in (range(half), range(half, len(parts))):
        for i in idx:
            parts[i].coalesce(1).write.parquet(f"{landing}/chunk_{i:03d}")
        q = start()
        q.awaitTermination()
        assert q.exception() is None


def test_ingest_resumes_without_loss_or_duplicates(spark, data_root, scratch):
    events = tables.user_events(spark, f"{data_root}/odd")
    parts = land_in_arrival_order(events, "received_ts", scratch, 4)
    out = f"{scratch}/out"
    run_two_phases(parts, f"{scratch}/landing", lambda: jobs.ingest_events(spark, f"{scratch}/landing/chunk_*", out, files_per_batch=1))
    got = sorted(jobs.read_ingested_events(spark, out).collect(), key=lambda r: r.event_id)
    want = sorted(first_deliveries(events).collect(), key=lambda r: r.event_id)
    assert got == want


def test_daily_active_users_stream_equals_batch(spark, data_root, scratch):
    events = tables.user_events(spark, f"{data_root}/odd")
    parts = land_in_arrival_order(events, "received_ts", scratch, 4)
    out = f"{scratch}/out"
    run_two_phases(
        parts, f"{scratch}/landing", lambda: jobs.daily_active_users_stream(spark, f"{scratch}/landing/chunk_*", out)
    )
    got = sorted(tuple(r) for r in jobs.read_daily_active_users(spark, out).collect())
    want = sorted(tuple(r) for r in engagement.daily_active_users(events).collect())
    assert got == want


def stop_at(monkeypatch, number):
    """Make the given write of the next micro-batch fail."""
    real, calls = jobs._log_batch, []

    def write(*args):
        calls.append(args)
        if len(calls) == number:
            raise RuntimeError("stopped for the test")
        real(*args)

    monkeypatch.setattr(jobs, "_log_batch", write)


@pytest.mark.parametrize("number", [1, 2])
def test_new_users_survive_a_stop_before_each_write(spark, scratch, monkeypatch, number):
    day = lambda d: dt.datetime(2025, 1, d, 12)
    rows = lambda *users: [(10 * u + d, u, day(d), day(d).date(), "view", None, None, day(9)) for u, d in users]
    land = lambda name, data: spark.createDataFrame(data, USER_EVENTS).coalesce(1).write.parquet(f"{scratch}/landing/{name}")
    start = lambda: jobs.new_users_daily_stream(spark, f"{scratch}/landing/*", f"{scratch}/out")
    land("a", rows((1, 5), (2, 5)))
    start().awaitTermination()
    land("b", rows((1, 3)))  # a late event moves user 1 from day 5 to day 3
    stop_at(monkeypatch, number)
    with pytest.raises(StreamingQueryException):
        start().awaitTermination()
    start().awaitTermination()
    assert sorted(tuple(r) for r in jobs.read_new_users_daily(spark, f"{scratch}/out").collect()) == [(day(3).date(), 1), (day(5).date(), 1)]


def test_daily_gmv_survives_a_stop_while_orders_are_overwritten(spark, scratch, monkeypatch):
    at = lambda h: dt.datetime(2025, 1, 5, h)
    row = lambda order, amount, status, h: (order, 1, at(0).date(), Decimal(amount), status, at(h))
    land = lambda name, *data: spark.createDataFrame(data, SHOP_ORDERS).coalesce(1).write.parquet(f"{scratch}/landing/{name}")
    start = lambda: jobs.daily_gmv_stream(spark, f"{scratch}/landing/*", f"{scratch}/out")
    land("a", row(1, 10, "completed", 1), row(2, 5, "completed", 1))
    start().awaitTermination()
    land("b", row(2, 5, "refunded", 2))
    real = jobs.status_is
    monkeypatch.setattr(jobs, "status_is", lambda *a: 1 / 0)  # after the orders are written, before their totals are
    with pytest.raises(StreamingQueryException):
        start().awaitTermination()
    monkeypatch.setattr(jobs, "status_is", real)
    start().awaitTermination()
    assert [tuple(r) for r in jobs.read_daily_gmv(spark, f"{scratch}/out").collect()] == [(at(0).date(), 1, Decimal("10.00"))]


def test_sessions_of_ordered_events_equal_the_batch_result(spark, data_root, scratch, monkeypatch):
    events = tables.user_events(spark, f"{data_root}/sf0.001").where("user_id IS NOT NULL").dropDuplicates(["event_id"])
    events = events.withColumn("received_ts", F.col("event_ts"))
    parts = land_in_arrival_order(events, "event_ts", scratch, 3)
    start = lambda: jobs.sessions_stream(spark, f"{scratch}/landing/chunk_*", f"{scratch}/out")
    run_two_phases(parts[:2], f"{scratch}/landing", start)
    parts[2].coalesce(1).write.parquet(f"{scratch}/landing/chunk_2")
    stop_at(monkeypatch, 3)
    with pytest.raises(StreamingQueryException):
        start().awaitTermination()
    start().awaitTermination()
    got = {tuple(r) for r in jobs.read_sessions(spark, f"{scratch}/out").collect()}
    last = events.agg(F.max("event_ts")).first()[0]
    want = {tuple(r) for r in user_sessions(events).collect() if r.session_end < last - dt.timedelta(minutes=40)}
    assert got == want and jobs.read_late_events(spark, f"{scratch}/out").isEmpty()


def test_every_event_is_in_a_session_waiting_or_late(spark, scratch):
    at = lambda minute: dt.datetime(2025, 1, 5) + dt.timedelta(minutes=minute)
    row = lambda event, user, minute: (event, user, at(minute), at(minute).date(), "view", None, None, at(minute))
    out = f"{scratch}/out"
    for name, data in {"a": [row(1, 1, 0), row(2, 1, 20), row(3, 2, 100)], "b": [row(4, 1, 25), row(5, 2, 125), row(6, 2, 300)]}.items():
        spark.createDataFrame(data, USER_EVENTS).coalesce(1).write.parquet(f"{scratch}/landing/{name}")
        jobs.sessions_stream(spark, f"{scratch}/landing/*", out).awaitTermination()
    sessions = {(r.user_id, r.session_start, r.session_end, r.event_count) for r in jobs.read_sessions(spark, out).collect()}
    assert sessions == {(1, at(0), at(20), 2), (2, at(100), at(125), 2)}
    assert [r.event_id for r in jobs.read_late_events(spark, out).collect()] == [4]
    assert [r.event_id for r in spark.read.parquet(f"{out}/pending").where("batch_id = 1").collect()] == [6]


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Los_Angeles"])
def test_every_hour_is_counted_in_any_time_zone(spark, scratch, zone):
    start, out = 1_735_689_600_000_000, f"{scratch}/out"  # 2025-01-01 in UTC
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for day in range(3):
            hours = spark.range(24 * day, 24 * day + 24).selectExpr(
                "id AS event_id", "id AS user_id", f"timestamp_micros({start} + id * 3600000000) AS event_ts", f"date_add(DATE'2025-01-01', {day}) AS event_date",
                "'view' AS event_type", "'paid' AS traffic_source", "'' AS page_url", f"timestamp_micros({start} + id * 3600000000) AS received_ts",
            )
            hours.coalesce(1).write.parquet(f"{scratch}/landing/{day}")
            jobs.hourly_event_counts_stream(spark, f"{scratch}/landing/*", out).awaitTermination()
        jobs.close_open_hours(spark, out)
        counts = spark.read.parquet(f"{out}/hourly").select(F.unix_micros("hour_start"), "events").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(tuple(r) for r in counts) == [(start + k * 3_600_000_000, 1) for k in range(72)]


def _replayed_carts(rows, wait, lateness):
    """Abandoned carts found by going through the events one by one; times in seconds."""
    first = {}
    for event in sorted(rows, key=lambda r: r[4]):
        first.setdefault(event[0], event)
    on_time = [e for e in first.values() if e[4] - e[2] <= lateness and e[1] is not None]
    clock, carts, opened = max(r[4] for r in rows), [], {}
    for _, user, ts, kind, _ in sorted(on_time, key=lambda e: (e[2], e[0])):
        cart = opened.get(user)
        if cart and ts - cart[2] > wait:
            cart = opened[user] = None
        if kind == "purchase" and cart:
            carts.remove(cart)
            opened[user] = None
        elif kind == "add_to_cart" and cart:
            cart[2:] = [ts, cart[3] + 1]
        elif kind == "add_to_cart":
            opened[user] = [user, ts, ts, 1]
            carts.append(opened[user])
    late = sorted(e[0] for e in first.values() if e[4] - e[2] > lateness and e[1] is not None and e[3] != "view")
    return sorted(tuple(c) for c in carts if c[2] + wait + lateness < clock), late


def test_abandoned_carts_equal_a_replay(spark, scratch):
    draw = random.Random(11)
    rows = []
    for k in range(900):
        ts = draw.randint(0, 3000) * 60
        kind = draw.choice(["add_to_cart", "add_to_cart", "purchase", "view"])
        user = draw.choice([None, *range(12), 1, 1, 1])
        took = draw.choice([0, 5, 600, 7200, 7201, 30_000])
        rows += [(k, user, ts, kind, ts + took)] * draw.choice([1, 1, 2])
        if draw.random() < 0.2:
            rows.append((k, user, ts, kind, ts + took + draw.choice([60, 3600, 90_000])))
    rows.sort(key=lambda r: r[4])
    at = lambda s: dt.datetime(2025, 3, 1) + dt.timedelta(seconds=s)
    made = [(k, u, at(t), at(t).date(), kind, None, None, at(r)) for k, u, t, kind, r in rows]
    size = len(made) // 4 + 1
    parts = [spark.createDataFrame(made[i : i + size], USER_EVENTS) for i in range(0, len(made), size)]
    out = f"{scratch}/out"
    run_two_phases(
        parts,
        f"{scratch}/landing",
        lambda: jobs.abandoned_carts_stream(spark, f"{scratch}/landing/chunk_*", out, files_per_batch=1),
    )
    carts, late = _replayed_carts(rows, 3600, 7200)
    got = sorted(tuple(r) for r in jobs.read_abandoned_carts(spark, out).collect())
    assert len(carts) > 50 and got == [(u, at(a), at(b), n) for u, a, b, n in carts]
    assert sorted(r.event_id for r in jobs.read_late_cart_events(spark, out).collect()) == late
