"""Approximate metrics against exact answers computed by brute force."""

import pytest
from pyspark.sql import functions as F

from shoplens.operators import approx
from shoplens.sources import tables


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def events(spark, data_root, request):
    return tables.user_events(spark, f"{data_root}/{request.param}")


def test_daily_active_users_within_five_percent(events):
    exact = {r[0]: r[1] for r in events.groupBy("event_date").agg(F.count_distinct("user_id")).collect()}
    est = {r[0]: r[1] for r in approx.approx_daily_active_users(events).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_source_reach_within_five_percent(events):
    est = approx.approx_source_reach(events).collect()
    exact = {
        (r[0], r[1]): (r[2], r[3])
        for r in events.groupBy("traffic_source", "event_type").agg(F.count_distinct("user_id"), F.count("*")).collect()
    }
    assert len(est) == len(exact)
    for r in est:
        users, rows = exact[(r.traffic_source, r.event_type)]
        assert r.events == rows and abs(r.users_estimate - users) <= 0.05 * users


def test_rolling_active_users_within_five_percent(spark, events):
    known = events.where(F.col("user_id").isNotNull()).select("user_id", "event_date").distinct().collect()
    days = {}
    for r in known:
        days.setdefault(r.event_date, set()).add(r.user_id)
    got = approx.approx_rolling_active_users(events).collect()
    import datetime as dt

    for r in got:
        window = set()
        for k in range(30):
            window |= days.get(r.day - dt.timedelta(days=k), set())
        assert r.dau == len(days.get(r.day, ()))
        assert abs(r.mau_estimate - len(window)) <= 0.05 * len(window)


def test_top_active_users_meet_the_bounds(events):
    once = events.where(F.col("user_id").isNotNull()).dropDuplicates(["event_id"])
    exact = {r[0]: r[1] for r in once.groupBy("user_id").count().collect()}
    n = sum(exact.values())
    share = 0.01
    got = {r.user_id: r.events_estimate for r in approx.approx_top_active_users(events, share).collect()}
    assert len(got) <= 1 / share
    for user, c in exact.items():
        if c >= share * n:
            assert user in got
        if c < share * n / 2:
            assert user not in got
    for user, e in got.items():
        assert abs(e - exact[user]) <= 0.001 * n


def test_order_amount_quantiles_rank_bounds(spark, data_root):
    orders = tables.shop_orders(spark, f"{data_root}/sf0.01")
    got = approx.approx_order_amount_quantiles(orders).collect()
    cur = orders.groupBy("order_id").agg(F.max_by(F.struct("order_date", "amount", "status"), "updated_at").alias("v"))
    cur = cur.select("v.*").where("status = 'completed' AND amount IS NOT NULL").collect()
    per_day = {}
    for r in cur:
        per_day.setdefault(r.order_date, []).append(r.amount)
    for r in got:
        values = sorted(per_day[r.order_date])
        assert r.orders == len(values)
        slack = max(1, 0.01 * len(values))
        for q, target in ((r.p50, 0.5), (r.p90, 0.9)):
            ranks = [i for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(i - target * len(values)) for i in ranks) <= slack + 1
