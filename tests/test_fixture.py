"""Hand-worked answers on the small fixture shop."""

from decimal import Decimal

import pytest

from shoplens.operators import (
    attribution,
    engagement,
    lifecycle,
    revenue,
    segments,
    sequences,
    sessions,
)
from tests.fixture_tables import frames


@pytest.fixture(scope="module")
def shop(spark):
    return frames(spark)


def _key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


def test_country_match_is_exact(shop):
    users, _, _ = shop
    assert rows(segments.users_in_country(users, "US"), "user_id") == [(1,), (2,)]


def test_counts_by_segment_keep_null_group(shop):
    users, _, _ = shop
    got = dict(rows(segments.users_by_device(users), "device", "user_count"))
    assert got == {"mobile": 2, "desktop": 1, "tablet": 1, None: 1}


def test_avg_order_by_device_skips_null_amounts(shop):
    users, orders, _ = shop
    got = dict(rows(segments.avg_order_by_device(users, orders), "device", "average_amount"))
    assert got == {"mobile": 112.5, "desktop": 100.0, None: None}


def test_device_performance_counts_null_amount_rows(shop):
    users, orders, _ = shop
    got = {r["device"]: (r["completed_order_count"], r["total_gmv"], r["aov"]) for r in
           segments.device_performance(orders, users).collect()}
    assert got["mobile"] == (4, Decimal("450.00"), 112.5)
    assert got[None] == (2, Decimal("250.00"), 125.0)


def test_running_spend_same_day_shares_total(shop):
    _, orders, _ = shop
    shared = rows(sequences.running_spend(orders).where("user_id = 1"), "order_id", "spend_to_date")
    per_row = rows(sequences.running_spend_per_order(orders).where("user_id = 1"), "order_id", "spend_to_date")
    assert [v for _, v in shared] == [Decimal("120.00"), Decimal("120.00"), Decimal("200.00")]
    assert [v for _, v in per_row] == [Decimal("50.00"), Decimal("120.00"), Decimal("200.00")]


def test_order_gaps_and_sequence(shop):
    _, orders, _ = shop
    gaps = rows(sequences.order_gaps(orders).where("user_id = 1"), "order_date", "gap_days")
    assert sorted(gaps, key=_key) == gaps and [g for _, g in gaps] in ([None, 0.0, 9.0], [0.0, None, 9.0])
    seq = rows(sequences.order_sequence(orders).where("user_id = 1"), "order_id", "order_sequence")
    assert seq == [(101, 1), (102, 2), (103, 3)]


def test_event_gaps_cross_day_boundaries(shop):
    _, _, events = shop
    got = rows(sequences.event_gaps(events).where("user_id = 1"), "event_id", "time_gap", "last_event_type")
    assert got == [(1, None, None), (2, 0.0, "view_product"), (3, 0.0, "click"), (6, 1.0, "purchase")]


def test_next_event(shop):
    _, _, events = shop
    got = rows(sequences.next_event(events).where("user_id = 1"), "event_id", "days_to_next")
    assert got == [(1, 0.0), (2, 0.0), (3, 1.0), (6, None)]


def test_daily_metrics(shop):
    _, orders, events = shop
    assert rows(engagement.daily_active_users(events), "dau") == [(1,), (2,), (3,)]
    conv = dict(rows(engagement.daily_conversion(events), "event_date", "purchase_conversion_rate"))
    assert sorted(conv.values(), key=lambda v: (v is None, v)) == [0.5, 2.0, None]
    aov = rows(revenue.daily_aov(orders), "order_date", "aov")
    assert [a for _, a in aov] == [60.0, 250.0, 250.0, 40.0]


def test_moving_averages(shop):
    _, orders, _ = shop
    by_rows = [r for _, r in rows(revenue.gmv_moving_avg(orders), "order_date", "gmv_7day_moving_avg")]
    assert by_rows[:3] == [120.0, 185.0, pytest.approx(620 / 3)] and by_rows[3] == 175.0
    cal = rows(revenue.gmv_moving_avg_calendar(orders), "order_date", "gmv_7day_moving_avg")
    assert len(cal) == 10
    assert cal[6][1] == pytest.approx(620 / 7) and cal[9][1] == pytest.approx(80 / 7)


def test_arpu_keeps_event_days_only(shop):
    _, orders, events = shop
    got = rows(revenue.daily_arpu(events, orders), "event_date", "arpu")
    assert [a for _, a in got] == [60.0, pytest.approx(250 / 3), 0.0]


def test_top_spenders_fan_out_and_first_touch(shop):
    _, orders, events = shop
    fan = rows(attribution.top_spenders_by_source(orders, events, 3), "traffic_source", "user_id", "total_amount")
    assert ("organic", 1, Decimal("600.00")) in fan
    first = rows(attribution.top_spenders_first_touch(orders, events, None), "traffic_source", "user_id", "total_amount")
    total = sum(v for _, _, v in first if v is not None)
    assert total == Decimal("700.00")


def test_viewer_conversion_never_above_one(shop):
    _, _, events = shop
    got = rows(engagement.daily_viewer_conversion(events), "event_date", "conversion_rate")
    assert [r for _, r in got] == [0.5, 0.0]


def test_funnel_counts_never_rise(shop):
    _, _, events = shop
    got = rows(lifecycle.ordered_funnel(events), "step_index", "users")
    assert got == [(1, 2), (2, 1), (3, 1)]


def test_retention_offset_zero_is_one(shop):
    _, _, events = shop
    got = lifecycle.daily_retention(events, 30).where("day_offset = 0").collect()
    assert all(r.retention_rate == 1.0 for r in got) and len(got) == 3


def test_sessions_split_at_gap(shop):
    _, _, events = shop
    got = rows(sessions.user_sessions(events).where("user_id = 1"), "event_count", "has_purchase")
    assert got == [(1, True), (3, True)]


def test_repartitioning_input_changes_nothing(shop):
    _, orders, events = shop
    a = rows(sequences.event_gaps(events), "event_id", "time_gap")
    b = rows(sequences.event_gaps(events.repartition(7)), "event_id", "time_gap")
    assert a == b


def test_amount_rank_ties_leave_gaps_and_nulls_rank_last(spark):
    from shoplens.sources.schemas import SHOP_ORDERS
    import datetime as dt

    day, at = dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    amounts = [Decimal("5.00"), Decimal("5.00"), Decimal("3.00"), None, Decimal("-2.00"), Decimal("0.00"), Decimal("700.00")]
    data = [(i, 1, day, a, "completed", at) for i, a in enumerate(amounts)] + [(99, None, day, Decimal("1.00"), "x", at)]
    got = dict(rows(sequences.order_amount_rank(spark.createDataFrame(data, SHOP_ORDERS)), "order_id", "amount_rank"))
    assert got == {6: 1, 0: 2, 1: 2, 2: 4, 5: 5, 4: 6, 3: 7, 99: 1}


def test_source_conversion_counts_users_once(shop):
    _, _, events = shop
    found = engagement.source_conversion(events, view="view_product")
    assert rows(found, "traffic_source", "view_users", "purchase_users", "purchase_conversion_rate") == [
        ("organic", 1, 1, 1.0), ("paid", 1, 2, 2.0), (None, 0, 1, None)
    ]


@pytest.mark.parametrize("horizon, converted", [(None, 3), (1, 2), (0.5, 1)])
def test_viewers_convert_within_the_horizon(spark, horizon, converted):
    hour = lambda user, h, kind: (user, f"2025-01-0{1 + h // 24} {h % 24:02}:00:00", kind)
    events = [hour(1, 1, "view_product"), hour(1, 1, "purchase"), hour(1, 9, "purchase"), hour(1, 20, "purchase")]
    events += [hour(2, 2, "purchase"), hour(2, 3, "view_product"), hour(2, 4, "view_product"), hour(2, 26, "purchase")]
    events += [hour(3, 2, "view_product"), hour(3, 50, "purchase"), hour(4, 5, "view_product")]
    frame = spark.createDataFrame(events, "user_id long, ts string, event_type string").selectExpr(
        "user_id", "timestamp(ts) AS event_ts", "date(ts) AS event_date", "event_type"
    )
    assert rows(engagement.daily_viewer_conversion(frame, horizon), "view_users", "converted_users") == [(4, converted)]
