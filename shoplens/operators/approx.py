"""Approximate metrics with small, mergeable summaries.

* distinct users: HyperLogLog (``approx_count_distinct``, or DataSketches
  HLL sketches where per-day summaries must be merged later);
* order amount quantiles: ``percentile_approx`` (Greenwald-Khanna summaries);
* heavy hitters: counted exactly, as events must be deduplicated by id anyway.

Every summary is built map-side and merged in the shuffle, so memory per task
is fixed by the summary size, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import status_is, with_scalars
from shoplens.operators.cleaning import current_orders, once_per_event

HLL_LG_K = 14


def approx_daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null users per event date (HyperLogLog++; 0 for all-anonymous days)."""
    return events.groupBy("event_date").agg(F.approx_count_distinct("user_id", rsd).alias("dau_estimate"))


def approx_source_reach(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users and exact event rows per (traffic source, event type)."""
    return events.groupBy("traffic_source", "event_type").agg(
        F.approx_count_distinct("user_id", rsd).alias("users_estimate"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_order_amount_quantiles(orders: DataFrame, accuracy: int = 10000, completed: str = "completed") -> DataFrame:
    """Approximate median and 90th percentile of current completed order amounts per day."""
    current = current_orders(orders.select("order_id", "order_date", "amount", "status", "updated_at"))
    done = current.where(status_is(completed) & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return done.groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "order_date",
        "orders",
        F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
    )


def approx_rolling_active_users(events: DataFrame, window_days: int = 30, lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact daily and estimated ``window_days``-day active users for every calendar day.

    One HLL sketch is built per day; each day's sketch is offered to the
    ``window_days`` days whose window contains it, and the sketches per
    target day are merged with ``hll_union_agg``. The fan-out is over
    per-day summaries (days x window), never over users.
    """
    known = events.where(F.col("user_id").isNotNull())
    daily = known.groupBy(F.col("event_date").alias("day")).agg(
        F.count_distinct("user_id").alias("dau"), F.hll_sketch_agg("user_id", lg_k).alias("_sketch")
    )
    bounds = daily.agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    offered = with_scalars(daily, bounds).select(
        F.explode(F.sequence("day", F.least(F.date_add("day", window_days - 1), F.col("_hi")))).alias("day"),
        "_sketch",
    )
    merged = offered.groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("_sketch", True)).alias("mau_estimate"))
    spine = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("day"))
    return spine.join(daily.select("day", "dau"), "day", "left").join(merged, "day", "left").select(
        "day",
        F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
        F.coalesce("mau_estimate", F.lit(0)).cast("long").alias("mau_estimate"),
    )


def approx_top_active_users(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of all (deduplicated) events, with their counts.

    Events must be told apart by id first, and after that shuffle an exact count
    per user costs no more than a summary: tasks add up their own events before
    anything moves, so a very active user sends one row per task.
    """
    once = once_per_event(events.where(F.col("user_id").isNotNull()), "user_id")
    counts = once.groupBy("user_id").agg(F.count(F.lit(1)).alias("events_estimate"))
    total = counts.agg(F.sum("events_estimate").alias("_n"))
    return with_scalars(counts, total).where(F.col("events_estimate") >= F.lit(share) * F.col("_n")).drop("_n")
