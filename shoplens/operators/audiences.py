"""Audiences by source, country and device from mergeable sketches of user ids.

A sketch is a small summary of a set. Sketches are built next to the data and merged
afterwards, so any period or mix of segments is answered without raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import ratio, type_is
from shoplens.operators.cleaning import distinct_users

#: Theta sketches keep up to 2**16 hashes: a standard error of 0.4% of the union, also for intersections.
THETA_SIZE = 16
#: HyperLogLog sketches of 2**14 registers have a standard error of 0.7%.
HLL_SIZE = 14


def daily_audiences(events: DataFrame) -> DataFrame:
    """Per event date and traffic source, a sketch (``users``) of the known users with an event."""
    known = events.where(F.col("user_id").isNotNull() & F.col("traffic_source").isNotNull())
    return known.groupBy("event_date", "traffic_source").agg(F.theta_sketch_agg("user_id", F.lit(THETA_SIZE)).alias("users"))


def audience_overlap(audiences: DataFrame, start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    """Estimated users of any two sources, and users they share, from the sketches of :func:`daily_audiences`.

    Both dates are included; without them, all days count. The result has a
    row for every pair of sources, which are few.
    """
    if start_date is not None:
        audiences = audiences.where(F.col("event_date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        audiences = audiences.where(F.col("event_date") <= F.lit(end_date).cast("date"))
    sources = audiences.groupBy("traffic_source").agg(F.theta_union_agg("users", F.lit(THETA_SIZE)).alias("users"))
    a, b = (sources.select(F.col("traffic_source").alias(f"source_{x}"), F.col("users").alias(f"_{x}")) for x in "ab")
    return a.join(b, F.col("source_a") < F.col("source_b")).select(
        "source_a",
        "source_b",
        F.theta_sketch_estimate("_a").alias("users_a"),
        F.theta_sketch_estimate("_b").alias("users_b"),
        F.theta_sketch_estimate(F.theta_intersection("_a", "_b")).alias("shared_users"),
    )


def kpi_cube(events: DataFrame, users: DataFrame, purchase: str = "purchase", view: str = "view_product") -> DataFrame:
    """Estimated activity and conversion for every mix of country, device and traffic source, with all subtotals.

    ``by_country``, ``by_device`` and ``by_source`` tell which of the three a row is
    split by. Events are reduced to one row per user and source before they meet the
    profiles, then to sketches per mix; subtotals merge those sketches, not events.
    """
    per_user = events.groupBy("user_id", "traffic_source").agg(
        F.hll_sketch_agg("event_id", F.lit(HLL_SIZE)).alias("_events"),
        F.bool_or(type_is(view)).alias("_viewed"),
        F.bool_or(type_is(purchase)).alias("_bought"),
    )
    profiles = distinct_users(users).select("user_id", "country", "device")
    sketch = lambda users_: F.hll_sketch_agg(users_, F.lit(HLL_SIZE))
    mixes = per_user.join(profiles, "user_id", "left").groupBy("country", "device", "traffic_source").agg(
        F.hll_union_agg("_events").alias("_events"),
        sketch(F.col("user_id")).alias("_active"),
        sketch(F.when(F.col("_viewed"), F.col("user_id"))).alias("_view"),
        sketch(F.when(F.col("_bought"), F.col("user_id"))).alias("_purchase"),
    )
    size = lambda name: F.hll_sketch_estimate(F.hll_union_agg(name))
    split = lambda name: F.grouping(name) == 0
    cube = mixes.cube("country", "device", "traffic_source").agg(
        split("country").alias("by_country"), split("device").alias("by_device"), split("traffic_source").alias("by_source"),
        size("_events").alias("events"), size("_active").alias("active_users"),
        size("_view").alias("view_users"), size("_purchase").alias("purchase_users"),
    )
    return cube.where("events > 0").select(
        "by_country", "by_device", "by_source", "country", "device", "traffic_source",
        "events", "active_users", "view_users", "purchase_users", ratio("purchase_users", "view_users").alias("conversion_rate"),
    )
