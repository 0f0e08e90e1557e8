"""Order and event sequences: numbering, first and last rows, gaps, running spend, successors.

Orders are sequenced by (order_date, order_id, updated_at) and events by
(event_date, event_id) within each user, a null user forming one group.
First/last-row questions are aggregates (``min_by``/``max_by``), which
combine map-side; neighbour and running questions use the day-split windows
of :mod:`shoplens.functions.sequencing`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import day_gap, type_is, utc_hour_start, whole_seconds_between
from shoplens.functions.sequencing import with_neighbor, with_running_sum, with_sequence_number
from shoplens.functions.spreading import busy_keys, spread_join, with_slices
from shoplens.operators.cleaning import once_per_event

ORDER_KEY = ("order_id", "updated_at")
EVENT_KEY = ("event_id", "received_ts")


def order_sequence(orders: DataFrame) -> DataFrame:
    """Number each user's order rows 1, 2, 3 by date, all statuses and every row."""
    numbered = with_sequence_number(orders, "user_id", "order_date", ORDER_KEY, "order_sequence")
    return numbered.select("order_id", "user_id", "order_date", "amount", "order_sequence")


def _edge_order(orders: DataFrame, latest: bool) -> DataFrame:
    cols = ["order_id", "user_id", "order_date", "amount", "status"]
    key = F.struct("order_date", "order_id", "updated_at")
    pick = F.max_by if latest else F.min_by
    return orders.groupBy("user_id").agg(pick(F.struct(*cols), key).alias("r")).select(
        *[F.col(f"r.{c}").alias(c) for c in cols]
    )


def first_order(orders: DataFrame) -> DataFrame:
    """Each user's earliest order row (date, then order id, then first version)."""
    return _edge_order(orders, latest=False)


def latest_order(orders: DataFrame) -> DataFrame:
    """Each user's most recent order row (date, then order id, then current version)."""
    return _edge_order(orders, latest=True)


def order_gaps(orders: DataFrame) -> DataFrame:
    """Days since the user's previous order row; 0 on the same day, null for the first."""
    prev = with_neighbor(orders, "user_id", "order_date", ORDER_KEY, ["order_date"], "prev", "prev_")
    return prev.select(
        "user_id",
        "order_date",
        F.col("prev_order_date").alias("prev_date"),
        day_gap("order_date", "prev_order_date").alias("gap_days"),
    )


def running_spend(orders: DataFrame) -> DataFrame:
    """Cumulative all-status spend per user by date; rows of one day share the day's closing total."""
    out = with_running_sum(orders, "user_id", "order_date", None, "amount", "spend_to_date")
    return out.select("order_id", "user_id", "order_date", "amount", "spend_to_date")


def running_spend_per_order(orders: DataFrame) -> DataFrame:
    """Cumulative spend per user advancing on every order row, same-day rows included."""
    out = with_running_sum(orders, "user_id", "order_date", ORDER_KEY, "amount", "spend_to_date")
    return out.select("order_id", "user_id", "order_date", "amount", "spend_to_date")


#: The band of null amounts, below all others.
_NO_BAND = -1_000_000


def _amount_band(amount: str) -> F.Column:
    """A band number that grows with the amount: eight bands per doubling, sign kept, 0 for zero."""
    a = F.col(amount).cast("double")
    mag = F.lit(1000) + F.floor(F.log2(F.abs(a)) * F.lit(8))
    return F.when(a > 0, mag).when(a < 0, -mag).when(a == 0, F.lit(0)).cast("long")


def order_amount_rank(orders: DataFrame) -> DataFrame:
    """Rank of each order row within its user by amount, highest first; ties share, gaps follow.

    The rank is 1 + the rows of the user with a strictly greater amount. The
    window runs per (user, amount band), and the rows in the user's higher
    bands come from a per-band summary, so a user with very many orders is
    ranked by many tasks. Null amounts share the rank after every non-null one.
    """
    user = {"_user": F.coalesce("user_id", F.lit(0)), "_no_user": F.col("user_id").isNull()}
    band = F.coalesce(_amount_band("amount"), F.lit(_NO_BAND))
    banded = orders.select("order_id", "user_id", "amount").withColumns(user | {"_band": band})
    keys = ["_user", "_no_user", "_band"]
    higher = Window.partitionBy("_user", "_no_user").orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = banded.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_above")
    )
    ranked = banded.withColumn("_in_band", F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("amount"))))
    return ranked.join(offsets, keys).select(
        "order_id", "user_id", "amount", (F.col("_above") + F.col("_in_band")).cast("long").alias("amount_rank")
    )


def first_purchase_event(events: DataFrame, purchase: str = "purchase") -> DataFrame:
    """Each user's earliest purchase event by date, then event id."""
    cols = ["event_id", "event_date", "traffic_source"]
    return (
        events.where(type_is(purchase))
        .groupBy("user_id")
        .agg(F.min_by(F.struct(*cols), F.struct("event_date", "event_id", "received_ts")).alias("r"))
        .select("user_id", *[F.col(f"r.{c}").alias(c) for c in cols])
    )


def event_gaps(events: DataFrame) -> DataFrame:
    """For every event row: the previous row's date and type within the user, and days since."""
    events = with_slices(events, "user_id", "event_date", "event_id")
    prev = with_neighbor(events, "user_id", ["event_date", "_slice"], EVENT_KEY, ["event_date", "event_type"], "prev", "last_")
    return prev.select(
        "user_id",
        "event_id",
        "event_type",
        "event_date",
        F.col("last_event_date"),
        day_gap("event_date", "last_event_date").alias("time_gap"),
        F.col("last_event_type"),
    )


def next_event(events: DataFrame) -> DataFrame:
    """For every event row: the following row's type and date within the user, and days until it."""
    events = with_slices(events, "user_id", "event_date", "event_id")
    nxt = with_neighbor(events, "user_id", ["event_date", "_slice"], EVENT_KEY, ["event_date", "event_type"], "next", "next_")
    return nxt.select(
        "user_id",
        "event_id",
        "event_type",
        "event_date",
        "next_event_type",
        "next_event_date",
        day_gap("next_event_date", "event_date").alias("days_to_next"),
    )


def event_transition_counts(events: DataFrame) -> DataFrame:
    """How often each event type is directly followed by each type, over deduplicated user journeys."""
    once = once_per_event(events.where(F.col("user_id").isNotNull()), "user_id", "event_ts", "event_type")
    once = once.withColumn("_hour", utc_hour_start("event_ts"))
    nxt = with_neighbor(once, "user_id", "_hour", ["event_ts", "event_id"], ["event_type"], "next", "to_")
    pairs = nxt.where(F.col("to_event_type").isNotNull()).groupBy(
        F.col("event_type").alias("from_type"), F.col("to_event_type").alias("to_type")
    ).agg(F.count(F.lit(1)).alias("transitions"))
    out_of = F.sum("transitions").over(Window.partitionBy("from_type"))
    return pairs.withColumn("share", F.col("transitions").cast("double") / out_of.cast("double"))


def time_to_first_purchase(events: DataFrame, purchase: str = "purchase") -> DataFrame:
    """Seconds from each purchaser's first event to their first purchase, and events before it."""
    known = events.where(F.col("user_id").isNotNull())
    order_key = F.struct("event_ts", "event_id", "received_ts")
    firsts = known.groupBy("user_id").agg(
        F.min_by(F.struct("event_ts", "traffic_source"), order_key).alias("first"),
        F.min(F.when(type_is(purchase), F.col("event_ts"))).alias("first_purchase_ts"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("first_purchase_ts").isNotNull())
    before = (
        spread_join(
            known.select("user_id", "event_id", "event_ts"),
            firsts.select("user_id", "first_purchase_ts"),
            "user_id", "event_id", busy_keys(firsts, "_n", "user_id"),
        )
        .where(F.col("event_ts") < F.col("first_purchase_ts"))
        .groupBy("user_id")
        .agg(F.count_distinct("event_id").alias("events_before"))
    )
    return firsts.join(before, "user_id", "left").select(
        "user_id",
        F.col("first.event_ts").alias("first_event_ts"),
        "first_purchase_ts",
        whole_seconds_between("first_purchase_ts", "first.event_ts").alias("seconds_to_purchase"),
        F.coalesce("events_before", F.lit(0)).cast("long").alias("events_before"),
        F.col("first.traffic_source").alias("first_source"),
    )


ORDER_SEQUENCE_SQL = """
SELECT order_id, user_id, order_date, amount,
       ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY order_date, order_id, updated_at) AS order_sequence
FROM shop_orders
"""

FIRST_ORDER_SQL = """
SELECT order_id, user_id, order_date, amount, status FROM shop_orders
QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY order_date, order_id, updated_at) = 1
"""

LATEST_ORDER_SQL = """
SELECT order_id, user_id, order_date, amount, status FROM shop_orders
QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY order_date DESC, order_id DESC, updated_at DESC) = 1
"""

ORDER_GAPS_SQL = """
SELECT user_id, order_date, prev_date, CAST(date_diff('day', prev_date, order_date) AS DOUBLE) AS gap_days
FROM (
  SELECT user_id, order_date,
         LAG(order_date) OVER (PARTITION BY user_id ORDER BY order_date, order_id, updated_at) AS prev_date
  FROM shop_orders
)
"""

RUNNING_SPEND_SQL = """
SELECT order_id, user_id, order_date, amount,
       CAST(SUM(amount) OVER (PARTITION BY user_id ORDER BY order_date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS spend_to_date
FROM shop_orders
"""

RUNNING_SPEND_PER_ORDER_SQL = """
SELECT order_id, user_id, order_date, amount,
       CAST(SUM(amount) OVER (PARTITION BY user_id ORDER BY order_date, order_id, updated_at
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS spend_to_date
FROM shop_orders
"""

ORDER_AMOUNT_RANK_SQL = """
SELECT order_id, user_id, amount,
       RANK() OVER (PARTITION BY user_id ORDER BY amount DESC NULLS LAST) AS amount_rank
FROM shop_orders
"""

FIRST_PURCHASE_EVENT_SQL = """
SELECT user_id, event_id, event_date, traffic_source FROM user_events
WHERE event_type = 'purchase'
QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY event_date, event_id, received_ts) = 1
"""

EVENT_GAPS_SQL = """
SELECT user_id, event_id, event_type, event_date, last_event_date,
       CAST(date_diff('day', last_event_date, event_date) AS DOUBLE) AS time_gap, last_event_type
FROM (
  SELECT user_id, event_id, event_type, event_date,
         LAG(event_date) OVER w AS last_event_date, LAG(event_type) OVER w AS last_event_type
  FROM user_events WINDOW w AS (PARTITION BY user_id ORDER BY event_date, event_id, received_ts)
)
"""

NEXT_EVENT_SQL = """
SELECT user_id, event_id, event_type, event_date, next_event_type, next_event_date,
       CAST(date_diff('day', event_date, next_event_date) AS DOUBLE) AS days_to_next
FROM (
  SELECT user_id, event_id, event_type, event_date,
         LEAD(event_type) OVER w AS next_event_type, LEAD(event_date) OVER w AS next_event_date
  FROM user_events WINDOW w AS (PARTITION BY user_id ORDER BY event_date, event_id, received_ts)
)
"""

EVENT_TRANSITION_COUNTS_SQL = """
WITH e AS (
  SELECT DISTINCT ON (event_id) event_id, user_id, event_ts, event_type
  FROM user_events WHERE user_id IS NOT NULL ORDER BY event_id, received_ts
), t AS (
  SELECT event_type AS from_type,
         LEAD(event_type) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS to_type
  FROM e
), c AS (
  SELECT from_type, to_type, COUNT(*) AS transitions FROM t WHERE to_type IS NOT NULL GROUP BY ALL
)
SELECT from_type, to_type, transitions,
       CAST(transitions AS DOUBLE) / SUM(transitions) OVER (PARTITION BY from_type) AS share
FROM c
"""

TIME_TO_FIRST_PURCHASE_SQL = """
WITH e AS (SELECT * FROM user_events WHERE user_id IS NOT NULL),
f AS (SELECT user_id, event_ts AS first_event_ts, traffic_source AS first_source FROM e
      QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY event_ts, event_id, received_ts) = 1),
p AS (SELECT user_id, MIN(event_ts) AS first_purchase_ts FROM e WHERE event_type = 'purchase' GROUP BY user_id)
SELECT p.user_id, f.first_event_ts, p.first_purchase_ts,
       CAST(trunc(epoch_us(p.first_purchase_ts) - epoch_us(f.first_event_ts)) // 1000000 AS BIGINT)
         AS seconds_to_purchase,
       (SELECT COUNT(DISTINCT x.event_id) FROM e x WHERE x.user_id = p.user_id
          AND x.event_ts < p.first_purchase_ts) AS events_before,
       f.first_source
FROM p JOIN f USING (user_id)
"""
