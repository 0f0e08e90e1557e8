"""Sessionisation: split each user's events at inactivity gaps and summarise the sessions.

A session starts at a user's first event and at every event more than
``gap_minutes`` after the previous one. The windows that find gaps and carry
the session start forward are partitioned by (user, UTC hour); what crosses
an hour's end -- the previous hour's last event time and the start of the session
still open then -- comes from per-(user, hour) summaries. A
session that runs over several hours is therefore stitched together without
ever putting all of one user's events in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import MICROS_PER_SECOND, micros_between, ratio, type_is, utc_hour_start
from shoplens.functions.sequencing import with_neighbor
from shoplens.operators.cleaning import once_per_event

_ORDER = ["event_ts", "event_id"]


def sessionize(events: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Deduplicated events of known users with ``session_start`` = start time of their session."""
    once = once_per_event(
        events.where(F.col("user_id").isNotNull()), "user_id", "event_ts", "event_type", "traffic_source"
    ).withColumn("_hour", utc_hour_start("event_ts"))
    with_prev = with_neighbor(once, "user_id", "_hour", _ORDER, ["event_ts"], "prev", "_prev_")
    gap = F.lit(int(gap_minutes * 60 * MICROS_PER_SECOND))
    is_new = F.col("_prev_event_ts").isNull() | (micros_between("event_ts", "_prev_event_ts") > gap)
    return _with_latest_start(with_prev, F.when(is_new, F.col("event_ts")), "session_start").select(
        "event_id", "user_id", "event_ts", "event_type", "traffic_source", "session_start"
    )


def _with_latest_start(df: DataFrame, start: Column, out: str) -> DataFrame:
    """Add ``out`` = the user's latest non-null ``start`` so far; it must grow with the order of events.

    Rows are windowed by user and ``_hour``; the start still open at an hour's beginning comes from a summary.
    """
    starts = df.withColumn("_start", start)
    in_hour = Window.partitionBy("user_id", "_hour").orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    local = starts.withColumn("_local_start", F.last("_start", ignorenulls=True).over(in_hour))
    open_at_end = starts.groupBy("user_id", "_hour").agg(F.max("_start").alias("_last_start"))
    earlier = Window.partitionBy("user_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = open_at_end.select(
        F.col("user_id").alias("_u"),
        F.col("_hour").alias("_h"),
        F.last("_last_start", ignorenulls=True).over(earlier).alias("_carried"),
    )
    joined = local.join(carried, (F.col("user_id") == F.col("_u")) & (F.col("_hour") == F.col("_h")), "left")
    return joined.withColumn(out, F.coalesce("_local_start", "_carried"))


def user_carts(
    events: DataFrame, wait_minutes: float = 60, add: str = "add_to_cart", purchase: str = "purchase"
) -> DataFrame:
    """Each cart of known users: its first and last add, number of adds and whether it was ``bought``.

    An add joins the user's open cart if it comes at most ``wait_minutes`` after the cart's last
    add; a purchase within that time closes the cart as bought. ``events`` has each event once.
    """
    wait = F.lit(int(wait_minutes * 60 * MICROS_PER_SECOND))
    acts = events.where(F.col("user_id").isNotNull() & (type_is(add) | type_is(purchase))).select(
        "event_id", "user_id", "event_ts", "event_type", utc_hour_start("event_ts").alias("_hour")
    )
    values = ["event_ts", "event_type"]
    both = with_neighbor(acts, "user_id", "_hour", _ORDER, values, "prev", "_prev_")
    both = with_neighbor(both, "user_id", "_hour", _ORDER, values, "next", "_next_")
    joins = type_is(add, "_prev_event_type") & (micros_between("event_ts", "_prev_event_ts") <= wait)
    bought = type_is(purchase, "_next_event_type") & (micros_between("_next_event_ts", "event_ts") <= wait)
    adds = both.where(type_is(add)).withColumn("_bought", F.coalesce(bought, F.lit(False)))
    started = _with_latest_start(adds, F.when(~F.coalesce(joins, F.lit(False)), F.struct(*_ORDER)), "_cart")
    return started.groupBy("user_id", "_cart").agg(
        F.min("event_ts").alias("first_add_ts"),
        F.max("event_ts").alias("last_add_ts"),
        F.count(F.lit(1)).alias("adds"),
        F.bool_or("_bought").alias("bought"),
    ).drop("_cart")


def user_sessions(events: DataFrame, gap_minutes: float = 30, purchase: str = "purchase") -> DataFrame:
    """One row per session: start, end, event count, whether it holds a purchase, first source."""
    tagged = sessionize(events, gap_minutes)
    return tagged.groupBy("user_id", "session_start").agg(
        F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
        F.bool_or(type_is(purchase)).alias("has_purchase"),
        F.min_by("traffic_source", F.struct(*_ORDER)).alias("first_source"),
    )


def session_conversion_by_source(events: DataFrame, gap_minutes: float = 30, purchase: str = "purchase") -> DataFrame:
    """Sessions, purchasing sessions, conversion and mean events per session, by first-event source."""
    sessions = user_sessions(events, gap_minutes, purchase)
    return sessions.groupBy(F.col("first_source").alias("source")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("has_purchase"), True)).alias("purchase_sessions"),
        F.sum("event_count").alias("_events"),
    ).select(
        "source",
        "sessions",
        "purchase_sessions",
        ratio("purchase_sessions", "sessions").alias("session_conversion"),
        ratio("_events", "sessions").alias("avg_events"),
    )


_SESSIONS_CTE = """
e AS (SELECT DISTINCT ON (event_id) event_id, user_id, event_ts, event_type, traffic_source
      FROM user_events WHERE user_id IS NOT NULL ORDER BY event_id, received_ts),
g AS (
  SELECT *, CASE WHEN LAG(event_ts) OVER w IS NULL
                   OR epoch_us(event_ts) - epoch_us(LAG(event_ts) OVER w) > 30 * 60 * 1000000
                 THEN 1 ELSE 0 END AS new_session
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)
),
s AS (SELECT *, SUM(new_session) OVER (PARTITION BY user_id ORDER BY event_ts, event_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g),
sess AS (
  SELECT user_id, MIN(event_ts) AS session_start, MAX(event_ts) AS session_end, COUNT(*) AS event_count,
         BOOL_OR(event_type = 'purchase') AS has_purchase,
         arg_min_null(traffic_source, (event_ts, event_id)) AS first_source
  FROM s GROUP BY user_id, sid
)"""

USER_SESSIONS_SQL = f"""
WITH {_SESSIONS_CTE}
SELECT * FROM sess
"""

SESSION_CONVERSION_BY_SOURCE_SQL = f"""
WITH {_SESSIONS_CTE}
SELECT first_source AS source, COUNT(*) AS sessions, COUNT(CASE WHEN has_purchase THEN 1 END) AS purchase_sessions,
       CAST(COUNT(CASE WHEN has_purchase THEN 1 END) AS DOUBLE) / COUNT(*) AS session_conversion,
       CAST(SUM(event_count) AS DOUBLE) / COUNT(*) AS avg_events
FROM sess GROUP BY first_source
"""
