"""Activity and conversion: active users, purchasers, viewers, conversion by day and source.

Several distinct-user counts over one grouping are computed in two hash
aggregates -- first to one row per (group, user) with boolean flags, then
counting flagged users -- instead of ``count(DISTINCT ...)`` per flag, which
Spark plans with an ``Expand`` that copies every row once per count. The
first aggregate also combines a hot user's rows map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import MICROS_PER_DAY, micros_between, ratio, status_is, type_is
from shoplens.operators.cleaning import current_orders, once_per_event


def distinct_users_by(df: DataFrame, keys: list[str], flags: dict[str, Column], active: str | None = None) -> DataFrame:
    """Distinct non-null users per ``keys``: all of them as ``active`` and those meeting each flag."""
    per_user = df.groupBy(*keys, "user_id").agg(*[F.bool_or(c).alias(f"_{n}") for n, c in flags.items()])
    counts = []
    if active:
        counts.append(F.count("user_id").alias(active))
    counts += [F.count(F.when(F.col(f"_{n}"), F.col("user_id"))).alias(n) for n in flags]
    return per_user.groupBy(*keys).agg(*counts)


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct non-null users with any event per event date (0 for all-anonymous days)."""
    return events.groupBy("event_date").agg(F.count_distinct("user_id").alias("dau"))


def daily_purchase_users(events: DataFrame, purchase: str = "purchase") -> DataFrame:
    """Distinct users with a purchase event per day; days without purchases are absent."""
    return (
        events.where(type_is(purchase))
        .groupBy("event_date")
        .agg(F.count_distinct("user_id").alias("dpu"))
    )


def daily_conversion(events: DataFrame, purchase: str = "purchase", view: str = "view_product") -> DataFrame:
    """Distinct purchasers over distinct viewers per day, counted independently (may exceed 1)."""
    counts = distinct_users_by(
        events, ["event_date"], {"purchase_users": type_is(purchase), "view_users": type_is(view)}
    )
    return counts.select(
        "event_date", "purchase_users", "view_users",
        ratio("purchase_users", "view_users").alias("purchase_conversion_rate"),
    )


def purchases_by_source(events: DataFrame, purchase: str = "purchase") -> DataFrame:
    """Purchase event rows per traffic source, re-deliveries included."""
    return events.where(type_is(purchase)).groupBy("traffic_source").agg(
        F.count(F.lit(1)).alias("purchase_count")
    )


def source_conversion(events: DataFrame, view: str = "view", purchase: str = "purchase") -> DataFrame:
    """Distinct purchasers over distinct viewers per traffic source."""
    counts = distinct_users_by(
        events, ["traffic_source"], {"view_users": type_is(view), "purchase_users": type_is(purchase)}
    )
    return counts.select(
        "traffic_source", "view_users", "purchase_users",
        ratio("purchase_users", "view_users").alias("purchase_conversion_rate"),
    )


def source_performance(events: DataFrame, purchase: str = "purchase", view: str = "view_product") -> DataFrame:
    """Active users, purchasers, viewers and conversion per traffic source."""
    counts = distinct_users_by(
        events,
        ["traffic_source"],
        {"purchase_users": type_is(purchase), "view_users": type_is(view)},
        active="active_users",
    )
    return counts.select(
        "traffic_source", "active_users", "purchase_users", "view_users",
        ratio("purchase_users", "view_users").alias("purchase_conversion_rate"),
    )


def daily_viewer_conversion(
    events: DataFrame,
    horizon_days: float | None = None,
    purchase: str = "purchase",
    view: str = "view_product",
) -> DataFrame:
    """Share of a day's viewers who purchase strictly after their first view that day.

    With ``horizon_days`` the purchase must come no more than that many days
    after the first view; it may fall on a later day. Each user's day is reduced
    to its first view and its first and last purchase before any shuffle, so a
    very active user costs no more than others. A purchase later on the same day
    is within any horizon of a day or more; only shorter ones look at single purchases.
    """
    known = events.where(F.col("user_id").isNotNull())
    viewed, bought = F.when(type_is(view), F.col("event_ts")), F.when(type_is(purchase), F.col("event_ts"))
    days = known.groupBy("user_id", "event_date").agg(
        F.min(viewed).alias("_viewed"), F.min(bought).alias("_first"), F.max(bought).alias("_last")
    )
    later_days = Window.partitionBy("user_id").orderBy(F.desc("event_date")).rowsBetween(Window.unboundedPreceding, -1)
    views = days.where(F.col("_viewed").isNotNull() | F.col("_first").isNotNull()).withColumn(
        "_next", F.min("_first").over(later_days)
    ).where(F.col("_viewed").isNotNull())
    converted = (F.col("_last") > F.col("_viewed")) | F.col("_next").isNotNull()
    if horizon_days is not None:
        within = lambda ts: micros_between(ts, "_viewed") <= F.lit(int(horizon_days * MICROS_PER_DAY))
        same_day = F.col("_last") > F.col("_viewed")
        if horizon_days < 1:
            purchases = known.where(type_is(purchase)).select("user_id", "event_date", "event_ts")
            soon = purchases.join(days.select("user_id", "event_date", "_viewed"), ["user_id", "event_date"]).where(
                (F.col("event_ts") > F.col("_viewed")) & within("event_ts")
            )
            soon = soon.select("user_id", "event_date").distinct().withColumn("_soon", F.lit(True))
            views, same_day = views.join(soon, ["user_id", "event_date"], "left"), F.col("_soon")
        converted = F.coalesce(same_day, F.lit(False)) | within("_next")
    counts = views.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("view_users"),
        F.count(F.when(converted, True)).alias("converted_users"),
    )
    return counts.withColumn("conversion_rate", ratio("converted_users", "view_users"))


def _coverage_counts(user_days: DataFrame, width: int, name: str) -> DataFrame:
    """Per day D, users with an active day in [D - width + 1, D].

    Each user's active days are merged into disjoint covered ranges (a day d
    covers D in [d, d + width - 1]); ranges become +1/-1 marks whose running
    sum over the calendar is the count. No user-by-day grid is built.
    """
    prev = F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    starts = user_days.withColumn("_prev", prev).withColumn(
        "_start",
        F.when(
            F.col("_prev").isNull() | (F.datediff("day", "_prev") >= width), F.col("day")
        ).otherwise(F.date_add("_prev", width)),
    )
    plus = starts.select(F.col("_start").alias("day"), F.lit(1).alias("_delta"))
    minus = starts.select(F.date_add("day", width).alias("day"), F.lit(-1).alias("_delta"))
    return plus.unionByName(minus).groupBy("day").agg(F.sum("_delta").alias(f"_{name}_delta"))


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Daily, 7-day and 30-day distinct active users for every calendar day, with stickiness."""
    user_days = events.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("event_date").alias("day")
    ).distinct()
    spine = user_days.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    dau = user_days.groupBy("day").agg(F.count(F.lit(1)).alias("dau"))
    wau = _coverage_counts(user_days, 7, "wau")
    mau = _coverage_counts(user_days, 30, "mau")
    calendar = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = spine.join(dau, "day", "left").join(wau, "day", "left").join(mau, "day", "left")
    out = filled.select(
        "day",
        F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
        F.sum(F.coalesce("_wau_delta", F.lit(0))).over(calendar).cast("long").alias("wau"),
        F.sum(F.coalesce("_mau_delta", F.lit(0))).over(calendar).cast("long").alias("mau"),
    )
    return out.withColumn("stickiness", ratio("dau", "mau"))


def purchase_order_reconciliation(
    events: DataFrame, orders: DataFrame, purchase: str = "purchase", completed: str = "completed"
) -> DataFrame:
    """Per day, users with purchase events versus users with current completed orders."""
    event_side = events.where(type_is(purchase) & F.col("user_id").isNotNull()).select(
        F.col("event_date").alias("day"), "user_id", F.lit(True).alias("_e"), F.lit(False).alias("_o")
    )
    current = current_orders(orders.select("order_id", "user_id", "order_date", "status", "updated_at"))
    order_side = current.where(status_is(completed) & F.col("user_id").isNotNull()).select(
        F.col("order_date").alias("day"), "user_id", F.lit(False).alias("_e"), F.lit(True).alias("_o")
    )
    per_user = event_side.unionByName(order_side).groupBy("day", "user_id").agg(
        F.bool_or("_e").alias("_e"), F.bool_or("_o").alias("_o")
    )
    return per_user.groupBy("day").agg(
        F.count(F.when(F.col("_e"), True)).alias("event_users"),
        F.count(F.when(F.col("_o"), True)).alias("order_users"),
        F.count(F.when(F.col("_e") & F.col("_o"), True)).alias("matched_users"),
        F.count(F.when(F.col("_e") & ~F.col("_o"), True)).alias("events_only"),
        F.count(F.when(F.col("_o") & ~F.col("_e"), True)).alias("orders_only"),
    )


def daily_kpis(
    events: DataFrame, orders: DataFrame, purchase: str = "purchase", view: str = "view_product",
    completed: str = "completed",
) -> DataFrame:
    """One row per day with an event or a completed order: activity, conversion and revenue.

    Events are taken once per event id and orders at their current version.
    """
    once = once_per_event(events, "user_id", "event_date", "event_type")
    activity = distinct_users_by(
        once.withColumnRenamed("event_date", "day"),
        ["day"],
        {"purchase_users": type_is(purchase), "view_users": type_is(view)},
        active="dau",
    )
    current = current_orders(orders.select("order_id", "order_date", "amount", "status", "updated_at"))
    revenue = current.where(status_is(completed)).groupBy(F.col("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("completed_orders"), F.sum("amount").alias("gmv")
    )
    joined = activity.join(revenue, "day", "full")
    gmv = F.coalesce("gmv", F.lit(0)).cast("decimal(28,2)")
    dau = F.coalesce("dau", F.lit(0)).cast("long")
    orders_n = F.coalesce("completed_orders", F.lit(0)).cast("long")
    return joined.select(
        "day",
        dau.alias("dau"),
        F.coalesce("purchase_users", F.lit(0)).cast("long").alias("purchase_users"),
        F.coalesce("view_users", F.lit(0)).cast("long").alias("view_users"),
        ratio("purchase_users", "view_users").alias("conversion_rate"),
        orders_n.alias("completed_orders"),
        gmv.alias("gmv"),
        ratio(gmv, orders_n).alias("aov"),
        ratio(gmv, dau).alias("arpu"),
    )


DAILY_ACTIVE_USERS_SQL = """
SELECT event_date, COUNT(DISTINCT user_id) AS dau FROM user_events GROUP BY event_date
"""

DAILY_PURCHASE_USERS_SQL = """
SELECT event_date, COUNT(DISTINCT user_id) AS dpu FROM user_events
WHERE event_type = 'purchase' GROUP BY event_date
"""

DAILY_CONVERSION_SQL = """
WITH user_day AS (
  SELECT event_date, user_id, bool_or(event_type = 'purchase') AS bought, bool_or(event_type = 'view_product') AS viewed
  FROM user_events GROUP BY ALL
), sizes AS (
  SELECT event_date, count(user_id) FILTER (bought) AS purchase_users, count(user_id) FILTER (viewed) AS view_users
  FROM user_day GROUP BY event_date
)
SELECT *, if(view_users > 0, purchase_users::DOUBLE / view_users, NULL) AS purchase_conversion_rate FROM sizes
"""

PURCHASES_BY_SOURCE_SQL = """
SELECT traffic_source, COUNT(*) AS purchase_count FROM user_events
WHERE event_type = 'purchase' GROUP BY traffic_source
"""

SOURCE_PERFORMANCE_SQL = """
WITH did AS (SELECT DISTINCT traffic_source, user_id, event_type FROM user_events),
users AS (
  SELECT traffic_source, user_id, list_contains(list(event_type), 'purchase') AS bought,
         list_contains(list(event_type), 'view_product') AS viewed
  FROM did GROUP BY traffic_source, user_id
)
SELECT traffic_source, count(user_id) AS active_users,
       count(user_id) FILTER (bought) AS purchase_users, count(user_id) FILTER (viewed) AS view_users,
       if(view_users > 0, purchase_users::DOUBLE / view_users, NULL) AS purchase_conversion_rate
FROM users GROUP BY traffic_source
"""

DAILY_VIEWER_CONVERSION_SQL = """
WITH e AS (SELECT * FROM user_events WHERE user_id IS NOT NULL),
fv AS (
  SELECT user_id, event_date, MIN(event_ts) AS ts FROM e
  WHERE event_type = 'view_product' GROUP BY user_id, event_date
),
conv AS (
  SELECT fv.user_id, fv.event_date,
         EXISTS (SELECT 1 FROM e p WHERE p.user_id = fv.user_id AND p.event_type = 'purchase'
                 AND p.event_ts > fv.ts) AS converted
  FROM fv
)
SELECT event_date, COUNT(*) AS view_users,
       COUNT(CASE WHEN converted THEN 1 END) AS converted_users,
       CAST(COUNT(CASE WHEN converted THEN 1 END) AS DOUBLE) / COUNT(*) AS conversion_rate
FROM conv GROUP BY event_date
"""

ROLLING_ACTIVE_USERS_SQL = """
WITH ud AS (SELECT DISTINCT user_id, event_date AS day FROM user_events WHERE user_id IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM ud),
c AS (
  SELECT d.day,
         COUNT(DISTINCT CASE WHEN ud.day = d.day THEN ud.user_id END) AS dau,
         COUNT(DISTINCT CASE WHEN ud.day > d.day - 7 THEN ud.user_id END) AS wau,
         COUNT(DISTINCT ud.user_id) AS mau
  FROM days d LEFT JOIN ud ON ud.day <= d.day AND ud.day > d.day - 30
  GROUP BY d.day
)
SELECT day, dau, wau, mau, CAST(dau AS DOUBLE) / NULLIF(mau, 0) AS stickiness FROM c
"""

PURCHASE_ORDER_RECONCILIATION_SQL = """
WITH cur AS (
  SELECT * FROM shop_orders
  QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
ev AS (SELECT DISTINCT event_date AS day, user_id FROM user_events
       WHERE event_type = 'purchase' AND user_id IS NOT NULL),
od AS (SELECT DISTINCT order_date AS day, user_id FROM cur
       WHERE status = 'completed' AND user_id IS NOT NULL),
j AS (
  SELECT COALESCE(ev.day, od.day) AS day, ev.user_id IS NOT NULL AS e, od.user_id IS NOT NULL AS o
  FROM ev FULL OUTER JOIN od ON ev.day = od.day AND ev.user_id = od.user_id
)
SELECT day, COUNT(CASE WHEN e THEN 1 END) AS event_users, COUNT(CASE WHEN o THEN 1 END) AS order_users,
       COUNT(CASE WHEN e AND o THEN 1 END) AS matched_users,
       COUNT(CASE WHEN e AND NOT o THEN 1 END) AS events_only,
       COUNT(CASE WHEN o AND NOT e THEN 1 END) AS orders_only
FROM j GROUP BY day
"""

DAILY_KPI_TABLE_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) event_id, user_id, event_date, event_type FROM user_events
            ORDER BY event_id, received_ts),
cur AS (
  SELECT * FROM shop_orders
  QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
a AS (
  SELECT event_date AS day, COUNT(DISTINCT user_id) AS dau,
         COUNT(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS purchase_users,
         COUNT(DISTINCT CASE WHEN event_type = 'view_product' THEN user_id END) AS view_users
  FROM ev GROUP BY event_date
),
r AS (SELECT order_date AS day, COUNT(*) AS completed_orders, SUM(amount) AS gmv
      FROM cur WHERE status = 'completed' GROUP BY order_date)
SELECT COALESCE(a.day, r.day) AS day,
       COALESCE(a.dau, 0) AS dau, COALESCE(a.purchase_users, 0) AS purchase_users,
       COALESCE(a.view_users, 0) AS view_users,
       CAST(a.purchase_users AS DOUBLE) / NULLIF(a.view_users, 0) AS conversion_rate,
       COALESCE(r.completed_orders, 0) AS completed_orders,
       CAST(COALESCE(r.gmv, 0) AS DECIMAL(28,2)) AS gmv,
       CAST(COALESCE(r.gmv, 0) AS DOUBLE) / NULLIF(COALESCE(r.completed_orders, 0), 0) AS aov,
       CAST(COALESCE(r.gmv, 0) AS DOUBLE) / NULLIF(COALESCE(a.dau, 0), 0) AS arpu
FROM a FULL OUTER JOIN r ON a.day = r.day
"""
