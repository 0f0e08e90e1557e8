"""Revenue over time: GMV, order value, revenue per active user, running and moving totals.

Daily metrics reduce orders to one row per day with a hash aggregate before
any window runs. Windows without a partition key (running totals, moving
averages) then work on at most one row per calendar day, which stays small
at any data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import ratio, status_is
from shoplens.operators.cleaning import current_orders


def _completed(orders: DataFrame, completed: str) -> DataFrame:
    return orders.where(status_is(completed))


def daily_gmv(orders: DataFrame, completed: str = "completed") -> DataFrame:
    """Completed order rows and their GMV (sum of non-null amounts) per order date."""
    return _completed(orders, completed).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("amount").alias("gmv"),
    )


def daily_aov(orders: DataFrame, completed: str = "completed") -> DataFrame:
    """GMV over completed row count per day; null amounts count in the denominator."""
    return _completed(orders, completed).groupBy("order_date").agg(
        ratio(F.sum("amount"), F.count(F.lit(1))).alias("aov")
    )


def daily_arpu(events: DataFrame, orders: DataFrame, completed: str = "completed") -> DataFrame:
    """Completed GMV per active user for every event date; revenue-only days are dropped."""
    active = events.groupBy("event_date").agg(F.count_distinct("user_id").alias("dau"))
    revenue = _completed(orders, completed).groupBy("order_date").agg(F.sum("amount").alias("gmv"))
    joined = active.join(revenue, active["event_date"] == revenue["order_date"], "left")
    gmv = F.coalesce(F.col("gmv"), F.lit(0)).cast("decimal(28,2)")
    return joined.select("event_date", "dau", gmv.alias("daily_gmv"), ratio(gmv, "dau").alias("arpu"))


def cumulative_gmv(orders: DataFrame, completed: str = "completed") -> DataFrame:
    """Daily completed count and GMV with running totals over the days so far."""
    daily = _completed(orders, completed).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("completed_order_count"),
        F.sum("amount").alias("daily_gmv"),
    )
    so_far = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "order_date",
        "completed_order_count",
        "daily_gmv",
        F.sum("completed_order_count").over(so_far).cast("long").alias("cumulative_order_count"),
        F.sum("daily_gmv").over(so_far).alias("cumulative_gmv"),
    )


def gmv_moving_avg(orders: DataFrame, n: int = 7, completed: str = "completed") -> DataFrame:
    """Mean daily GMV over this and the ``n - 1`` previous days that have completed orders."""
    daily = _completed(orders, completed).groupBy("order_date").agg(F.sum("amount").alias("gmv"))
    last_n = Window.orderBy("order_date").rowsBetween(-(n - 1), Window.currentRow)
    return daily.select(
        "order_date",
        "gmv",
        ratio(F.sum("gmv").over(last_n), F.count("gmv").over(last_n)).alias("gmv_7day_moving_avg"),
    )


def gmv_moving_avg_calendar(orders: DataFrame, days: int = 7, completed: str = "completed") -> DataFrame:
    """Daily GMV on every calendar day of the order range (0 when none) and its calendar moving mean."""
    done = _completed(orders, completed)
    daily = done.groupBy("order_date").agg(F.sum("amount").alias("gmv"))
    spine = done.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("order_date")
    )
    filled = spine.join(daily, "order_date", "left").withColumn(
        "gmv", F.coalesce(F.col("gmv"), F.lit(0)).cast("decimal(28,2)")
    )
    frame = Window.orderBy("order_date").rowsBetween(-(days - 1), Window.currentRow)
    return filled.select(
        "order_date",
        "gmv",
        ratio(F.sum("gmv").over(frame), F.count("gmv").over(frame)).alias("gmv_7day_moving_avg"),
    )


def new_vs_returning_buyers(orders: DataFrame, completed: str = "completed") -> DataFrame:
    """Per day, first-time versus returning buyers and their GMV, over current completed orders."""
    current = current_orders(orders.select("order_id", "user_id", "order_date", "amount", "status", "updated_at"))
    user_days = (
        current.where(status_is(completed) & F.col("user_id").isNotNull())
        .groupBy("user_id", "order_date")
        .agg(F.sum("amount").alias("gmv"))
    )
    first_day = user_days.groupBy("user_id").agg(F.min("order_date").alias("first_day"))
    tagged = user_days.join(first_day, "user_id").withColumn("is_new", F.col("order_date") == F.col("first_day"))
    zero = F.lit(0).cast("decimal(28,2)")
    return tagged.groupBy("order_date").agg(
        F.count(F.when(F.col("is_new"), True)).alias("new_buyers"),
        F.count(F.when(~F.col("is_new"), True)).alias("returning_buyers"),
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("gmv"))), zero).cast("decimal(28,2)").alias("new_gmv"),
        F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("gmv"))), zero).cast("decimal(28,2)").alias("returning_gmv"),
    )


def order_status_mix(
    orders: DataFrame, completed: str = "completed", cancelled: str = "cancelled", refunded: str = "refunded"
) -> DataFrame:
    """Per order date, current orders and the shares completed, cancelled and refunded.

    Orders are taken at their current version and statuses compare exactly;
    other or null statuses count only in ``orders``.
    """
    current = current_orders(orders.select("order_id", "order_date", "status", "updated_at"))
    counts = current.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(status_is(completed), True)).alias("completed_orders"),
        F.count(F.when(status_is(cancelled), True)).alias("cancelled_orders"),
        F.count(F.when(status_is(refunded), True)).alias("refunded_orders"),
    )
    return counts.select(
        "order_date",
        "orders",
        "completed_orders",
        "cancelled_orders",
        "refunded_orders",
        ratio("completed_orders", "orders").alias("completion_rate"),
        ratio("cancelled_orders", "orders").alias("cancellation_rate"),
        ratio("refunded_orders", "orders").alias("refund_rate"),
    )


ORDER_STATUS_MIX_SQL = """
WITH cur AS (
  SELECT * FROM shop_orders
  QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), c AS (
  SELECT order_date, COUNT(*) AS orders,
         COUNT(CASE WHEN status = 'completed' THEN 1 END) AS completed_orders,
         COUNT(CASE WHEN status = 'cancelled' THEN 1 END) AS cancelled_orders,
         COUNT(CASE WHEN status = 'refunded' THEN 1 END) AS refunded_orders
  FROM cur GROUP BY order_date
)
SELECT order_date, orders, completed_orders, cancelled_orders, refunded_orders,
       CAST(completed_orders AS DOUBLE) / orders AS completion_rate,
       CAST(cancelled_orders AS DOUBLE) / orders AS cancellation_rate,
       CAST(refunded_orders AS DOUBLE) / orders AS refund_rate
FROM c
"""

DAILY_GMV_SQL = """
SELECT order_date, COUNT(*) AS order_count, CAST(SUM(amount) AS DECIMAL(28,2)) AS gmv
FROM shop_orders WHERE status = 'completed' GROUP BY order_date
"""

DAILY_AOV_SQL = """
SELECT order_date, CAST(SUM(amount) AS DOUBLE) / COUNT(*) AS aov
FROM shop_orders WHERE status = 'completed' GROUP BY order_date
"""

DAILY_ARPU_SQL = """
WITH a AS (SELECT event_date, COUNT(DISTINCT user_id) AS dau FROM user_events GROUP BY event_date),
r AS (SELECT order_date, SUM(amount) AS gmv FROM shop_orders WHERE status = 'completed' GROUP BY order_date)
SELECT a.event_date, a.dau, CAST(COALESCE(r.gmv, 0) AS DECIMAL(28,2)) AS daily_gmv,
       CAST(COALESCE(r.gmv, 0) AS DOUBLE) / NULLIF(a.dau, 0) AS arpu
FROM a LEFT JOIN r ON a.event_date = r.order_date
"""

CUMULATIVE_GMV_SQL = """
WITH d AS (
  SELECT order_date, COUNT(*) AS completed_order_count, CAST(SUM(amount) AS DECIMAL(28,2)) AS daily_gmv
  FROM shop_orders WHERE status = 'completed' GROUP BY order_date
)
SELECT order_date, completed_order_count, daily_gmv,
       CAST(SUM(completed_order_count) OVER (ORDER BY order_date) AS BIGINT) AS cumulative_order_count,
       CAST(SUM(daily_gmv) OVER (ORDER BY order_date) AS DECIMAL(38,2)) AS cumulative_gmv
FROM d
"""

GMV_MOVING_AVG_SQL = """
WITH d AS (
  SELECT order_date, CAST(SUM(amount) AS DECIMAL(28,2)) AS gmv
  FROM shop_orders WHERE status = 'completed' GROUP BY order_date
)
SELECT order_date, gmv,
       CAST(SUM(gmv) OVER w AS DOUBLE) / NULLIF(COUNT(gmv) OVER w, 0) AS gmv_7day_moving_avg
FROM d WINDOW w AS (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

GMV_MOVING_AVG_CALENDAR_SQL = """
WITH c AS (SELECT * FROM shop_orders WHERE status = 'completed'),
days AS (
  SELECT CAST(unnest(generate_series(MIN(order_date), MAX(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date FROM c
),
d AS (SELECT order_date, SUM(amount) AS gmv FROM c GROUP BY order_date),
f AS (SELECT days.order_date, CAST(COALESCE(d.gmv, 0) AS DECIMAL(28,2)) AS gmv FROM days LEFT JOIN d USING (order_date))
SELECT order_date, gmv,
       CAST(SUM(gmv) OVER w AS DOUBLE) / COUNT(*) OVER w AS gmv_7day_moving_avg
FROM f WINDOW w AS (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

NEW_VS_RETURNING_BUYERS_SQL = """
WITH cur AS (
  SELECT * FROM shop_orders
  QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), c AS (SELECT * FROM cur WHERE status = 'completed' AND user_id IS NOT NULL),
f AS (SELECT user_id, MIN(order_date) AS first_day FROM c GROUP BY user_id)
SELECT c.order_date,
       COUNT(DISTINCT CASE WHEN c.order_date = f.first_day THEN c.user_id END) AS new_buyers,
       COUNT(DISTINCT CASE WHEN c.order_date > f.first_day THEN c.user_id END) AS returning_buyers,
       CAST(COALESCE(SUM(CASE WHEN c.order_date = f.first_day THEN c.amount END), 0) AS DECIMAL(28,2)) AS new_gmv,
       CAST(COALESCE(SUM(CASE WHEN c.order_date > f.first_day THEN c.amount END), 0) AS DECIMAL(28,2)) AS returning_gmv
FROM c JOIN f USING (user_id)
GROUP BY c.order_date
"""
