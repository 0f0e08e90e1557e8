"""User segments and order metrics by profile attributes.

Joins between orders and profiles aggregate the orders per user first, so
the join moves one row per buyer instead of one per order, and a heavy buyer
cannot skew the join. Profile copies still multiply the per-user totals
exactly as they would multiply raw order rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import ratio, status_is
from shoplens.operators.cleaning import current_orders, distinct_users

USER_COLUMNS = ("user_id", "signup_date", "country", "device")


def users_in_country(users: DataFrame, country: str = "US") -> DataFrame:
    """Profile rows whose country equals ``country`` exactly (case and spaces count)."""
    return users.where(F.col("country") == F.lit(country)).select(*USER_COLUMNS)


def users_by_attribute(users: DataFrame, attribute: str) -> DataFrame:
    """Profile row count per exact value of ``attribute``; null is its own group."""
    return users.groupBy(attribute).agg(F.count(F.lit(1)).alias("user_count"))


def users_by_country(users: DataFrame) -> DataFrame:
    """Profile row count per exact country value; repeated rows count each time."""
    return users_by_attribute(users, "country")


def users_by_device(users: DataFrame) -> DataFrame:
    """Profile row count per exact device value; repeated rows count each time."""
    return users_by_attribute(users, "device")


def orders_with_users(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Every (profile row, order row) pair with equal non-null user id."""
    order_cols = [c for c in orders.columns if c != "user_id"]
    return users.select(*USER_COLUMNS).join(orders, "user_id", "inner").select(*USER_COLUMNS, *order_cols)


def _per_user(orders: DataFrame) -> DataFrame:
    return orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("amount").alias("priced"),
        F.sum("amount").alias("spend"),
    )


def avg_order_by_device(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean non-null order amount per device over matching (profile, order) pairs, all statuses."""
    per_user = _per_user(orders.where(F.col("user_id").isNotNull()))
    pairs = users.select("user_id", "device").join(per_user, "user_id", "inner")
    return pairs.groupBy("device").agg(
        ratio(F.sum("spend"), F.sum("priced")).alias("average_amount")
    )


def device_performance(orders: DataFrame, users: DataFrame, completed: str = "completed") -> DataFrame:
    """Completed orders, GMV and AOV per device; orders without a profile fall under a null device."""
    per_user = _per_user(orders.where(status_is(completed)))
    pairs = per_user.join(users.select("user_id", "device"), "user_id", "left")
    return pairs.groupBy("device").agg(
        F.sum("rows").alias("completed_order_count"),
        F.sum("spend").cast("decimal(28,2)").alias("total_gmv"),
    ).withColumn("aov", ratio("total_gmv", "completed_order_count"))


def country_performance(orders: DataFrame, users: DataFrame, completed: str = "completed") -> DataFrame:
    """Current completed orders, buyers, GMV and AOV per profile country (exact strings)."""
    current = current_orders(orders.select("order_id", "user_id", "amount", "status", "updated_at"))
    per_user = _per_user(current.where(status_is(completed)))
    profiles = distinct_users(users.select("user_id", "country"))
    joined = per_user.join(profiles, "user_id", "left")
    return joined.groupBy("country").agg(
        F.sum("rows").alias("completed_orders"),
        F.count("user_id").alias("buyers"),
        F.sum("spend").cast("decimal(28,2)").alias("gmv"),
    ).withColumn("aov", ratio("gmv", "completed_orders"))


USERS_IN_COUNTRY_SQL = """
SELECT user_id, signup_date, country, device FROM app_users WHERE country = 'US'
"""

USERS_BY_COUNTRY_SQL = """
SELECT country, COUNT(*) AS user_count FROM app_users GROUP BY country
"""

USERS_BY_DEVICE_SQL = """
SELECT device, COUNT(*) AS user_count FROM app_users GROUP BY device
"""

ORDERS_WITH_USERS_SQL = """
SELECT u.user_id, u.signup_date, u.country, u.device,
       o.order_id, o.order_date, o.amount, o.status, o.updated_at
FROM app_users u JOIN shop_orders o ON o.user_id = u.user_id
"""

AVG_ORDER_BY_DEVICE_SQL = """
SELECT u.device, CAST(AVG(o.amount) AS DOUBLE) AS average_amount
FROM app_users u JOIN shop_orders o ON o.user_id = u.user_id
GROUP BY u.device
"""

DEVICE_PERFORMANCE_SQL = """
SELECT u.device,
       COUNT(*) AS completed_order_count,
       CAST(SUM(o.amount) AS DECIMAL(28,2)) AS total_gmv,
       CAST(SUM(o.amount) AS DOUBLE) / NULLIF(COUNT(*), 0) AS aov
FROM shop_orders o LEFT JOIN app_users u ON o.user_id = u.user_id
WHERE o.status = 'completed'
GROUP BY u.device
"""

COUNTRY_PERFORMANCE_SQL = """
WITH cur AS (
  SELECT * FROM shop_orders
  QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), prof AS (SELECT DISTINCT user_id, country FROM app_users)
SELECT p.country,
       COUNT(*) AS completed_orders,
       COUNT(DISTINCT o.user_id) AS buyers,
       CAST(SUM(o.amount) AS DECIMAL(28,2)) AS gmv,
       CAST(SUM(o.amount) AS DOUBLE) / NULLIF(COUNT(*), 0) AS aov
FROM cur o LEFT JOIN prof p ON o.user_id = p.user_id
WHERE o.status = 'completed'
GROUP BY p.country
"""
