"""Jobs over a tables folder: profile segments and per-user value.

Each ``run_*`` function takes a session and the folder holding the shop's
tables, reads what it needs and returns the lazy result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import customers, segments
from shoplens.sources import tables


def run_users_in_country(spark: SparkSession, tables_dir: str, country: str = "US") -> DataFrame:
    return segments.users_in_country(tables.app_users(spark, tables_dir), country)


def run_users_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.users_by_country(tables.app_users(spark, tables_dir))


def run_users_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.users_by_device(tables.app_users(spark, tables_dir))


def run_orders_with_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.orders_with_users(tables.app_users(spark, tables_dir), tables.shop_orders(spark, tables_dir))


def run_avg_order_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.avg_order_by_device(tables.app_users(spark, tables_dir), tables.shop_orders(spark, tables_dir))


def run_device_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.device_performance(tables.shop_orders(spark, tables_dir), tables.app_users(spark, tables_dir))


def run_country_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.country_performance(tables.shop_orders(spark, tables_dir), tables.app_users(spark, tables_dir))


def run_user_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.user_order_totals(tables.shop_orders(spark, tables_dir))


def run_users_above_spend(spark: SparkSession, tables_dir: str, threshold: float = 100) -> DataFrame:
    return customers.users_above_spend(tables.shop_orders(spark, tables_dir), threshold)


def run_high_value_profiles(spark: SparkSession, tables_dir: str, threshold: float = 200) -> DataFrame:
    return customers.high_value_profiles(
        tables.app_users(spark, tables_dir), tables.shop_orders(spark, tables_dir), threshold
    )


def run_high_value_users(spark: SparkSession, tables_dir: str, threshold: float = 200) -> DataFrame:
    return customers.high_value_users(
        tables.shop_orders(spark, tables_dir), tables.app_users(spark, tables_dir), threshold
    )


def run_repeat_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.repeat_purchase_rate(tables.shop_orders(spark, tables_dir))


def run_lapsed_buyers(spark: SparkSession, tables_dir: str, lapse_days: int = 60) -> DataFrame:
    return customers.lapsed_buyers(tables.shop_orders(spark, tables_dir), lapse_days)


def run_rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.rfm_segments(tables.shop_orders(spark, tables_dir))


def run_signup_to_first_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.signup_to_first_order(tables.app_users(spark, tables_dir), tables.shop_orders(spark, tables_dir))
