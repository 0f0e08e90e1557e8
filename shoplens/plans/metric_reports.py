"""Jobs over a tables folder: revenue, activity and conversion metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import engagement, revenue
from shoplens.sources import tables


def run_daily_gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.daily_gmv(tables.shop_orders(spark, tables_dir))


def run_daily_aov(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.daily_aov(tables.shop_orders(spark, tables_dir))


def run_daily_arpu(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.daily_arpu(tables.user_events(spark, tables_dir), tables.shop_orders(spark, tables_dir))


def run_cumulative_gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.cumulative_gmv(tables.shop_orders(spark, tables_dir))


def run_gmv_moving_avg(spark: SparkSession, tables_dir: str, n: int = 7) -> DataFrame:
    return revenue.gmv_moving_avg(tables.shop_orders(spark, tables_dir), n)


def run_gmv_moving_avg_calendar(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    return revenue.gmv_moving_avg_calendar(tables.shop_orders(spark, tables_dir), days)


def run_new_vs_returning_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.new_vs_returning_buyers(tables.shop_orders(spark, tables_dir))


def run_order_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.order_status_mix(tables.shop_orders(spark, tables_dir))


def run_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.daily_active_users(tables.user_events(spark, tables_dir))


def run_daily_purchase_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.daily_purchase_users(tables.user_events(spark, tables_dir))


def run_daily_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.daily_conversion(tables.user_events(spark, tables_dir))


def run_purchases_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.purchases_by_source(tables.user_events(spark, tables_dir))


def run_source_conversion(spark: SparkSession, tables_dir: str, view: str = "view") -> DataFrame:
    return engagement.source_conversion(tables.user_events(spark, tables_dir), view)


def run_source_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.source_performance(tables.user_events(spark, tables_dir))


def run_daily_viewer_conversion(spark: SparkSession, tables_dir: str, horizon_days: float | None = None) -> DataFrame:
    return engagement.daily_viewer_conversion(tables.user_events(spark, tables_dir), horizon_days)


def run_rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.rolling_active_users(tables.user_events(spark, tables_dir))


def run_purchase_order_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.purchase_order_reconciliation(
        tables.user_events(spark, tables_dir), tables.shop_orders(spark, tables_dir)
    )
