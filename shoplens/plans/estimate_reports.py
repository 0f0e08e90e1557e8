"""Jobs over a tables folder: approximate metrics and the raw-data quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import approx, quality
from shoplens.sources import tables


def run_approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_active_users(tables.user_events(spark, tables_dir))


def run_approx_source_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_source_reach(tables.user_events(spark, tables_dir))


def run_approx_order_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_order_amount_quantiles(tables.shop_orders(spark, tables_dir))


def run_approx_rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_rolling_active_users(tables.user_events(spark, tables_dir))


def run_approx_top_active_users(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    return approx.approx_top_active_users(tables.user_events(spark, tables_dir), share)


def run_raw_quality_report(spark: SparkSession, tables_dir: str, lateness_minutes: float = 60) -> DataFrame:
    return quality.raw_quality_report(
        tables.app_users(spark, tables_dir),
        tables.shop_orders(spark, tables_dir),
        tables.user_events(spark, tables_dir),
        tables.ab_assignments(spark, tables_dir),
        tables.ab_conversions(spark, tables_dir),
        lateness_minutes,
    )
