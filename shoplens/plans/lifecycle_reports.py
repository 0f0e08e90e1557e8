"""Jobs over a tables folder: attribution, funnels, retention and cohorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import attribution, lifecycle
from shoplens.sources import tables


def run_top_spenders_by_source(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return attribution.top_spenders_by_source(tables.shop_orders(spark, tables_dir), tables.user_events(spark, tables_dir), k)


def run_top_spenders_first_touch(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return attribution.top_spenders_first_touch(
        tables.shop_orders(spark, tables_dir), tables.user_events(spark, tables_dir), k
    )


def run_revenue_attribution(spark: SparkSession, tables_dir: str, lookback_days: int = 30) -> DataFrame:
    return attribution.revenue_attribution(
        tables.shop_orders(spark, tables_dir), tables.user_events(spark, tables_dir), lookback_days
    )


def run_ordered_funnel(
    spark: SparkSession,
    tables_dir: str,
    steps: Sequence[str] = lifecycle.DEFAULT_STEPS,
    window_days: float | None = None,
) -> DataFrame:
    return lifecycle.ordered_funnel(tables.user_events(spark, tables_dir), steps, window_days)


def run_funnel_by_source(
    spark: SparkSession,
    tables_dir: str,
    steps: Sequence[str] = lifecycle.DEFAULT_STEPS,
    window_days: float | None = 3,
) -> DataFrame:
    return lifecycle.funnel_by_source(tables.user_events(spark, tables_dir), steps, window_days)


def run_daily_retention(spark: SparkSession, tables_dir: str, max_offset: int = 30) -> DataFrame:
    return lifecycle.daily_retention(tables.user_events(spark, tables_dir), max_offset)


def run_retention_by_first_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.retention_by_first_source(tables.user_events(spark, tables_dir))


def run_cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.cohort_revenue(tables.shop_orders(spark, tables_dir))


def run_ltv_by_signup_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.ltv_by_signup_cohort(tables.app_users(spark, tables_dir), tables.shop_orders(spark, tables_dir))


def run_repeat_purchase_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.repeat_purchase_survival(tables.shop_orders(spark, tables_dir))
