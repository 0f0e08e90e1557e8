"""Jobs over a tables folder: sessions, related products and experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import audiences, breaks, experiments, journeys, models, paths, quality, recommendations, sessions
from shoplens.session import work_dir
from shoplens.sources import tables
from shoplens.sources.sinks import write_table


def run_user_sessions(spark: SparkSession, tables_dir: str, gap_minutes: float = 30) -> DataFrame:
    return sessions.user_sessions(tables.user_events(spark, tables_dir), gap_minutes)


def run_session_conversion_by_source(spark: SparkSession, tables_dir: str, gap_minutes: float = 30) -> DataFrame:
    return sessions.session_conversion_by_source(tables.user_events(spark, tables_dir), gap_minutes)


def run_ab_test_results(spark: SparkSession, tables_dir: str, control: str = "control") -> DataFrame:
    return experiments.ab_test_results(
        tables.ab_assignments(spark, tables_dir), tables.ab_conversions(spark, tables_dir), control
    )


def run_experiment_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiments.experiment_revenue(tables.ab_assignments(spark, tables_dir), tables.shop_orders(spark, tables_dir))


def run_experiment_revenue_effect(spark: SparkSession, tables_dir: str, control: str = "control") -> DataFrame:
    return experiments.experiment_revenue_effect(
        tables.ab_assignments(spark, tables_dir), tables.shop_orders(spark, tables_dir), control
    )


def run_experiment_split_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiments.experiment_split_check(tables.ab_assignments(spark, tables_dir))


def run_sequential_ab_test(
    spark: SparkSession,
    tables_dir: str,
    control: str = "control",
    window_days: int = 7,
    tau: float = 0.01,
    alpha: float = 0.05,
) -> DataFrame:
    return experiments.sequential_ab_test(
        tables.ab_assignments(spark, tables_dir), tables.ab_conversions(spark, tables_dir), control, window_days, tau, alpha
    )


def run_related_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return recommendations.related_products(tables.user_events(spark, tables_dir), k)


def run_unseen_product_suggestions(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return recommendations.unseen_product_suggestions(tables.user_events(spark, tables_dir), k)


def run_bootstrap_ab_intervals(spark: SparkSession, tables_dir: str, control: str = "control") -> DataFrame:
    return experiments.bootstrap_ab_intervals(
        tables.ab_assignments(spark, tables_dir), tables.ab_conversions(spark, tables_dir), control
    )


def run_rfm_kmeans_segments(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    return models.rfm_kmeans_segments(tables.shop_orders(spark, tables_dir), k)


def run_churn_propensity(spark: SparkSession, tables_dir: str, horizon_days: int = 30) -> DataFrame:
    return models.churn_propensity(
        tables.user_events(spark, tables_dir), tables.shop_orders(spark, tables_dir), tables.app_users(spark, tables_dir), horizon_days
    )


def run_repeat_purchase_propensity(spark: SparkSession, tables_dir: str, window_days: int = 60) -> DataFrame:
    return models.repeat_purchase_propensity(
        tables.shop_orders(spark, tables_dir),
        tables.user_events(spark, tables_dir),
        tables.app_users(spark, tables_dir),
        window_days,
    )


def run_audience_overlap(
    spark: SparkSession, tables_dir: str, start_date: str | None = None, end_date: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write the sketches of each day and source, which answer any later period too, and compare the sources' users."""
    out = out_dir or work_dir(spark, "audiences")
    write_table(audiences.daily_audiences(tables.user_events(spark, tables_dir)), f"{out}/daily_audiences")
    return audiences.audience_overlap(spark.read.parquet(f"{out}/daily_audiences"), start_date, end_date)


def run_kpi_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audiences.kpi_cube(tables.user_events(spark, tables_dir), tables.app_users(spark, tables_dir))


def run_removal_effect_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.removal_effect_attribution(tables.user_events(spark, tables_dir))


def run_orders_as_of_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.orders_as_of_event(tables.user_events(spark, tables_dir), tables.shop_orders(spark, tables_dir))


def run_event_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.event_arrival_delay(tables.user_events(spark, tables_dir))


def run_metric_breaks(spark: SparkSession, tables_dir: str, min_days: int = 7) -> DataFrame:
    return breaks.metric_breaks(tables.user_events(spark, tables_dir), min_days)


def run_frequent_session_paths(
    spark: SparkSession, tables_dir: str, gap_minutes: float = 30, min_share: float = 0.05, max_length: int = 5
) -> DataFrame:
    return paths.frequent_session_paths(tables.user_events(spark, tables_dir), gap_minutes, min_share, max_length)
