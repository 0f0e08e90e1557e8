"""Jobs over a tables folder: order and event sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import sequences
from shoplens.sources import tables


def run_order_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.order_sequence(tables.shop_orders(spark, tables_dir))


def run_first_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.first_order(tables.shop_orders(spark, tables_dir))


def run_latest_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.latest_order(tables.shop_orders(spark, tables_dir))


def run_order_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.order_gaps(tables.shop_orders(spark, tables_dir))


def run_running_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.running_spend(tables.shop_orders(spark, tables_dir))


def run_running_spend_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.running_spend_per_order(tables.shop_orders(spark, tables_dir))


def run_order_amount_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.order_amount_rank(tables.shop_orders(spark, tables_dir))


def run_first_purchase_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.first_purchase_event(tables.user_events(spark, tables_dir))


def run_event_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.event_gaps(tables.user_events(spark, tables_dir))


def run_next_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.next_event(tables.user_events(spark, tables_dir))


def run_event_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.event_transition_counts(tables.user_events(spark, tables_dir))


def run_time_to_first_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.time_to_first_purchase(tables.user_events(spark, tables_dir))
