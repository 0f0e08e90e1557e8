"""Readers for the shop's tables.

A *tables folder* holds one Parquet dataset per table, named
``<table>.parquet``. Readers return the raw rows lazily; Catalyst prunes
the columns and pushes filters into the scan, so callers select only what
they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*schema.fieldNames())


def app_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_users")


def shop_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_orders")


def user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_events")


def ab_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ab_assignments")


def ab_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ab_conversions")
