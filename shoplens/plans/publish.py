"""Jobs that load raw tables and publish clean tables.

Each job reads from a tables folder, writes its table (and quarantine or
side tables) under ``out_dir`` -- by default a new folder for this run
inside the session's shared checkpoint folder -- and returns the written
table read back. Writes replace the previous table at the same path, so
rerunning a job over the same input gives the same table.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import with_scalars
from shoplens.operators import cleaning, customers, engagement
from shoplens.session import work_dir
from shoplens.sources import tables
from shoplens.sources.loaders import conform, read_raw
from shoplens.sources.schemas import APP_USERS, SHOP_ORDERS, USER_EVENTS
from shoplens.sources.sinks import read_current_version, read_table_at, write_next_version, write_table


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else work_dir(spark, job)


def load_users(spark: SparkSession, raw_path: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Conform raw profiles, quarantine bad rows, keep one row per user and write ``users``."""
    good, bad = conform(read_raw(spark, raw_path, "app_users", fmt), "app_users")
    write_table(bad, f"{out_dir}/quarantine")
    write_table(cleaning.distinct_users(good), f"{out_dir}/users")
    return read_table_at(spark, f"{out_dir}/users", APP_USERS.fieldNames())


def load_orders(spark: SparkSession, raw_path: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Conform raw order versions, quarantine bad rows and write the current version of each order."""
    good, bad = conform(read_raw(spark, raw_path, "shop_orders", fmt), "shop_orders")
    write_table(bad, f"{out_dir}/quarantine")
    write_table(cleaning.current_orders(good), f"{out_dir}/current_orders")
    return read_table_at(spark, f"{out_dir}/current_orders", SHOP_ORDERS.fieldNames())


def load_events(spark: SparkSession, raw_path: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Conform raw events, quarantine bad rows, keep each event's first delivery, write by event date."""
    good, bad = conform(read_raw(spark, raw_path, "user_events", fmt), "user_events")
    write_table(bad, f"{out_dir}/quarantine")
    write_table(
        cleaning.first_deliveries(good), f"{out_dir}/events", partition_by=["event_date"],
    )
    return read_table_at(spark, f"{out_dir}/events", USER_EVENTS.fieldNames())


def upsert_orders(spark: SparkSession, store: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of order versions into the current orders kept in ``store``; the first batch founds it.

    The merged table is written beside the stored one and then takes its place, so a stop loses no
    orders. Reapplying a batch leaves the orders unchanged.
    """
    stored = read_current_version(spark, store, SHOP_ORDERS)
    write_next_version(cleaning.merge_versions(stored, batch), store)
    return read_current_version(spark, store, SHOP_ORDERS)


def run_load_app_users(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load raw profiles into the users table (one row per user), quarantining bad rows."""
    return load_users(spark, tables.table_path(tables_dir, "app_users"), _out(spark, "load_app_users", out_dir))


def run_load_shop_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collapse raw order versions into the current-orders table, quarantining bad rows."""
    return load_orders(spark, tables.table_path(tables_dir, "shop_orders"), _out(spark, "load_shop_orders", out_dir))


def run_load_user_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load raw events into the events table by event date, one row per event, quarantining bad rows."""
    return load_events(spark, tables.table_path(tables_dir, "user_events"), _out(spark, "load_user_events", out_dir))


def run_clean_experiment_assignments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one variant per (experiment, user) with a conflict flag, and the conflicting users apart."""
    out = _out(spark, "clean_experiment_assignments", out_dir)
    exposures = cleaning.exposures(tables.ab_assignments(spark, tables_dir))
    write_table(exposures, f"{out}/assignments")
    cleaned = read_table_at(spark, f"{out}/assignments", ["experiment", "user_id", "variant", "assigned_ts", "conflict"])
    write_table(cleaned.where(F.col("conflict")).select("experiment", "user_id"), f"{out}/quarantine")
    return cleaned


def run_daily_kpi_table(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, days: Sequence[str] | None = None
) -> DataFrame:
    """Publish the daily KPI table partitioned by day.

    With ``days`` only those days are read and rewritten; otherwise the whole
    table is replaced. A rerun day without events or completed orders leaves a row
    with ``present`` false, which replaces its former row and is not read back.
    """
    out = _out(spark, "daily_kpi_table", out_dir)
    events, orders = tables.user_events(spark, tables_dir), tables.shop_orders(spark, tables_dir)
    present = F.lit(True).alias("present")
    if days is None:
        kpis = engagement.daily_kpis(events, orders).select("*", present)
    else:
        wanted = [datetime.date.fromisoformat(str(d)) for d in days]
        events, orders = events.where(F.col("event_date").isin(wanted)), orders.where(F.col("order_date").isin(wanted))
        found = engagement.daily_kpis(events, orders).select("*", present)
        kpis = spark.createDataFrame([(d,) for d in wanted], "day date").distinct().join(found, "day", "left")
        kpis = kpis.withColumn("present", F.coalesce("present", F.lit(False)))
    write_table(kpis, f"{out}/daily_kpis", partition_by=["day"], replace_partitions_only=days is not None)
    cols = ["day", "dau", "purchase_users", "view_users", "conversion_rate", "completed_orders", "gmv", "aov", "arpu"]
    return read_table_at(spark, f"{out}/daily_kpis", [*cols, "present"]).where("present").select(*cols)


def run_user_value_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish one row per known user with order value measures, replacing the previous run."""
    out = _out(spark, "user_value_table", out_dir)
    value = customers.user_value(tables.app_users(spark, tables_dir), tables.shop_orders(spark, tables_dir))
    write_table(value, f"{out}/user_value")
    return read_table_at(spark, f"{out}/user_value", value.columns)


def run_order_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every state of each order with its period, so that revenue can be restated as of any moment."""
    out = _out(spark, "order_history", out_dir)
    history = cleaning.order_states(tables.shop_orders(spark, tables_dir))
    write_table(history, f"{out}/order_history")
    return read_table_at(spark, f"{out}/order_history", history.columns)


def run_erase_deleted_accounts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the activity tables without the ids of accounts that have no profile, and count what was erased.

    Events and orders stay without their user, so totals hold; exposures and conversions of such accounts
    go. ``out_dir`` gets the four tables under their own names. It must not be the folder that is read.
    """
    out = _out(spark, "erase_deleted_accounts", out_dir)
    if out == tables_dir.rstrip("/"):
        raise ValueError("out_dir must differ from tables_dir: the tables can't replace themselves while they are read")
    users = tables.app_users(spark, tables_dir)
    reports = []
    for name, read, by, keep_rows in (
        ("user_events", tables.user_events, "event_id", True),
        ("shop_orders", tables.shop_orders, "order_id", True),
        ("ab_assignments", tables.ab_assignments, "assigned_ts", False),
        ("ab_conversions", tables.ab_conversions, "converted_ts", False),
    ):
        activity = read(spark, tables_dir)
        write_table(cleaning.without_deleted_accounts(activity, users, by, keep_rows), tables.table_path(out, name))
        erased = F.col("deleted")
        found = cleaning.account_rows(activity, users).agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_before"),
            F.coalesce(F.sum(F.when(erased, F.col("rows"))), F.lit(0)).alias("erased_rows"),
            F.count(F.when(erased, True)).alias("erased_accounts"),
        )
        written = read(spark, out).agg(F.count(F.lit(1)).alias("rows_after"))
        reports.append(
            with_scalars(found, written).select(
                F.lit(name).alias("table_name"), "rows_before", "rows_after", "erased_rows", "erased_accounts"
            )
        )
    return reduce(DataFrame.unionByName, reports)


ERASE_DELETED_ACCOUNTS_SQL = """
WITH a AS (
  SELECT 'user_events' AS table_name, user_id, TRUE AS stays FROM user_events
  UNION ALL SELECT 'shop_orders', user_id, TRUE FROM shop_orders
  UNION ALL SELECT 'ab_assignments', user_id, FALSE FROM ab_assignments
  UNION ALL SELECT 'ab_conversions', user_id, FALSE FROM ab_conversions
),
d AS (SELECT *, user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = a.user_id) AS gone FROM a)
SELECT table_name, COUNT(*) AS rows_before, COUNT(*) FILTER (stays OR NOT gone) AS rows_after,
       COUNT(*) FILTER (gone) AS erased_rows, COUNT(DISTINCT user_id) FILTER (gone) AS erased_accounts
FROM d GROUP BY table_name
"""

ORDER_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM shop_orders),
n AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at) AS i FROM v),
s AS (
  SELECT b.* FROM n b LEFT JOIN n a ON a.order_id = b.order_id AND a.i = b.i - 1
  WHERE a.order_id IS NULL OR a.user_id IS DISTINCT FROM b.user_id OR a.order_date IS DISTINCT FROM b.order_date
     OR a.amount IS DISTINCT FROM b.amount OR a.status IS DISTINCT FROM b.status
),
p AS (SELECT *, (SELECT MIN(x.updated_at) FROM s x WHERE x.order_id = s.order_id AND x.updated_at > s.updated_at) AS valid_to FROM s)
SELECT order_id, user_id, order_date, amount, status, updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current FROM p
"""

LOAD_APP_USERS_SQL = """
SELECT DISTINCT ON (user_id) user_id, signup_date, country, device FROM app_users WHERE user_id IS NOT NULL
"""

LOAD_SHOP_ORDERS_SQL = """
SELECT order_id, user_id, order_date, amount, status, updated_at FROM shop_orders
QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
"""

LOAD_USER_EVENTS_SQL = """
SELECT DISTINCT ON (event_id) event_id, user_id, event_ts, event_date, event_type, traffic_source, page_url, received_ts
FROM user_events ORDER BY event_id, received_ts
"""
