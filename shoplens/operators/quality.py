"""Defect counts of the raw tables, to check a load before metrics are published.

Each table is scanned by one aggregate for row, key and null counts, plus a
distinct over hashes of whole rows and, where the table refers to users, an anti join
against the profile ids. The result is a long table of
(table_name, check, affected).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import MICROS_PER_HOUR, micros_between, ratio, with_scalars

USER_TABLES = ("shop_orders", "user_events", "ab_assignments", "ab_conversions")


def _long(table: str, wide: DataFrame) -> DataFrame:
    cols = wide.columns
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    return wide.selectExpr(f"stack({len(cols)}, {pairs}) AS (check, affected)").select(
        F.lit(table).alias("table_name"), "check", F.col("affected").cast("long").alias("affected")
    )


def table_checks(name: str, df: DataFrame, user_ids: DataFrame | None = None, late_after_micros: int | None = None) -> DataFrame:
    """Rows, repeated rows, repeated keys, per-column nulls, and optional orphan and late counts."""
    first = df.columns[0]
    counts = [
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct(first)).alias("repeated_keys"),
    ]
    counts += [F.count(F.when(F.col(c).isNull(), True)).alias(f"null_{c}") for c in df.columns]
    if late_after_micros is not None:
        late = micros_between("received_ts", "event_ts") > F.lit(late_after_micros)
        counts.append(F.count(F.when(late, True)).alias("late"))
    parts = [_long(name, df.agg(*counts))]
    distinct_rows = row_marks(df).distinct().agg(F.count(F.lit(1)).alias("_d"))
    repeated = with_rows(df, distinct_rows)
    parts.append(_long(name, repeated))
    if user_ids is not None:
        orphans = df.where(F.col("user_id").isNotNull()).join(user_ids, "user_id", "left_anti")
        parts.append(_long(name, orphans.agg(F.count(F.lit(1)).alias("orphan_user"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_marks(df: DataFrame) -> DataFrame:
    """Each row's first column and 128 bits of hashes over all columns, which stand for the row when rows are compared.

    Long texts such as page addresses then stay where they are. Hashes pass over nulls, so where they are is hashed too.
    """
    values = [*df.columns, *[F.col(c).isNull() for c in df.columns]]
    return df.select(df.columns[0], *[F.xxhash64(F.lit(seed), *values).alias(f"_mark_{seed}") for seed in (1, 2)])


def with_rows(df: DataFrame, distinct_rows: DataFrame) -> DataFrame:
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    return total.join(distinct_rows, how="cross").select((F.col("_n") - F.col("_d")).alias("repeated_rows"))


def raw_quality_report(
    users: DataFrame,
    orders: DataFrame,
    events: DataFrame,
    assignments: DataFrame,
    conversions: DataFrame,
    lateness_minutes: float = 60,
) -> DataFrame:
    """Defect counts of the five raw tables; ``late`` uses ``lateness_minutes`` after event time."""
    ids = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    late = int(lateness_minutes * 60 * 1_000_000)
    parts = [
        table_checks("app_users", users),
        table_checks("shop_orders", orders, ids),
        table_checks("user_events", events, ids, late),
        table_checks("ab_assignments", assignments, ids),
        table_checks("ab_conversions", conversions, ids),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _sql_checks(table: str, columns: list[str], orphan: bool, late: bool) -> str:
    first = columns[0]
    nulls = ", ".join(f"COUNT(*) - COUNT({c}) AS null_{c}" for c in columns)
    extra = ", COUNT(CASE WHEN epoch_us(received_ts) - epoch_us(event_ts) > 3600000000 THEN 1 END) AS late" if late else ""
    wide = f"""SELECT COUNT(*) AS rows, COUNT(*) - COUNT(DISTINCT {first}) AS repeated_keys, {nulls}{extra},
      COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows
      {", (SELECT COUNT(*) FROM " + table + " t WHERE t.user_id IS NOT NULL AND t.user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL)) AS orphan_user" if orphan else ""}
      FROM {table}"""
    return f"SELECT '{table}' AS table_name, CAST(name AS VARCHAR) AS \"check\", CAST(value AS BIGINT) AS affected FROM (UNPIVOT ({wide}) ON COLUMNS(*) INTO NAME name VALUE value)"


RAW_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _sql_checks("app_users", ["user_id", "signup_date", "country", "device"], False, False),
        _sql_checks("shop_orders", ["order_id", "user_id", "order_date", "amount", "status", "updated_at"], True, False),
        _sql_checks(
            "user_events",
            ["event_id", "user_id", "event_ts", "event_date", "event_type", "traffic_source", "page_url", "received_ts"],
            True,
            True,
        ),
        _sql_checks("ab_assignments", ["user_id", "experiment", "variant", "assigned_ts"], True, False),
        _sql_checks("ab_conversions", ["user_id", "experiment", "converted_ts"], True, False),
    ]
)


def event_arrival_delay(events: DataFrame) -> DataFrame:
    """Share of events that have arrived after each whole number of hours, by their first delivery.

    Events from clients whose clock ran ahead have arrived at once.
    """
    delay = micros_between(F.min("received_ts"), F.min_by("event_ts", "received_ts"))
    hours = F.greatest(F.lit(0).cast("long"), F.ceil(F.col("_delay") / F.lit(MICROS_PER_HOUR)))
    arrived = events.groupBy("event_id").agg(delay.alias("_delay")).groupBy(hours.alias("hours")).agg(F.count(F.lit(1)).alias("_n"))
    # One row for each hour of delay from here on.
    spine = arrived.agg(F.max("hours").alias("_most")).where("_most IS NOT NULL").select(F.explode(F.sequence(F.lit(0).cast("long"), "_most")).alias("hours"))
    upto = Window.orderBy("hours").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = spine.join(arrived, "hours", "left").select("hours", F.coalesce(F.sum("_n").over(upto), F.lit(0)).alias("arrived_events"))
    return with_scalars(counts, arrived.agg(F.sum("_n").alias("_all"))).select(
        "hours", "arrived_events", ratio("arrived_events", "_all").alias("arrived_share")
    )


EVENT_ARRIVAL_DELAY_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) received_ts - event_ts AS delay FROM user_events ORDER BY event_id, received_ts),
h AS (SELECT unnest(range(0, 20000)) AS hours),
c AS (SELECT hours, (SELECT count(*) FROM e WHERE delay <= to_hours(hours)) AS arrived_events FROM h)
SELECT hours, arrived_events, arrived_events / (SELECT count(*) FROM e) AS arrived_share FROM c
WHERE hours = 0 OR (SELECT max(delay) FROM e) > to_hours(hours - 1)
"""
