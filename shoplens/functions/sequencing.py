"""Per-entity sequence windows split by day, so one very active entity is not one task.

``lag``/``lead``/``row_number`` over ``Window.partitionBy(user)`` put all of a
user's rows in a single task; an internal account with a third of all events
would then be sorted by one core. These helpers order rows by
``(day, *order)`` within an entity but partition the heavy window by
``(entity, day)``. What crosses a day boundary -- the previous day's last
row, the next day's first row, the count or total of earlier days -- comes
from a per-(entity, day) summary, which holds at most one row per active day
and is windowed per entity cheaply. The summary is joined back on the windows'
own keys, so rows are shuffled once; a null entity forms one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: The entity as two columns without nulls, so that windows, summaries and joins all share one shuffle.
_ENTITY = ["_entity", "_no_entity"]


def _keyed(df: DataFrame, part: str) -> DataFrame:
    return df.withColumns(
        {"_entity": F.coalesce(F.col(part), F.lit(0).cast(df.schema[part].dataType)), "_no_entity": F.col(part).isNull()}
    )


def _join_summary(df: DataFrame, summary: DataFrame, *day: str) -> DataFrame:
    added = [c for c in summary.columns if c not in (*_ENTITY, *day)]
    kept = [c for c in df.columns if c not in _ENTITY]
    return df.join(summary, [*_ENTITY, *day], "left").select(*kept, *added)


def with_neighbor(
    df: DataFrame,
    part: str,
    day: str | Sequence[str],
    order: Sequence[str | Column],
    values: Sequence[str],
    direction: str = "prev",
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + v`` for each ``v`` in ``values`` from the neighbouring row.

    Rows of each ``part`` value are ordered by ``day`` then ``order``;
    ``direction`` is ``"prev"`` (the preceding row) or ``"next"`` (the
    following row). The first (or last) row gets nulls. ``day`` can be several
    columns, such as a day and a slice of it, if they are in the rows' order.
    """
    if direction not in ("prev", "next"):
        raise ValueError("direction must be 'prev' or 'next'")
    df, days = _keyed(df, part), [day] if isinstance(day, str) else [*day]
    in_day = Window.partitionBy(*_ENTITY, *days).orderBy(*order)
    shift = F.lag if direction == "prev" else F.lead
    out = df.withColumn("_has_in_day", shift(F.lit(True), 1).over(in_day).isNotNull())
    for v in values:
        out = out.withColumn(f"_in_{v}", shift(F.col(v), 1).over(in_day))
    edge_pick = F.max_by if direction == "prev" else F.min_by
    order_key = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    summary = df.groupBy(*_ENTITY, *days).agg(edge_pick(F.struct(*values), order_key).alias("_edge"))
    across = Window.partitionBy(*_ENTITY).orderBy(*days)
    summary = summary.select(*_ENTITY, *days, shift(F.col("_edge"), 1).over(across).alias("_cross"))
    out = _join_summary(out, summary, *days)
    for v in values:
        out = out.withColumn(
            f"{prefix}{v}", F.when(F.col("_has_in_day"), F.col(f"_in_{v}")).otherwise(F.col(f"_cross.{v}"))
        )
    return out.drop("_has_in_day", "_cross", *[f"_in_{v}" for v in values])


def with_sequence_number(df: DataFrame, part: str, day: str, order: Sequence[str], out: str) -> DataFrame:
    """Add ``out`` = 1, 2, 3 ... over rows of each ``part`` ordered by ``day`` then ``order``."""
    df = _keyed(df, part)
    in_day = Window.partitionBy(*_ENTITY, day).orderBy(*order)
    numbered = df.withColumn("_rn", F.row_number().over(in_day))
    counts = df.groupBy(*_ENTITY, day).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*_ENTITY).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*_ENTITY, day, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = _join_summary(numbered, offsets, day)
    return joined.withColumn(out, (F.col("_offset") + F.col("_rn")).cast("long")).drop("_rn", "_offset")


def with_running_sum(
    df: DataFrame,
    part: str,
    day: str,
    order: Sequence[str] | None,
    value: str,
    out: str,
    out_type: str = "decimal(28,2)",
) -> DataFrame:
    """Add ``out`` = running sum of non-null ``value`` per ``part`` in (day, order) order.

    With ``order`` None, all rows of one day share the day's closing total
    (a RANGE frame on the day); otherwise the total advances row by row.
    The sum is null while every amount so far is null.
    """
    df = _keyed(df, part)
    if order is not None:
        in_day = Window.partitionBy(*_ENTITY, day).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        df = df.withColumn("_in_day", F.sum(value).over(in_day))
    daily = df.groupBy(*_ENTITY, day).agg(F.sum(value).alias("_day_total"))
    upto = Window.partitionBy(*_ENTITY).orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*_ENTITY).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    totals = daily.select(
        *_ENTITY, day, F.sum("_day_total").over(upto).alias("_closing"), F.sum("_day_total").over(before).alias("_opening")
    )
    joined = _join_summary(df, totals, day)
    if order is None:
        return joined.withColumn(out, F.col("_closing").cast(out_type)).drop("_closing", "_opening")
    total = F.when(
        F.col("_opening").isNull() & F.col("_in_day").isNull(), F.lit(None)
    ).otherwise(F.coalesce("_opening", F.lit(0)) + F.coalesce("_in_day", F.lit(0)))
    return joined.withColumn(out, total.cast(out_type)).drop(
        "_closing", "_opening", "_in_day"
    )
