"""Joins of many rows per key with one row per key, in which busy keys are dealt over many tasks.

A key is busy if it has at least one of ``PARTS`` equal shares of all rows, so there are
never more than ``PARTS`` busy keys, however large the data: few enough to broadcast. Each is
cut into as many slices as it has shares, and only its one row is copied to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import with_scalars

PARTS = 10_000


def busy_keys(counts: DataFrame, rows: str, *key: str, least_rows: int = 0) -> DataFrame:
    """Busy keys and their ``_slices`` of at least ``least_rows`` rows, from a table with each key's number of rows."""
    share = F.col(rows) / F.greatest(F.col("_all") / PARTS, F.lit(least_rows))
    return (
        with_scalars(counts.select(*key, rows), counts.agg(F.sum(rows).alias("_all")))
        .where(share >= 1)
        .select(*key, F.ceil(share).alias("_slices"))
    )


def spread_join(many: DataFrame, one: DataFrame, key: str, by: str, busy: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``key``; rows of busy keys, and those without a key, are dealt out by their value of ``by``.

    ``how`` can be any join that keeps no unmatched rows of ``one``.
    """
    slices, busy = F.coalesce("_slices", F.lit(1)), F.broadcast(busy)
    parts = F.when(F.col(key).isNull(), F.lit(PARTS)).otherwise(slices)
    dealt = many.join(busy, key, "left").withColumn("_slice", F.pmod(F.xxhash64(by), parts)).drop("_slices")
    copied = one.join(busy, key, "left").withColumn("_slice", F.explode(F.sequence(F.lit(0), slices - 1))).drop("_slices")
    return dealt.join(copied, [key, "_slice"], how).drop("_slice")


def with_slices(df: DataFrame, part: str, day: str, number: str, least_rows: int = 100_000) -> DataFrame:
    """Add ``_slice``, which cuts the rows of a busy ``part`` and ``day`` into ranges of ``number``; 0 for all others.

    Slices are in order of ``number``, so windows that sort by it can run per slice.
    """
    counts = df.groupBy(F.col(part).alias("_part"), F.col(day).alias("_day")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(number).alias("_low"), F.max(number).alias("_high")
    )
    busy = F.broadcast(busy_keys(counts, "_rows", "_part", "_day", "_low", "_high", least_rows=least_rows))
    width = (F.col("_high") - F.col("_low") + 1) / F.col("_slices")
    cut = F.coalesce(F.floor((F.col(number) - F.col("_low")) / width), F.lit(0))
    found = df.join(busy, F.col(part).eqNullSafe(F.col("_part")) & (F.col(day) == F.col("_day")), "left")
    return found.withColumn("_slice", cut).drop(*busy.columns)
