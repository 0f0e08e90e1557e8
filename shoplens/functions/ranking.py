"""Exact global ranks without a single-partition window.

An unpartitioned ``Window.orderBy`` moves every row into one task. Here the
rank of a value -- how many rows hold a strictly smaller value -- is built
from three distributed steps:

1. collapse the rows to distinct values with their multiplicities, so a value
   held by a third of all rows becomes one row;
2. cut the distinct values into roughly ``buckets`` ranges with
   ``percentile_approx`` (any monotone cut is exact; the estimate only
   balances the work) and total each range;
3. rank inside each range with a window partitioned by range, and add the
   totals of all lower ranges (a window over at most ``buckets`` rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import with_scalars


def strictly_below_map(df: DataFrame, value: str, out: str, buckets: int = 256) -> DataFrame:
    """Map each distinct non-null ``value`` to the number of rows of ``df`` strictly below it.

    Returns columns ``value``, ``out`` and ``<out>_total`` (rows with a
    non-null value), one row per distinct value.
    """
    values = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    probes = [i / buckets for i in range(1, buckets)]
    cuts = values.agg(F.percentile_approx(value, probes, 1000).alias("_cuts"), F.sum("_n").alias("_total"))
    bucketed = with_scalars(values, cuts).withColumn(
        "_bucket", F.size(F.filter("_cuts", lambda c: c < F.col(value)))
    )
    per_bucket = bucketed.groupBy("_bucket").agg(F.sum("_n").alias("_bn"))
    below_bucket = per_bucket.withColumn(
        "_before_bucket",
        F.coalesce(
            F.sum("_bn").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_bucket", "_before_bucket")
    in_bucket = Window.partitionBy("_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        bucketed.withColumn("_before_in", F.coalesce(F.sum("_n").over(in_bucket), F.lit(0)))
        .join(below_bucket, "_bucket")
        .select(
            value,
            (F.col("_before_bucket") + F.col("_before_in")).cast("long").alias(out),
            F.col("_total").cast("long").alias(f"{out}_total"),
        )
    )
    return ranked

