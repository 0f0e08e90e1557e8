"""Connected components of a large graph, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every ``high`` node has one edge and no ``low`` node is the high end of another."""
    rows, nodes = edges.agg(F.count("*"), F.count_distinct("high")).first()
    return rows == nodes and edges.join(edges.select(F.col("high").alias("low")), "low", "left_semi").isEmpty()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Smallest reachable node for every node of ``edges`` (columns ``a`` and ``b``, 64-bit ids).

    Returns ``node`` and ``component``; the smallest node of a component is in
    the result too. Loops, repeated edges and null ends are allowed; null ends
    link nothing. Each round moves the neighbours of every node to the smallest
    one among them, first those above the node, then those below it, until only
    stars are left, which takes a number of rounds that grows with the logarithm
    of the graph. Rounds are written below ``folder``, which all executors share.
    """
    spark = edges.sparkSession
    flat = edges.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    turn = 0

    def stored(frame: DataFrame) -> DataFrame:
        nonlocal turn
        turn += 1
        frame.write.parquet(f"{folder}/round-{turn}")
        return spark.read.parquet(f"{folder}/round-{turn}")

    flat = stored(flat)
    while not _is_star_forest(flat):
        both = flat.unionByName(flat.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least"))
        above = flat.join(least, "low").select("high", F.least("low", "least").alias("low")).distinct()
        least = above.groupBy("high").agg(F.min("low").alias("least"))
        below = above.join(least, "high").select(
            F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("edge")
        )
        flat = stored(below.select("edge.*").filter("high <> low").distinct())
    roots = flat.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return flat.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
