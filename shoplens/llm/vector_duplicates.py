"""Find vectors that point the same way, by int8 tile products with exact error bounds.

Equal vectors count once. The rest is dealt into blocks, and every two blocks meet
in one tile, where all their products are taken on vectors rounded to int8 steps.
Each vector's rounding error bounds how far such a product can be off, so only
pairs that may reach the threshold are computed again in double precision, and no
pair is missed. Tiles return counts of links and local components, never pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.session import work_dir

BLOCK_VECTORS = 8192
_ROWS = 512
_PAIRS = 50_000


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (smallest index reachable) after the links between ``a`` and ``b`` are added."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        if not apart.any():
            return labels
        a, b = a[apart], b[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while (labels != (further := labels[labels])).any():
            labels = further


def _close_pairs(left: np.ndarray, right: np.ndarray, threshold: float):
    """Pairs of unit vectors (rows of both sides) whose product is at least the threshold, in batches."""
    step = max(np.abs(left).max(), np.abs(right).max()) / 127
    rounded_left, rounded_right = np.rint(left / step), np.rint(right / step)
    error_left = np.linalg.norm(left - rounded_left * step, axis=1)
    error_right = np.linalg.norm(right - rounded_right * step, axis=1)
    # |u.v - u'.v'| <= |u'| |v - v'| + |u - u'| |v|, and the sums of int8 products are exact in single precision
    least = (threshold - error_left - (1 + error_left) * error_right.max() - 1e-6) / step**2
    small_left, small_right = rounded_left.astype(np.float32), rounded_right.astype(np.float32).T.copy()
    for low in range(0, len(left), _ROWS):
        product = small_left[low : low + _ROWS] @ small_right
        a, b = np.nonzero(product >= least[low : low + _ROWS, None].astype(np.float32))
        a += low
        for at in range(0, len(a), _PAIRS):
            i, j = a[at : at + _PAIRS], b[at : at + _PAIRS]
            close = np.einsum("ij,ij->i", left[i], right[j]) >= threshold
            yield i[close], j[close]


def _compare(threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("id")
        ids, copies, block = (table.column(c).to_numpy() for c in ("id", "copies", "block"))
        values = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        vectors = values.astype(np.float64).reshape(len(ids), -1)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        one_block = table.column("low")[0] == table.column("high")[0]
        first = np.flatnonzero(block == block.min())
        second = first if one_block else np.flatnonzero(block != block.min())
        links, labels = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        if len(second):
            for i, j in _close_pairs(vectors[first], vectors[second], threshold):
                i, j = first[i], second[j]
                if one_block:
                    i, j = i[i < j], j[i < j]
                links += np.bincount(i, copies[j], len(ids)).astype(np.int64) + np.bincount(j, copies[i], len(ids)).astype(np.int64)
                labels = _join(labels, i, j)
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some], "root": ids[labels[some]]})

    return compare


def vector_duplicate_classes(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = 0.9
) -> DataFrame:
    """Component and number of links of every vector.

    Two vectors are linked if their cosine is ``threshold`` or more. Returns one
    row per input row: ``id``, ``n_links`` (other vectors linked directly, copies
    included) and ``component_id`` (smallest id reachable over links, the row's own
    included).

    Vectors that are null, empty or all zeros, or hold a null or non-finite
    component, link with nothing, and vectors of different lengths never link.
    Rows without an id come back with a null component and no links. Only the two
    named columns are read. An empty table gives an empty one.

    All pairs are compared, so the work grows with the square of the number of
    different vectors; tiles spread it evenly over all tasks.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "vector-duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    vector = F.col("vector")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("id").isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.withColumns({"usable": F.coalesce(usable, F.lit(False)), "copy_a": F.xxhash64("vector"), "copy_b": F.xxhash64(F.lit(1), "vector")})

    single = vectors.schema[vector_column].dataType.simpleString() == "array<float>"
    distinct = (
        rows.filter("usable").groupBy("copy_a", "copy_b")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").cast("array<float>" if single else "array<double>").alias("vector"))
    )
    distinct = stored(distinct, "distinct")
    blocks = max(1, -(-distinct.count() // BLOCK_VECTORS))
    block = F.pmod(F.xxhash64("first_id", "copy_a"), F.lit(blocks))
    tiles = (
        distinct.select(F.col("first_id").alias("id"), "copies", "vector", F.size("vector").alias("length"), block.alias("block"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )
    found = tiles.groupBy("length", "low", "high").applyInArrow(_compare(threshold), "id long, links long, root long")
    found = stored(found, "links")
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), f"{folder}/classes")
    links = found.groupBy("id").agg(F.sum("links").alias("links")).join(roots.withColumnRenamed("node", "id"), "id", "left")
    classes = (
        distinct.select("copy_a", "copy_b", "first_id", "copies")
        .join(links.withColumnRenamed("id", "first_id"), "first_id", "left")
        .select(
            "copy_a", "copy_b", F.lit(True).alias("usable"),
            F.coalesce("component", "first_id").alias("class"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    return rows.drop("vector").join(classes, ["copy_a", "copy_b", "usable"], "left").select(
        "id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("class", "id").alias("component_id")
    )
