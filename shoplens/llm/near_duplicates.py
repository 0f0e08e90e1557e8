"""Find texts that share most of their word n-grams.

MinHash signatures are cut into bands whose number and height follow from the
recall wanted at the threshold. Texts with the same n-grams count once. A shuffle
on the bands' hashes ties every text to the smallest one of each bucket, and the
components of these ties are clusters of candidates. Inside a cluster, tasks
compare the full n-gram sets of all texts, in tiles of bounded size, and return
only counts of links and the texts' local components, never pairs. So a group of
copies costs one row for each text and tile, and no link between its texts is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.words import hash_windows, hash_words, mix, slices, split_words
from shoplens.session import work_dir

#: Most texts and n-grams in one block of a cluster; a tile compares two blocks.
BLOCK_TEXTS = 512
BLOCK_GRAMS = 500_000
#: N-grams of small clusters that one call compares, on average.
BIN_GRAMS = 1_000_000
_COLUMNS = 4096


def choose_bands(threshold: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """Number and height of the bands that find a pair at the threshold with the given chance.

    Takes the highest bands that ``most_hashes`` allows, as these tie the fewest unlike texts.
    """
    best = None
    for rows in range(1, most_hashes + 1):
        miss = 1 - threshold**rows
        bands = max(1, math.ceil(math.log(1 - recall) / math.log(miss))) if miss > 0 else 1
        if bands * rows <= most_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("no bands reach this recall within most_hashes")
    return best


def gram_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's n-grams and the index of each text's first one, and the total.

    A text of fewer than ``width`` words has one, of all its words; a text without words has none.
    """
    words = split_words(texts)
    hashes, counts = hash_words(words), words.counts
    grams, _ = hash_windows(hashes, words.first, width)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(first[-1], dtype=np.uint64)
    short = np.zeros(first[-1], dtype=bool)
    for n in range(1, width):
        rows = np.flatnonzero(counts == n)
        total = np.full(len(rows), n, dtype=np.uint64)
        for k in range(n):
            total = mix(total + hashes[words.first[rows] + k])
        out[first[rows]] = total
        short[first[rows]] = True
    out[~short] = grams
    return out, first


def _sign(width: int, bands: int, rows: int):
    keys = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, (2, bands * rows), dtype=np.uint64)
    twists, factors = keys[0], keys[1] * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            grams, first = gram_hashes(batch.column("text"), width)
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            at = first[full]
            copies = np.zeros((2, len(sizes)), dtype=np.uint64)
            marks = np.zeros((len(full), bands), dtype=np.uint64)
            if len(full):
                copies[0, full] = np.add.reduceat(mix(grams ^ np.uint64(1)), at)
                copies[1, full] = np.add.reduceat(mix(grams ^ np.uint64(2)), at)
                spare = np.empty_like(grams)
                for k in range(bands * rows):
                    np.bitwise_xor(grams, twists[k], out=spare)
                    np.multiply(spare, factors[k], out=spare)
                    band = marks[:, k // rows]
                    band[:] = mix(band + np.minimum.reduceat(spare, at) + np.uint64(k))
            none = sizes == 0
            ends = np.concatenate([[0], np.cumsum(~none) * bands]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(copies[0].view(np.int64), mask=none),
                    pa.array(copies[1].view(np.int64), mask=none),
                    pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(marks.ravel().view(np.int64))),
                ],
                names=["id", "copy_a", "copy_b", "n_grams", "bands"],
            )

    return sign


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two of the sets share."""
    n = len(sets)
    if n == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    grams = np.concatenate(sets)
    order = np.argsort(grams)
    grams, owner = grams[order], owner[order]
    new = np.diff(grams, prepend=~grams[:1]) != 0
    column = np.cumsum(new) - 1
    often = np.bincount(column) > 1
    used = often[column]
    column, owner = (np.cumsum(often) - 1)[column[used]], owner[used]
    shared = np.zeros((n, n))
    for low in range(0, int(often.sum()), _COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + _COLUMNS]))
        has = np.zeros((n, _COLUMNS), dtype=np.float32)
        has[owner[part], column[part] - low] = 1
        shared += has @ has.T
    return shared


def local_components(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id reachable over the links of a small symmetric matrix."""
    order = np.argsort(ids)
    rank = np.empty(len(ids), dtype=np.int64)
    rank[order] = np.arange(len(ids))
    reach = linked | np.eye(len(ids), dtype=bool)
    while True:
        least = np.where(reach, rank[None, :], len(ids)).min(axis=1)
        least = least[order[least]]
        if (least == rank).all():
            return ids[order[rank]]
        rank = least


def _compare(width: int, threshold: float):
    share = Fraction(str(threshold))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        column = table.column("text")
        text = column.chunk(0) if column.num_chunks else pa.array([], column.type)
        grams, first = gram_hashes(text, width)
        ids, copies, cluster, block, low, high = (
            table.column(c).to_numpy() for c in ("id", "copies", "component", "block", "low", "high")
        )
        order = np.argsort(cluster, kind="stable")
        cuts = np.flatnonzero(np.diff(cluster[order], prepend=cluster[order[0]] - 1))
        out: list[tuple[np.ndarray, ...]] = []
        for rows in np.split(order, cuts[1:]):
            sets = [np.unique(grams[first[r] : first[r + 1]]) for r in rows]
            if len(sets) < 2:
                continue
            shared = _shared(sets)
            sizes = np.array([len(s) for s in sets])
            linked = shared * share.denominator >= share.numerator * (sizes[:, None] + sizes[None, :] - shared)
            np.fill_diagonal(linked, False)
            if low[rows[0]] != high[rows[0]]:  # texts of one block meet in that block's own tile
                linked &= block[rows][:, None] != block[rows][None, :]
            some = linked.any(axis=1)
            if some.any():
                links = linked[some] @ copies[rows]
                out.append((ids[rows][some], links, local_components(linked, ids[rows])[some]))
        parts = [np.concatenate(p) for p in zip(*out)] or [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(p, pa.int64()) for p in parts], names=["id", "links", "root"])

    return compare


def near_duplicate_classes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9995,
) -> DataFrame:
    """Class and number of links of every document.

    Two documents are linked if the Jaccard similarity of their sets of
    ``width``-word n-grams is ``threshold`` or more. ``recall`` is the chance that
    the bands alone tie a pair just at the threshold. Returns one row per input row:
    ``id``, ``class_id`` (smallest id reachable over links, the row's own included)
    and ``n_links`` (other documents linked directly, copies included).

    Texts of fewer than ``width`` words are linked to equal ones only; null texts
    and texts without words to none. A row without an id comes back with a null
    class and no links. Rows with equal ids are taken for one document. Only the
    two named columns are read. An empty table gives an empty one.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    bands, rows = choose_bands(threshold, recall)
    signed = docs.mapInArrow(_sign(width, bands, rows), "id long, copy_a long, copy_b long, n_grams long, bands array<long>")
    signed = stored(signed, "signatures")

    texts = (
        signed.filter("id is not null and copy_a is not null")
        .groupBy("copy_a", "copy_b")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.min_by(F.struct("n_grams", "bands"), "id").alias("own"))
        .select("copy_a", "copy_b", "first_id", "copies", "own.*")
    )
    texts = stored(texts, "texts")

    marks = texts.select("first_id", F.explode("bands").alias("mark"))
    buckets = marks.groupBy("mark").agg(F.min("first_id").alias("least"), F.count("*").alias("n")).filter("n > 1")
    ties = marks.join(buckets, "mark").select(F.col("first_id").alias("a"), F.col("least").alias("b"))
    clusters = connected_components(ties, f"{folder}/candidates").withColumnRenamed("node", "first_id")

    members = clusters.join(texts.select("first_id", "copies", "n_grams"), "first_id")
    sizes = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_grams") / BLOCK_GRAMS)).alias("blocks")
    )
    members = members.join(sizes, "component")
    members = stored(members.withColumn("block", F.pmod(F.xxhash64("first_id"), "blocks")), "members")
    bins = int((members.agg(F.sum("n_grams")).first()[0] or 0) // BIN_GRAMS) + 1
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    tiles = (
        docs.join(members.withColumnRenamed("first_id", "id"), "id")
        .select("id", "text", "copies", "component", "block", "blocks", other)
        .select(
            "id", "text", "copies", "component", "block",
            F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bins))).otherwise(F.col("component")).alias("bin"),
            (F.col("blocks") == 1).alias("small"),
        )
    )
    found = tiles.groupBy("small", "bin", "low", "high").applyInArrow(_compare(width, threshold), "id long, links long, root long")
    found = stored(found, "links")

    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), f"{folder}/classes")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (
        texts.select("copy_a", "copy_b", "first_id", "copies")
        .join(links.withColumnRenamed("id", "first_id"), "first_id", "left")
        .join(roots.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            "copy_a", "copy_b",
            F.coalesce("component", "first_id").alias("class"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    return signed.join(classes, ["copy_a", "copy_b"], "left").select(
        "id",
        F.when(F.col("id").isNotNull(), F.coalesce("class", "id")).alias("class_id"),
        F.when(F.col("id").isNotNull(), F.coalesce("links", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_links"),
    )
