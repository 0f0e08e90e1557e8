"""Form training batches of texts of like length, with the least padding.

All texts of a bucket are padded to the longest of them. Dynamic programming over
the histogram of all lengths finds the bucket bounds with the least padding, among bounds that
keep lengths together that differ by less than 1.6% (those below ``STEPS`` words are all told apart). Batches of up to a budget of padded words
then form inside each bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Steps of the histogram for each doubling of the length; below this many words it is exact.
STEPS = 64
#: Texts of a bucket that are batched together, on average.
PART_TEXTS = 50_000


def best_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> np.ndarray:
    """Lengths of at most ``buckets`` buckets that need the least padding, the largest length among them.

    ``lengths`` are in ascending order. A bucket takes the texts longer than the
    one before it and pads them to its own length.
    """
    n = len(lengths)
    lengths = lengths.astype(np.float64)
    texts = np.concatenate([[0.0], np.cumsum(counts, dtype=np.float64)])
    cost = np.where(np.arange(n + 1) > 0, np.inf, 0.0)
    cuts = []
    for _ in range(min(buckets, n)):
        # padded[i, j]: texts from i on, padded to length j - 1, after the best buckets for those before i
        best, cut = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
        for j in range(1, n + 1):
            padded = cost[:j] + lengths[j - 1] * (texts[j] - texts[:j])
            cut[j] = padded.argmin()
            best[j] = padded[cut[j]]
        cost = best
        cuts.append(cut)
    out, at = [], n
    for cut in reversed(cuts):
        if at == 0:
            break
        out.append(lengths[at - 1])
        at = cut[at]
    return np.array(out[::-1], dtype=np.int64)


def batch_by_length(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", buckets: int = 16, budget: int = 65_536, seed: int = 1,
    with_rows: bool = False,
) -> DataFrame:
    """Bucket and batch of every text.

    Returns one row per input row: ``id``, ``n_words``, ``padded_words`` (the
    bucket's length), ``batch`` (a name) and ``place`` in the batch, from 0. A
    batch holds at most ``budget`` padded words, or a single longer text. Inside a
    bucket, texts are in random order. Texts without words, null ones included,
    count as one word of padding. Repeated rows and null ids are batched like any
    other; an empty table gives an empty one. Other columns are ignored, or with
    ``with_rows`` come along in ``doc``, a struct of all input columns.
    """
    rows = [F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")] if with_rows else []
    more = ["doc"] if with_rows else []
    words = F.coalesce(F.regexp_count(text_column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    docs = docs.select(F.col(id_column).alias("id"), words.alias("n_words"), F.xxhash64(F.lit(seed), id_column, text_column).alias("order"), *rows)
    length = F.greatest("n_words", F.lit(1))
    width = F.greatest(F.lit(1.0), F.pow(F.lit(2.0), F.floor(F.log2(length.cast("double")))) / STEPS)
    step = F.ceil(length / width) * width
    steps = docs.groupBy(step.cast("long").alias("step")).agg(F.max(length).cast("long").alias("length"), F.count("*").alias("count"))
    histogram = steps.orderBy("length").toPandas()
    if histogram.empty:
        return docs.select("id", "n_words", F.lit(1).cast("long").alias("padded_words"), F.lit("").alias("batch"), F.lit(0).alias("place"), *more)
    lengths, counts = histogram["length"].to_numpy(), histogram["count"].to_numpy()
    chosen = best_lengths(lengths, counts, buckets)
    sizes = np.bincount(np.searchsorted(chosen, lengths), counts, len(chosen))

    known = F.array(*(F.struct(F.lit(int(n)).alias("length"), F.lit(int(size // PART_TEXTS) + 1).alias("parts")) for n, size in zip(chosen, sizes)))
    bucket = F.filter(known, lambda b: b["length"] >= length)[0]

    placed = docs.withColumn("bucket", bucket).select(
        "id", "n_words", "order", F.col("bucket.length").cast("long").alias("padded_words"), F.pmod("order", "bucket.parts").alias("part"), *more
    )
    number = F.row_number().over(Window.partitionBy("padded_words", "part").orderBy("order", "id")) - 1
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.col("padded_words"))).cast("int")
    return placed.withColumns({"number": number, "per_batch": per_batch}).select(
        "id",
        "n_words",
        "padded_words",
        F.concat_ws("-", "padded_words", "part", F.floor(F.col("number") / F.col("per_batch"))).alias("batch"),
        (F.col("number") % F.col("per_batch")).alias("place"),
        *more,
    )
