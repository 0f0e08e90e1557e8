"""Mix the sources of a corpus to target weights by Poisson replication.

Every source gets a repetition rate that brings its size to its target share of
the mix. Each document is repeated a Poisson number of times with that mean: a
uniform number from a hash of the seed and the document's id is inverted through
the distribution, in parts of up to ``PART_RATE`` that add up to it, so a rerun, or a retry of a lost task, repeats the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most sources whose rates are sent to all tasks; beyond it, rates and documents are joined by a shuffle.
BROADCAST_SOURCES = 10_000
#: Largest mean that is inverted at once: a sum of Poisson numbers is one too, and short distributions stay short.
PART_RATE = 32


def _poisson_steps(rate: Column) -> Column:
    """The cumulative Poisson distribution from 0 up to where less than 1e-15 is left."""
    terms = F.sequence(F.lit(1), F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int"))
    first = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(log.alias("log"), F.concat(state["steps"], F.array(F.element_at(state["steps"], -1) + F.exp(log))).alias("steps"))

    return F.when(rate > 0, F.aggregate(terms, first, add, lambda state: state["steps"])).otherwise(F.array(F.lit(1.0)))


def source_rates(sizes: DataFrame, weights: dict[str | None, float] | None = None, flatness: float = 0.5, total: float = 1.0) -> DataFrame:
    """Repetition rate of every source of ``sizes`` (columns ``source`` and ``size``).

    ``weights`` are target shares of the mix, up to a factor; sources it doesn't
    name get none. Without it, a source's share is its size to the power
    ``flatness``: 1 keeps the corpus as it is, 0 makes all sources equal. The mix
    has ``total`` times the corpus' size. A source of size 0 can't be brought to any
    share and has a rate of 1, or 0 if ``weights`` doesn't name it.
    """
    if weights is None:
        weight = F.pow("size", F.lit(flatness))
    else:
        weight = F.lit(0.0)
        for source, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(source)), float(value)).otherwise(weight)
    sizes = sizes.fillna(0.0, ["size"]).withColumn("weight", weight)
    sized = F.col("size") > 0
    sums = sizes.agg(F.sum("size").alias("all_size"), F.sum(F.when(sized, F.col("weight"))).alias("all_weight"))
    rate = F.try_divide(F.col("all_size") * total * F.col("weight"), F.col("all_weight") * F.col("size"))
    empty = F.lit(1.0) if weights is None else F.when(F.col("weight") > 0, 1.0).otherwise(0.0)
    return sizes.join(F.broadcast(sums)).select("source", F.when(sized, F.coalesce(rate, F.lit(0.0))).otherwise(empty).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    flatness: float = 0.5,
    total: float = 1.0,
    seed: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Documents repeated to target weights, in random order.

    Returns ``doc`` (a struct of all input columns), ``copy`` (from 0) and ``rate``.
    Sizes of sources are characters of text; see :func:`source_rates` for the
    other arguments. A null source is a source of its own. Sources with empty
    texts only keep a rate of 1. Rows with equal ids are repeated
    alike, those without an id by their text. An empty table gives an empty one.
    """
    docs = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
        F.col(source_column).alias("source"),
        F.coalesce(F.col(id_column).cast("string"), F.col(text_column), F.lit("")).alias("key"),
        F.length(text_column).alias("size"),
    )
    sizes = docs.groupBy("source").agg(F.sum("size").cast("double").alias("size"))
    rates = source_rates(sizes, weights, flatness, total)
    rates = rates.withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("rate") / PART_RATE)).cast("int"))
    rates = rates.withColumn("steps", _poisson_steps(F.col("rate") / F.col("parts")))
    rates = rates.withColumnRenamed("source", "of_source")
    if sizes.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    chance = lambda part: F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key", part), 11) / F.lit(float(1 << 53))
    chances = F.transform(F.sequence(F.lit(1), "parts"), chance)
    times = F.aggregate(chances, F.lit(0), lambda n, chance: n + F.size(F.filter("steps", lambda step: step <= chance)))
    repeated = (
        docs.join(rates, F.col("source").eqNullSafe(F.col("of_source")))
        .select("doc", "rate", "key", F.posexplode(F.array_repeat(F.lit(True), times)).alias("copy", "_"))
    )
    order = F.xxhash64(F.lit(seed + 1), "key", "copy")
    return repeated.withColumn("order", order).repartition("order").sortWithinPartitions("order").select("doc", "copy", "rate")
