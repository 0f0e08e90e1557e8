"""Quality rules for texts: counts within a text, and removal of lines that recur across a host, in Spark expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import work_dir

_SPACES = " \t\n\x0b\f\r"
_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
_WINDOW = 5


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` looks into it."""
    return F.transform(F.array(value), use)[0]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _even(line: Column) -> Column:
    """A line with white space and case evened out."""
    return F.lower(F.trim(F.regexp_replace(line, r"[\x20\x09-\x0D]+", " ")))


def _repeated_words(words: Column) -> Column:
    """Words in any window of five words that the text holds twice or more."""
    windows = F.when(
        F.size(words) >= _WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - _WINDOW), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(_WINDOW)))
        ),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

        def repeated(placed: Column) -> Column:
            same = lambda p, k: F.coalesce(F.get(placed, k)["hash"] == p["hash"], F.lit(False))
            return F.filter(placed, lambda p, k: same(p, k - 1) | same(p, k + 1))

        starts = F.sort_array(F.transform(_let(placed, repeated), lambda p: p["at"]))
        step = lambda starts: F.transform(
            starts, lambda at, k: F.least(F.lit(_WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(_WINDOW)))
        )
        return F.aggregate(_let(starts, step), F.lit(0), lambda total, n: total + n)

    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def rate_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    line_share: float = 0.05,
    least_documents: int = 10,
    least_left: float = 0.5,
    least_words: int = 10,
    most_repeated_percent: int = 20,
) -> DataFrame:
    """Every text without its host's lines, its word, symbol and repetition counts, and whether it should stay.

    Returns one row per input row: ``id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``n_host_words`` (words on
    lines that recur across the host), ``base_failed``, ``kept`` and ``text``, which
    is the text without those lines; the counts are those of the whole text.

    A line counts as the host's own, not the text's, if more than ``line_share``
    of the host's texts hold it, and ``least_documents`` or more; lines compare by
    a hash after white space and case are evened out, and equal texts count once,
    so copies don't turn their lines into boilerplate. A text is rejected if the
    counts within it fail (``base_failed``), or if less than ``least_left`` of its
    words or fewer than ``least_words`` are left without such lines.

    Null and empty texts have no words and fail; their ``text`` is empty. Rows without a host form one
    host. Rows are rated one by one, so repeated and null ids do no harm.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "line-quality")
    docs = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), F.col(host_column).alias("host")
    )
    lines = F.filter(F.split("text", "\n"), lambda line: _without(line, _SPACES) != "")

    def counted(line: Column) -> Column:
        even = _even(line)
        return F.struct(F.xxhash64(even).alias("line"), (F.length(even) - F.length(_without(even, " ")) + 1).alias("words"))

    rated = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "id",
        "host",
        "text",
        F.xxhash64("text").alias("content"),
        F.length(_without(F.col("text"), _SPACES)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without(F.col("text"), _SYMBOLS))).cast("long").alias("n_symbols"),
        _let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
        _let(
            F.regexp_extract_all("text", F.lit(_WORD), F.lit(0)),
            lambda words: F.struct(F.size(words).alias("n_words"), _repeated_words(words).alias("n_repeat_words")),
        ).alias("words"),
        F.transform(lines, counted).alias("lines"),
    )
    rated.write.parquet(f"{folder}/rated", compression="zstd")
    rated = spark.read.parquet(f"{folder}/rated")

    hosts = rated.groupBy("host", "content").agg(F.lit(1).alias("one")).groupBy("host").agg(F.count("*").alias("texts"))
    held = rated.select("row", "host", "content", F.explode("lines").alias("own")).select("row", "host", "content", "own.*")
    common = (
        held.groupBy("host", "line", "content").agg(F.lit(1).alias("one"))
        .groupBy("host", "line").agg(F.count("*").alias("texts")).filter(F.col("texts") >= least_documents)
    )
    hosts = hosts.withColumnsRenamed({"host": "of_host", "texts": "all_texts"})
    common = common.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))).filter(F.col("texts") > line_share * F.col("all_texts"))
    common = common.select(F.col("host").alias("of_host"), F.col("line").alias("of_line"))
    lost = (
        held.join(common, (F.col("line") == F.col("of_line")) & F.col("host").eqNullSafe(F.col("of_host")))
        .groupBy("row").agg(F.sum("words").alias("lost"), F.collect_set("line").alias("lost_lines"))
    )
    own_lines = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("lost_lines", F.xxhash64(_even(line))))
    n_words, n_repeated = F.col("words.n_words"), F.col("words.n_repeat_words")
    lost_words = F.coalesce("lost", F.lit(0))
    left = n_words - lost_words
    failed = (n_words < least_words) | (100 * n_repeated > most_repeated_percent * n_words)
    return rated.join(lost, "row", "left").select(
        "id",
        n_words.cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        n_repeated.cast("long").alias("n_repeat_words"),
        lost_words.cast("long").alias("n_host_words"),
        failed.alias("base_failed"),
        (~failed & (left >= least_words) & (left >= least_left * n_words)).alias("kept"),
        F.when(F.col("lost_lines").isNull(), F.col("text")).otherwise(F.array_join(own_lines, "\n")).alias("text"),
    )
