"""Prepare a corpus for training: five stages, each stored before the next one reads it.

Toxic documents go, one document of each group of near duplicates stays, passages
that an earlier document has are cut out, sources are mixed to flatter shares, and
what is left is dealt into batches of like length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.length_batches import batch_by_length
from shoplens.llm.near_duplicates import near_duplicate_classes
from shoplens.llm.passage_repeats import remove_repeated_passages
from shoplens.llm.source_mixing import mix_sources
from shoplens.llm.toxicity import fit_toxicity, score_toxicity
from shoplens.session import work_dir


def _like(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Rows of (id, text, carried) as the columns of ``docs``, character counts brought up to date."""
    own = {"doc_id": F.col("id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*(own.get(c, F.col(f"carried.`{c}`")).alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return _like(docs, score_toxicity(docs, model).filter("score < 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each class; documents without an id stay."""
    dropped = near_duplicate_classes(docs).filter("id <> class_id").select(F.col("id").alias("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that documents with smaller ids have."""
    return _like(docs, remove_repeated_passages(docs))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated so that small sources get more weight, in random order."""
    return mix_sources(docs).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with the batch and place that each one is dealt to."""
    return batch_by_length(docs, with_rows=True).select("doc.*", "n_words", "padded_words", "batch", "place")


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("cut repeated passages", cut_repeated_passages),
    ("mix sources", mix),
    ("pack into batches", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
