"""Jobs over a corpus folder: each reads whole tables, runs one operator and reports per row what it did.

The reports carry ids, counts and digests, small enough to compare between runs;
the operators underneath return the texts, spans and files themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.centroid_clusters import cluster_vectors
from shoplens.llm.chat_format import format_chats, read_learned, read_turns
from shoplens.llm.length_batches import batch_by_length
from shoplens.llm.line_quality import rate_documents
from shoplens.llm.near_duplicates import near_duplicate_classes
from shoplens.llm.page_text import extract_main_text
from shoplens.llm.passage_repeats import remove_repeated_passages
from shoplens.llm.periodic_runs import collapse_runs
from shoplens.llm.source_mixing import mix_sources
from shoplens.llm.token_files import read_tokens, write_tokens
from shoplens.llm.toxicity import fit_toxicity, score_toxicity
from shoplens.llm.vector_duplicates import vector_duplicate_classes
from shoplens.llm.warc_archive import read_warc, write_warc
from shoplens.session import work_dir

_SPACE = r"[\x20\x09-\x0D]+"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _spaced_words(text: Column) -> Column:
    """The words of a text joined by single spaces; a null text gives an empty one."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), _SPACE, " "))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its class of near duplicates, its direct links, and whether it stands for the class."""
    found = near_duplicate_classes(_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "n_links", (F.col("id") == F.col("class_id")).alias("kept"))


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of earlier documents, digest of the rest."""
    done = remove_repeated_passages(_table(spark, tables_dir, "documents"))
    digest = F.sha2(_spaced_words(F.col("text")).cast("binary"), 256)
    return done.select(F.col("id").alias("doc_id"), "n_words", "n_removed", digest.alias("kept_sha256"))


def _is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, whose labels no model sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: probability that it is toxic, from a model fitted to labels outside the held-out fifth."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, _table(spark, tables_dir, "labels"), usable=~_is_held_out(F.col("doc_id")))
    return score_toxicity(docs, model).select(
        F.col("id").alias("doc_id"),
        _is_held_out(F.col("id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: its article's text and length."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        F.col("id").alias("page_id"), "carried.url", "text", F.length("text").cast("long").alias("n_chars")
    )


def chat_format_report(turns: DataFrame) -> DataFrame:
    """Per conversation: what can be read back from its formatted text, as counts and digests."""
    digest = lambda pieces: F.sha2(F.array_join(pieces, "").cast("binary"), 256)
    read = format_chats(turns).select("id", "text", read_turns(F.col("text")).alias("turns"), read_learned(F.col("text"), F.col("loss_spans")).alias("learned"))
    return read.select(
        F.col("id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        digest(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))).alias("turns_sha256"),
        F.length(F.array_join("learned", "")).cast("long").alias("loss_chars"),
        digest(F.col("learned")).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def run_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts within its text and whether the quality rules keep it."""
    return rate_documents(_table(spark, tables_dir, "documents")).drop("text").withColumnRenamed("id", "doc_id")


def run_vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its direct links, its component, and whether it stands for the component."""
    found = vector_duplicate_classes(_table(spark, tables_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def run_warc_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: what its record in a newly written archive says, read back from the files."""
    folder = work_dir(spark, "warc")
    write_warc(_table(spark, tables_dir, "pages"), folder)
    return read_warc(spark, folder).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents repeated to flatter source weights, in random order."""
    mixed = mix_sources(_table(spark, tables_dir, "documents"))
    return mixed.select("doc.doc_id", "doc.source", "doc.text", "copy", "rate")


def run_length_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its length, the length it is padded to, and its batch."""
    return batch_by_length(_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one with most periods, and digests of all runs and of the text without them."""
    run = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    more = lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best)
    return collapse_runs(docs.select("doc_id", "text")).select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        F.aggregate("runs", F.get("runs", F.lit(0)), more).alias("best"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(run(r), F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its place and length in newly written token files, and a checksum of its ids, read back from the files."""
    folder = work_dir(spark, "tokens")
    write_tokens(_table(spark, tables_dir, "documents"), folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, folder).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def run_centroid_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its cluster and distance, the sums of distances, and a digest of its centroid."""
    assigned, clusters = cluster_vectors(_table(spark, tables_dir, "embeddings"))
    about = clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256).alias("centroid_sha256"),
    )
    return assigned.withColumnRenamed("id", "vec_id").join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
