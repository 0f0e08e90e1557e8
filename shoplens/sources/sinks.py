"""Table writers.

Tables are Parquet folders. A full load replaces the folder; a partitioned
table can instead replace only the partitions present in the written
frame (dynamic partition overwrite), so a rerun for some days leaves the
other days untouched. Spark's commit protocol publishes a job's files only
when all tasks succeed, so a lost executor leads to task retries, not a
half-written table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    replace_partitions_only: bool = False,
) -> None:
    """Write ``df`` as Parquet at ``path``, replacing the table or just the touched partitions.

    For partitioned tables rows are first rebalanced on the partition columns:
    adaptive execution gathers small partitions into one writer and splits large
    ones over as many as their measured size needs.
    """
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if replace_partitions_only:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_table_at(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a written table back with ``columns`` in order (partition columns move last on disk)."""
    return spark.read.parquet(path).select(*columns)


def stored_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table written at ``path``, or None if there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


_VERSIONS = T.StructType([T.StructField("version", T.LongType()), T.StructField("folder", T.StringType())])


def _latest_version(spark: SparkSession, store: str) -> tuple[int, str | None]:
    versions = stored_table(spark, f"{store}/versions", _VERSIONS)
    latest = None if versions is None else versions.agg(F.max(F.struct("version", "folder"))).first()[0]
    return (0, None) if latest is None else tuple(latest)


def read_current_version(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """The table last put into ``store`` by :func:`write_next_version`; without rows if there is none."""
    _, folder = _latest_version(spark, store)
    return spark.createDataFrame([], schema) if folder is None else spark.read.schema(schema).parquet(f"{store}/{folder}")


def write_next_version(df: DataFrame, store: str) -> None:
    """Write ``df`` to a new folder of ``store`` and make it the current version.

    ``df`` may read the version before. Readers see that one until the new folder is complete
    and listed in ``store/versions``, so a stop at any point loses nothing. Earlier versions stay for
    readers that still use them. One job at a time may write to a store.
    """
    spark = df.sparkSession
    version, _ = _latest_version(spark, store)
    folder = f"version-{version + 1:06d}-{uuid.uuid4().hex}"
    df.write.parquet(f"{store}/{folder}")
    spark.createDataFrame([(version + 1, folder)], _VERSIONS).coalesce(1).write.mode("append").parquet(f"{store}/versions")
