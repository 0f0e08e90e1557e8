"""Schema-checked loading of raw deliveries.

Raw files are read as delivered and conformed to the table's fixed schema:
each column is cast to its declared type with ``try_cast`` when the file
holds another type (text formats deliver everything as strings). A row
whose value cannot be read in the declared type, or that leaves a required
column empty, is routed to a quarantine frame with the reasons, its
values kept as text. Good rows continue with exactly the declared columns.
"""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.schemas import REQUIRED, SCHEMAS


def read_raw(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read delivered files of ``table``; text formats are read with every column as a string."""
    if fmt == "parquet":
        return _read_parquet(spark, path)
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in SCHEMAS[table].fields])
    reader = spark.read.schema(text_schema)
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unsupported format {fmt!r}")


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files whose schemas may differ.

    A column that some files lack is null there. If files disagree on a column's
    type, each schema's files are read apart and the column is delivered as text.
    """
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    by_schema: dict[str, list[str]] = {}
    for file in spark.read.parquet(path).inputFiles():
        by_schema.setdefault(spark.read.parquet(file).schema.json(), []).append(file)
    frames = [spark.read.parquet(*files) for files in by_schema.values()]
    kinds: dict[str, set[str]] = {}
    for field in (field for frame in frames for field in frame.schema):
        kinds.setdefault(field.name, set()).add(field.dataType.simpleString())
    text = {name for name, found in kinds.items() if len(found) > 1}
    frames = [f.select(*(F.col(c).cast("string").alias(c) if c in text else F.col(c) for c in f.columns)) for f in frames]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def conform(raw: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split ``raw`` into rows that fit ``table``'s schema and quarantined rows with a reason."""
    schema = SCHEMAS[table]
    required = set(REQUIRED[table])
    present = set(raw.columns)
    typed, problems = [], []
    for field in schema.fields:
        if field.name not in present:
            typed.append(F.lit(None).cast(field.dataType).alias(field.name))
            if field.name in required:
                problems.append(F.lit(f"missing column {field.name}"))
            continue
        src = F.col(field.name)
        same = raw.schema[field.name].dataType == field.dataType
        value = src if same else src.try_cast(field.dataType)
        typed.append(value.alias(field.name))
        if not same:
            problems.append(F.when(src.isNotNull() & value.isNull(), F.lit(f"unreadable {field.name}")))
        if field.name in required:
            problems.append(F.when(src.isNull(), F.lit(f"null {field.name}")))
    reasons = F.concat_ws("; ", F.array_compact(F.array(*problems))) if problems else F.lit("")
    checked = raw.select(*typed, reasons.alias("_reason"), *[F.col(c).alias(f"_raw_{c}") for c in raw.columns])
    good = checked.where(F.col("_reason") == "").select(*schema.fieldNames())
    bad = checked.where(F.col("_reason") != "").select(
        *[F.col(f"_raw_{c}").cast("string").alias(c) for c in raw.columns], F.col("_reason").alias("reason")
    )
    return good, bad
