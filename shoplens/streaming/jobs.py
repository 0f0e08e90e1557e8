"""Structured Streaming jobs: event ingest, live daily metrics, hourly counts, sessions and abandoned carts.

Sources are folders where raw Parquet files land in arrival order; each job
reads them with the table's fixed schema. Jobs keep Spark's checkpoint, so a
stopped job resumes at the first unfinished micro-batch. State that must
outlive any watermark (which events were already seen, each order's current
version, each user's first event, open sessions) is kept in tables partitioned
by the event date, order date or hour that a batch touches, or by the batch's
number. Every batch writes with anti joins or partition overwrites, so replaying
a batch after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.columns import MICROS_PER_HOUR, micros_between, status_is, type_is, utc_date, utc_hour_start
from shoplens.operators.cleaning import current_orders, first_deliveries, once_per_event
from shoplens.operators.sessions import user_carts, user_sessions
from shoplens.session import shared_dir
from shoplens.sources.loaders import conform
from shoplens.sources.schemas import SHOP_ORDERS, USER_EVENTS
from shoplens.sources.sinks import stored_table


def raw_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``landing_dir``, oldest first, with a fixed schema.

    A micro-batch takes all files that wait, or at most ``files_per_batch``.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _log_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write a micro-batch's rows under its number; a repeated batch replaces only its own rows."""
    numbered = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    if partition_by:
        numbered = numbered.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("batch_id", *partition_by).parquet(path)


def _values(df: DataFrame, column: str) -> list:
    """Distinct values of a low-cardinality column of a micro-batch (its days or hours)."""
    return [r[0] for r in df.select(column).distinct().collect()]


def _start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    available_now: bool,
    name: str,
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _checkpoint_dir(spark: SparkSession, out_dir: str, checkpoint_dir: str | None) -> str:
    shared_dir(spark)
    return checkpoint_dir or f"{out_dir}/_checkpoint"


EVENTS_TABLE_SCHEMA = USER_EVENTS


def ingest_events(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each event's first delivery to ``out_dir/events``; re-deliveries are dropped.

    Rows failing the schema go to ``out_dir/quarantine/batch_id=N``. Within a
    batch the earliest delivery wins; across batches an anti join against the
    events already stored for the batch's event dates drops later deliveries
    and makes a replayed batch a no-op.
    """
    events_path, quarantine = f"{out_dir}/events", f"{out_dir}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        good, bad = conform(batch, "user_events")
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        firsts = first_deliveries(good)
        stored = stored_table(session, events_path, USER_EVENTS)
        if stored is not None:
            days = _values(firsts, "event_date")
            seen = stored.where(F.col("event_date").isin(days)).select("event_date", "event_id")
            firsts = firsts.join(seen, ["event_date", "event_id"], "left_anti")
        firsts.write.mode("append").partitionBy("event_date").parquet(events_path)

    stream = raw_stream(spark, landing_dir, USER_EVENTS, files_per_batch)
    return _start(stream, handle, _checkpoint_dir(spark, out_dir, checkpoint_dir), available_now, "ingest_events")


def read_ingested_events(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(USER_EVENTS).parquet(f"{out_dir}/events").select(*USER_EVENTS.fieldNames())


_PAIRS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("event_date", T.DateType())])
_DAU = T.StructType([T.StructField("dau", T.LongType()), T.StructField("event_date", T.DateType())])


def daily_active_users_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``out_dir/daily`` = distinct users per event date, counting late events whenever they come.

    New (user, day) pairs are appended to ``out_dir/pairs`` (partitioned by
    day, anonymous rows as one null-user pair); the days a batch touched are
    then recounted from their pairs and overwritten.
    """
    pairs_path, daily_path = f"{out_dir}/pairs", f"{out_dir}/daily"

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        pairs = batch.select("user_id", "event_date").distinct()
        days = _values(pairs, "event_date")
        stored = stored_table(session, pairs_path, _PAIRS)
        if stored is not None:
            seen = stored.where(F.col("event_date").isin(days)).withColumnsRenamed(
                {"user_id": "_u", "event_date": "_d"}
            )
            cond = F.col("user_id").eqNullSafe(F.col("_u")) & (F.col("event_date") == F.col("_d"))
            pairs = pairs.join(seen, cond, "left_anti")
        pairs.write.mode("append").partitionBy("event_date").parquet(pairs_path)
        touched = session.read.schema(_PAIRS).parquet(pairs_path).where(F.col("event_date").isin(days))
        counts = touched.groupBy("event_date").agg(F.count("user_id").alias("dau"))
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(
            daily_path
        )

    stream = raw_stream(spark, landing_dir, USER_EVENTS, files_per_batch)
    return _start(stream, handle, _checkpoint_dir(spark, out_dir, checkpoint_dir), available_now, "daily_active_users")


def read_daily_active_users(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(_DAU).parquet(f"{out_dir}/daily").select("event_date", "dau")


_VERSIONS = T.StructType([*SHOP_ORDERS.fields, T.StructField("batch_id", T.LongType())])
_DAILY_GMV = T.StructType(
    [
        T.StructField("completed_orders", T.LongType()),
        T.StructField("gmv", T.DecimalType(28, 2)),
        T.StructField("order_date", T.DateType()),
    ]
)


def daily_gmv_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
    completed: str = "completed",
) -> StreamingQuery:
    """Upsert order versions into ``out_dir/current_orders`` and keep ``out_dir/daily`` GMV from them.

    A batch first adds its versions to the log ``out_dir/versions``, which nothing overwrites.
    The stored orders of the batch's order dates and their daily count and GMV then follow
    from the log, so an order moving out of ``completed`` leaves its day, and a stop between
    or during these writes is mended when the batch is repeated. An order keeps its date.
    """
    versions_path, current_path, daily_path = f"{out_dir}/versions", f"{out_dir}/current_orders", f"{out_dir}/daily"

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        _log_batch(current_orders(batch.select(*SHOP_ORDERS.fieldNames())), versions_path, batch_id, ["order_date"])
        logged = session.read.schema(_VERSIONS).parquet(versions_path)
        days = _values(logged.where(F.col("batch_id") == batch_id), "order_date")
        merged = current_orders(logged.where(F.col("order_date").isin(days)).select(*SHOP_ORDERS.fieldNames()))
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_date").parquet(
            current_path
        )
        done = status_is(completed)
        daily = merged.groupBy("order_date").agg(
            F.count(F.when(done, True)).alias("completed_orders"),
            F.coalesce(F.sum(F.when(done, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("gmv"),
        )
        daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_date").parquet(
            daily_path
        )

    stream = raw_stream(spark, landing_dir, SHOP_ORDERS, files_per_batch)
    return _start(stream, handle, _checkpoint_dir(spark, out_dir, checkpoint_dir), available_now, "daily_gmv")


def read_daily_gmv(spark: SparkSession, out_dir: str) -> DataFrame:
    daily = spark.read.schema(_DAILY_GMV).parquet(f"{out_dir}/daily")
    return daily.where(F.col("completed_orders") > 0).select("order_date", "completed_orders", "gmv")


_SEEN = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("received_ts", T.TimestampType()),
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("day", T.DateType()),
    ]
)
_CLOCK = T.StructType([T.StructField("clock", T.TimestampType()), T.StructField("batch_id", T.LongType())])
_HOURLY = T.StructType(
    [
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)


def _write_hours(session: SparkSession, out_dir: str, after_micros: int | None, upto_micros: int | None) -> None:
    """Write the counts of hours that begin in [after, upto) to ``out_dir/hourly``.

    The hourly table is partitioned by UTC day; the days holding newly closed
    hours are rewritten with all of their closed hours, whose counts are final.
    """
    counted = stored_table(session, f"{out_dir}/counted", _SEEN)
    if counted is None:
        return
    start = F.unix_micros("hour_start")
    fresh = counted
    if after_micros is not None:
        fresh = fresh.where(F.col("day") >= utc_date(F.timestamp_micros(F.lit(after_micros)))).where(start >= F.lit(after_micros))
    if upto_micros is not None:
        fresh = fresh.where(start < F.lit(upto_micros))
    days = _values(fresh, "day")
    if not days:
        return
    closed = counted.where(F.col("day").isin(days))
    if upto_micros is not None:
        closed = closed.where(start < F.lit(upto_micros))
    hours = closed.groupBy("day", "hour_start", "event_type").agg(F.count(F.lit(1)).alias("events"))
    hours.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(
        f"{out_dir}/hourly"
    )


def hourly_event_counts_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    lateness_minutes: float = 120,
    checkpoint_dir: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Count events per UTC hour of ``event_ts`` and type, closing each hour after ``lateness_minutes``.

    An event counts when its first delivery arrives no later than the end of
    its hour plus the lateness; later events go to ``out_dir/dropped``, and
    rows that fail the schema to ``out_dir/quarantine/batch_id=N``.
    Counted and dropped event ids are kept per UTC day, so a re-delivery is
    recognised however late it comes. The arrival clock is the latest
    ``received_ts`` seen; once it is past an hour's deadline the hour's counts
    are written to ``out_dir/hourly`` once.
    """
    lateness = int(lateness_minutes * 60 * 1_000_000)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        good, bad = conform(batch, "user_events")
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        firsts = first_deliveries(good).select(
            "event_id", "event_type", "received_ts", utc_hour_start("event_ts").alias("hour_start")
        ).withColumn("day", utc_date("hour_start"))
        days = _values(firsts, "day")
        for table in ("counted", "dropped"):
            seen = stored_table(session, f"{out_dir}/{table}", _SEEN)
            if seen is not None:
                firsts = firsts.join(
                    seen.where(F.col("day").isin(days)).select("day", "event_id"), ["day", "event_id"], "left_anti"
                )
        firsts = firsts.checkpoint(eager=True)
        deadline = F.unix_micros("hour_start") + F.lit(MICROS_PER_HOUR + lateness)
        on_time = F.unix_micros("received_ts") <= deadline
        firsts.where(on_time).write.mode("append").partitionBy("day").parquet(f"{out_dir}/counted")
        firsts.where(~on_time).write.mode("append").partitionBy("day").parquet(f"{out_dir}/dropped")
        clock_rows = batch.agg(F.max("received_ts").alias("clock")).withColumn("batch_id", F.lit(batch_id).cast("long"))
        clock_rows.write.mode("overwrite").parquet(f"{out_dir}/clock/batch={batch_id}")
        clocks = session.read.schema(_CLOCK).parquet(f"{out_dir}/clock")
        now = clocks.where(F.col("batch_id") <= batch_id).agg(F.max(F.unix_micros("clock"))).first()[0]
        before = clocks.where(F.col("batch_id") < batch_id).agg(F.max(F.unix_micros("clock"))).first()[0]
        if now is None:
            return
        closed_upto = now - MICROS_PER_HOUR - lateness
        closed_after = None if before is None else before - MICROS_PER_HOUR - lateness
        _write_hours(session, out_dir, closed_after, closed_upto)

    stream = raw_stream(spark, landing_dir, USER_EVENTS, files_per_batch)
    return _start(stream, handle, _checkpoint_dir(spark, out_dir, checkpoint_dir), available_now, "hourly_event_counts")


def close_open_hours(spark: SparkSession, out_dir: str, lateness_minutes: float = 120) -> None:
    """At the end of the input, write the hours still open (their counts are then final)."""
    lateness = int(lateness_minutes * 60 * 1_000_000)
    clocks = stored_table(spark, f"{out_dir}/clock", _CLOCK)
    if clocks is None:
        return
    now = clocks.agg(F.max(F.unix_micros("clock"))).first()[0]
    _write_hours(spark, out_dir, now - MICROS_PER_HOUR - lateness, None)


def read_hourly_event_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(_HOURLY).parquet(f"{out_dir}/hourly").select("hour_start", "event_type", "events")


def read_dropped_events(spark: SparkSession, out_dir: str) -> DataFrame:
    dropped = stored_table(spark, f"{out_dir}/dropped", _SEEN)
    if dropped is None:
        return spark.createDataFrame([], _SEEN)
    return dropped


_FIRST_SEEN = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("first_ts", T.TimestampType()),
        T.StructField("first_day", T.DateType()),
        T.StructField("former_day", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
_CHANGES = T.StructType(
    [T.StructField("event_date", T.DateType()), T.StructField("change", T.LongType()), T.StructField("batch_id", T.LongType())]
)


def new_users_daily_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Count users per day of their first ever event, moving users when a late event is earlier.

    ``out_dir/first_seen`` gets a row for each user that a batch sees for the first time or
    earlier than before, and ``out_dir/changes`` what the batch adds to and takes from each day.
    Both only grow by what changed. A batch looks at the rows of earlier batches alone,
    so repeating it after a stop at any point gives the same rows.
    """
    first_path, changes_path = f"{out_dir}/first_seen", f"{out_dir}/changes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        firsts = batch.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
            F.min("event_ts").alias("first_ts"), F.min_by("event_date", "event_ts").alias("first_day")
        )
        stored = stored_table(session, first_path, _FIRST_SEEN)
        if stored is None:
            stored = session.createDataFrame([], _FIRST_SEEN)
        known = stored.where(F.col("batch_id") < batch_id).groupBy("user_id").agg(
            F.min("first_ts").alias("_ts"), F.min_by("first_day", "first_ts").alias("former_day")
        )
        earlier = firsts.join(known, "user_id", "left").where(F.col("_ts").isNull() | (F.col("first_ts") < F.col("_ts")))
        _log_batch(earlier.drop("_ts"), first_path, batch_id)
        moved = session.read.schema(_FIRST_SEEN).parquet(first_path).where(F.col("batch_id") == batch_id)
        changes = moved.selectExpr("stack(2, first_day, 1L, former_day, -1L) AS (event_date, change)")
        changes = changes.where(F.col("event_date").isNotNull()).groupBy("event_date").agg(F.sum("change").alias("change"))
        _log_batch(changes, changes_path, batch_id)

    stream = raw_stream(spark, landing_dir, USER_EVENTS, files_per_batch)
    return _start(stream, handle, _checkpoint_dir(spark, out_dir, checkpoint_dir), available_now, "new_users_daily")


def read_new_users_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    changes = spark.read.schema(_CHANGES).parquet(f"{out_dir}/changes")
    return changes.groupBy("event_date").agg(F.sum("change").alias("new_users")).where(F.col("new_users") > 0)


_PENDING = T.StructType([*USER_EVENTS.fields, T.StructField("batch_id", T.LongType())])
_SESSIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("has_purchase", T.BooleanType()),
        T.StructField("first_source", T.StringType()),
    ]
)
_BOUNDS = T.StructType([T.StructField("bound", T.LongType()), T.StructField("batch_id", T.LongType())])


def sessions_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    gap_minutes: float = 30,
    wait_minutes: float = 10,
    checkpoint_dir: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
    purchase: str = "purchase",
) -> StreamingQuery:
    """Write sessions (``gap_minutes`` of inactivity) to ``out_dir/sessions`` as they close.

    The bound is the latest event time seen less ``wait_minutes``. A session closes once its
    last event is more than the gap before the bound; events of open sessions wait in
    ``out_dir/pending``. An event from before the bound of earlier batches can't change closed
    sessions any more and goes to ``out_dir/late``, as do such re-deliveries, so each event of a
    known user is in a session, pending or late. Batches write under their own number and
    read only what the one before left, so a repeated batch gives the same rows.
    """
    wait, gap = int(wait_minutes * 60 * 1_000_000), int(gap_minutes * 60 * 1_000_000)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        known = batch.where(F.col("user_id").isNotNull())
        bounds = stored_table(session, f"{out_dir}/bounds", _BOUNDS)
        before = None if bounds is None else bounds.where(F.col("batch_id") < batch_id).agg(F.max("bound")).first()[0]
        newest = known.agg(F.max(F.unix_micros("event_ts"))).first()[0]
        bound = max((b for b in (before, None if newest is None else newest - wait) if b is not None), default=None)
        if before is not None:
            is_late = F.unix_micros("event_ts") < before
            _log_batch(known.where(is_late), f"{out_dir}/late", batch_id)
            waiting = session.read.schema(_PENDING).parquet(f"{out_dir}/pending").where(F.col("batch_id") == batch_id - 1)
            known = known.where(~is_late).unionByName(waiting.drop("batch_id"))
        if bound is None:
            return
        found = user_sessions(known, gap_minutes, purchase)
        is_open = F.unix_micros("session_end") + gap >= bound
        _log_batch(found.where(~is_open), f"{out_dir}/sessions", batch_id)
        since = found.where(is_open).groupBy("user_id").agg(F.min("session_start").alias("_since"))
        pending = first_deliveries(known).join(since, "user_id").where(F.col("event_ts") >= F.col("_since")).drop("_since")
        _log_batch(pending, f"{out_dir}/pending", batch_id)
        _log_batch(session.createDataFrame([(bound,)], "bound long"), f"{out_dir}/bounds", batch_id)

    stream = raw_stream(spark, landing_dir, USER_EVENTS, files_per_batch)
    return _start(stream, handle, _checkpoint_dir(spark, out_dir, checkpoint_dir), available_now, "sessions")


def read_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Closed sessions."""
    return spark.read.schema(_SESSIONS).parquet(f"{out_dir}/sessions").select(*_SESSIONS.fieldNames())


def read_late_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Deliveries that came too late for the sessions."""
    late = stored_table(spark, f"{out_dir}/late", USER_EVENTS)
    return spark.createDataFrame([], USER_EVENTS) if late is None else late.select(*USER_EVENTS.fieldNames())


_ACTS = T.StructType([USER_EVENTS[c] for c in ("event_id", "user_id", "event_ts", "event_type", "received_ts")])
_WAITING_ACTS = T.StructType([*_ACTS.fields, T.StructField("batch_id", T.LongType())])
_SEEN_ACTS = T.StructType(
    [T.StructField("event_id", T.LongType()), T.StructField("batch_id", T.LongType()), T.StructField("day", T.DateType())]
)
_CARTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("first_add_ts", T.TimestampType()),
        T.StructField("last_add_ts", T.TimestampType()),
        T.StructField("adds", T.LongType()),
    ]
)


def abandoned_carts_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    wait_minutes: float = 60,
    lateness_minutes: float = 120,
    checkpoint_dir: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
    add: str = "add_to_cart",
    purchase: str = "purchase",
) -> StreamingQuery:
    """Report carts without a purchase to ``out_dir/carts``, each once, as it lapses.

    A cart lapses ``wait_minutes`` after its last add, and is reported when the latest ``received_ts`` is past
    that by more than ``lateness_minutes``: events arrive in that order, so none that could
    change the cart can still come in time. Adds and purchases whose first delivery took longer than the lateness go to
    ``out_dir/late``. Events of carts not yet due wait in ``out_dir/waiting``. Batches
    write under their own number and read only what earlier ones left, so a repeated batch gives the same rows.
    """
    wait, lateness = int(wait_minutes * 60 * 1_000_000), int(lateness_minutes * 60 * 1_000_000)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession

        def earlier(table: str, schema: T.StructType, which: Column) -> DataFrame:
            stored = stored_table(session, f"{out_dir}/{table}", schema)
            return session.createDataFrame([], schema) if stored is None else stored.where(which)

        before = earlier("clock", _BOUNDS, F.col("batch_id") < batch_id).agg(F.max("bound")).first()[0]
        newest = batch.agg(F.max(F.unix_micros("received_ts"))).first()[0]
        now = max((t for t in (before, newest) if t is not None), default=None)
        if now is None:
            return
        acts = batch.where(F.col("user_id").isNotNull() & (type_is(add) | type_is(purchase)))
        acts = once_per_event(acts, *_ACTS.fieldNames()).withColumn("day", utc_date("event_ts")).persist()
        is_late = micros_between("received_ts", "event_ts") > lateness
        late = acts.where(is_late)
        seen = earlier("seen", _SEEN_ACTS, (F.col("batch_id") < batch_id) & F.col("day").isin(_values(late, "day")))
        _log_batch(late.join(seen, ["day", "event_id"], "left_anti").select(*_ACTS.fieldNames()), f"{out_dir}/late", batch_id)
        _log_batch(acts.select("event_id", "day"), f"{out_dir}/seen", batch_id, ["day"])

        waiting = earlier("waiting", _WAITING_ACTS, F.col("batch_id") == batch_id - 1)
        known = acts.where(~is_late).drop("day").unionByName(waiting.drop("batch_id"))
        known = once_per_event(known, *_ACTS.fieldNames()).persist()
        carts = user_carts(known, wait_minutes, add, purchase).persist()
        oldest = F.timestamp_micros(F.lit(now - wait - lateness))
        is_due = F.col("last_add_ts") < oldest
        _log_batch(carts.where(is_due & ~F.col("bought")).drop("bought"), f"{out_dir}/carts", batch_id)
        since = carts.where(~is_due).groupBy("user_id").agg(F.min("first_add_ts").alias("_since"))
        kept = known.join(since, "user_id", "left").where(F.col("event_ts") >= F.least("_since", oldest))
        _log_batch(kept.select(*_ACTS.fieldNames()), f"{out_dir}/waiting", batch_id)
        _log_batch(session.createDataFrame([(now,)], "bound long"), f"{out_dir}/clock", batch_id)
        for stored in (carts, known, acts):
            stored.unpersist()

    stream = raw_stream(spark, landing_dir, USER_EVENTS, files_per_batch)
    return _start(stream, handle, _checkpoint_dir(spark, out_dir, checkpoint_dir), available_now, "abandoned_carts")


def read_abandoned_carts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Reported carts."""
    return spark.read.schema(_CARTS).parquet(f"{out_dir}/carts").select(*_CARTS.fieldNames())


def read_late_cart_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Adds and purchases that came too late for their cart."""
    return spark.read.schema(_ACTS).parquet(f"{out_dir}/late").select(*_ACTS.fieldNames())
