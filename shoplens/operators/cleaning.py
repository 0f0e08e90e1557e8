"""Turn raw deliveries into clean facts.

* user profiles: one row per user id (copies are exact);
* order versions: the current version of each order;
* events: one row per event id, with the first delivery's receive time;
* experiment exposures: one variant per (experiment, user), conflicts flagged.

Every reduction is a hash aggregate on the entity key, so repeated keys
are combined map-side before the shuffle and a hot key never reaches a
reducer as more than one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.spreading import busy_keys, spread_join
from shoplens.sources.schemas import SHOP_ORDERS, USER_EVENTS

ORDER_COLUMNS = tuple(SHOP_ORDERS.fieldNames())


def distinct_users(users: DataFrame) -> DataFrame:
    """One profile row per ``user_id``; repeated deliveries are exact copies."""
    return users.dropDuplicates(["user_id"])


def current_orders(orders: DataFrame) -> DataFrame:
    """Per ``order_id`` the version with the greatest ``updated_at``.

    Rows equal in order id and update time are exact copies, so ``max_by``
    has no tie to break.
    """
    cols = [c for c in orders.columns if c != "order_id"]
    latest = F.max_by(F.struct(*cols), F.col("updated_at")).alias("v")
    return orders.groupBy("order_id").agg(latest).select("order_id", *[F.col(f"v.{c}").alias(c) for c in cols])


def once_per_event(events: DataFrame, *columns: str) -> DataFrame:
    """One row per ``event_id``, taken from its first delivery, projected to ``columns``.

    Rows equal in event id and receive time are exact copies, so the first
    delivery is well defined; only the requested columns are shuffled.
    """
    keep = [c for c in columns if c != "event_id"]
    first = F.min_by(F.struct(*keep), F.col("received_ts")).alias("_d")
    return events.groupBy("event_id").agg(first).select("event_id", *[F.col(f"_d.{c}").alias(c) for c in keep])


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: its first delivery, all columns, earliest ``received_ts``."""
    return once_per_event(events, *USER_EVENTS.fieldNames()).select(*USER_EVENTS.fieldNames())


def exposures(assignments: DataFrame) -> DataFrame:
    """One row per (experiment, user_id): earliest variant and whether variants conflict.

    Rows with a null variant are ignored. ``conflict`` is true when the user
    was logged in more than one distinct variant string (exact comparison).
    """
    logged = assignments.where(F.col("variant").isNotNull())
    return logged.groupBy("experiment", "user_id").agg(
        F.min_by(F.struct("variant", "assigned_ts"), F.col("assigned_ts")).alias("first"),
        (F.min("variant") != F.max("variant")).alias("conflict"),
    ).select(
        "experiment",
        "user_id",
        F.col("first.variant").alias("variant"),
        F.col("first.assigned_ts").alias("assigned_ts"),
        "conflict",
    )


def merge_versions(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert order versions: per ``order_id`` keep the version with the greatest ``updated_at``.

    A batch row replaces the stored row when its ``updated_at`` is not
    earlier; orders missing from the batch keep their stored row. Applying
    the same batch twice gives the same table.
    """
    cols = list(ORDER_COLUMNS)
    tagged = stored.select(*cols, F.lit(0).alias("_from_batch")).unionByName(
        batch.select(*cols, F.lit(1).alias("_from_batch"))
    )
    rest = [c for c in cols if c != "order_id"]
    latest = F.max_by(F.struct(*rest), F.struct("updated_at", "_from_batch")).alias("v")
    return tagged.groupBy("order_id").agg(latest).select("order_id", *[F.col(f"v.{c}").alias(c) for c in rest])


def order_states(orders: DataFrame) -> DataFrame:
    """Every state an order has been in, with the period it was valid (``valid_to`` null for the current one).

    A version equal to the one before it, exact copies included, continues that state.
    """
    values = ["user_id", "order_date", "amount", "status"]
    by_time = Window.partitionBy("order_id").orderBy("updated_at")
    before = F.lag(F.struct(*values)).over(by_time)
    starts = orders.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.struct(*values)))
    return starts.select(
        "order_id", *values, F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(by_time).alias("valid_to")
    ).withColumn("is_current", F.col("valid_to").isNull())


def clean_exposures(assignments: DataFrame) -> DataFrame:
    """Exposures of users logged in a single variant only."""
    return exposures(assignments).where(~F.col("conflict")).drop("conflict")


def account_rows(activity: DataFrame, users: DataFrame) -> DataFrame:
    """Rows per ``user_id`` of a table, null included, and whether the account is ``deleted``: it has no profile."""
    profiles = users.select("user_id").distinct().withColumn("_known", F.lit(True))
    counts = activity.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    deleted = F.col("user_id").isNotNull() & F.col("_known").isNull()
    return counts.join(profiles, "user_id", "left").select("user_id", "rows", deleted.alias("deleted"))


def without_deleted_accounts(activity: DataFrame, users: DataFrame, by: str, keep_rows: bool) -> DataFrame:
    """``activity`` without the ids of accounts that have no profile; all else stays as it is.

    With ``keep_rows`` the rows of such accounts only lose their ``user_id``, so totals hold; otherwise they go.
    Rows of very active accounts are dealt over many tasks by their value of ``by``.
    """
    counts = account_rows(activity, users)
    deleted = counts.where("deleted").select("user_id")
    busy = busy_keys(counts.where(F.col("user_id").isNotNull()), "rows", "user_id")
    if not keep_rows:
        return spread_join(activity, deleted, "user_id", by, busy, "left_anti").select(*activity.columns)
    marked = spread_join(activity, deleted.withColumn("_deleted", F.lit(True)), "user_id", by, busy, "left")
    user = F.when(F.col("_deleted").isNull(), F.col("user_id")).alias("user_id")
    return marked.select(*[user if c == "user_id" else F.col(c) for c in activity.columns])
