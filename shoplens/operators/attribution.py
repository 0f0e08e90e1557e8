"""Traffic-source attribution of completed spend, ranked per source.

Both operators aggregate before joining: spend per user on the order side,
events per (user, source) or the first-touch source on the event side. The
top-k filter on ``dense_rank`` lets Catalyst insert a partial
``WindowGroupLimit`` before the shuffle on source, so each map task forwards
only its own top ranks even though there are few sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import status_is
from shoplens.operators.cleaning import current_orders


def _spend_per_user(orders: DataFrame, completed: str) -> DataFrame:
    return orders.where(status_is(completed)).groupBy("user_id").agg(F.sum("amount").alias("spend"))


def _top_k(df: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("traffic_source").orderBy(F.desc_nulls_last("total_amount"))
    ranked = df.withColumn("spending_rank", F.dense_rank().over(w))
    return ranked.where(F.col("spending_rank") <= k).withColumn("spending_rank", F.col("spending_rank").cast("long"))


def top_spenders_by_source(orders: DataFrame, events: DataFrame, k: int = 3, completed: str = "completed") -> DataFrame:
    """Top ``k`` dense ranks of spend per source where every order counts once per matching event.

    This keeps the order-to-event fan-out of joining on user alone: a user's
    total in a source is their completed spend times their event rows in it.
    The product is computed from two aggregates instead of materialising
    order-event pairs. Buyers without events form the null-source group.
    """
    spend = _spend_per_user(orders, completed)
    touches = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "traffic_source")
        .agg(F.count(F.lit(1)).alias("touches"))
    )
    joined = spend.join(touches, "user_id", "left")
    total = (F.col("spend") * F.coalesce(F.col("touches"), F.lit(1))).cast("decimal(38,2)")
    pairs = joined.select("traffic_source", "user_id", total.alias("total_amount"))
    return _top_k(pairs, k).select("traffic_source", "user_id", "total_amount", "spending_rank")


def first_touch(events: DataFrame) -> DataFrame:
    """Each user's first event source, by earliest event_ts, then smallest event_id, then first delivery."""
    return (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min_by("traffic_source", F.struct("event_ts", "event_id", "received_ts")).alias("traffic_source"))
    )


def top_spenders_first_touch(
    orders: DataFrame, events: DataFrame, k: int | None = 3, completed: str = "completed"
) -> DataFrame:
    """Top ``k`` dense ranks of spend per source, crediting all of a user's spend to their first touch.

    ``k=None`` keeps every rank, so the totals then add up to the completed GMV.
    """
    spend = _spend_per_user(orders, completed)
    credited = spend.join(first_touch(events), "user_id", "left").select(
        "traffic_source", "user_id", F.col("spend").alias("total_amount")
    )
    if k is None:
        w = Window.partitionBy("traffic_source").orderBy(F.desc_nulls_last("total_amount"))
        ranked = credited.withColumn("spending_rank", F.dense_rank().over(w).cast("long"))
    else:
        ranked = _top_k(credited, k)
    return ranked.select("traffic_source", "user_id", "total_amount", "spending_rank")


def revenue_attribution(
    orders: DataFrame, events: DataFrame, lookback_days: int = 30, completed: str = "completed"
) -> DataFrame:
    """Completed revenue credited to sources by first touch, last touch and equal shares.

    A buyer's events count from ``lookback_days`` before the order's date up to it; orders
    without any form the null-source row. Orders and events are first reduced to days per
    user. Days are then joined by spans of time as long as the lookback, of which an order
    needs two, so a very active user is dealt over many tasks.
    """
    span = lookback_days + 1
    bought = (
        current_orders(orders.select("order_id", "user_id", "order_date", "amount", "status", "updated_at"))
        .where(status_is(completed))
        .groupBy("user_id", "order_date")
        .agg(F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("_gmv"))
    )
    when = F.struct("event_ts", "event_id", "received_ts")
    touches = (
        events.where(F.col("user_id").isNotNull() & F.col("traffic_source").isNotNull())
        .groupBy("user_id", "event_date", "traffic_source")
        .agg(F.min(when).alias("_first"), F.max(when).alias("_last"))
        .withColumn("_span", F.floor(F.unix_date("event_date") / span))
    )
    last_span = F.floor(F.unix_date("order_date") / span)
    seeking = bought.withColumn("_span", F.explode(F.array(last_span - 1, last_span)))
    in_reach = F.datediff("order_date", "event_date").between(0, lookback_days)
    per_source = (
        seeking.alias("o")
        .join(touches.alias("t"), (F.col("o.user_id") == F.col("t.user_id")) & (F.col("o._span") == F.col("t._span")) & in_reach, "left")
        .groupBy("o.user_id", "order_date", "traffic_source")
        .agg(F.first("_n").alias("_n"), F.first("_gmv").alias("_gmv"), F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    )
    order_day = Window.partitionBy("user_id", "order_date")
    credited = per_source.withColumns({
        "_sources": F.count("traffic_source").over(order_day),
        "_opened": F.min("_first").over(order_day).eqNullSafe(F.col("_first")),
        "_closed": F.max("_last").over(order_day).eqNullSafe(F.col("_last")),
    }).where(F.col("traffic_source").isNotNull() | (F.col("_sources") == 0))
    total = lambda wins: F.coalesce(F.sum(F.when(F.col(wins), F.col("_gmv"))), F.lit(0)).cast("decimal(28,2)")
    return credited.groupBy("traffic_source").agg(
        F.sum("_n").alias("orders"),
        total("_opened").alias("first_touch_gmv"),
        total("_closed").alias("last_touch_gmv"),
        F.sum(F.col("_gmv").cast("double") / F.greatest("_sources", F.lit(1))).alias("equal_share_gmv"),
    )



TOP_SPENDERS_BY_SOURCE_SQL = """
WITH spend AS (
  SELECT user_id, sum(amount)::DECIMAL(19,2) AS amount FROM shop_orders WHERE status = 'completed' GROUP BY user_id
), visits AS (
  SELECT user_id, traffic_source, count(*)::DECIMAL(17,0) AS events FROM user_events GROUP BY ALL
)
SELECT traffic_source, spend.user_id, (amount * coalesce(events, 1))::DECIMAL(38,2) AS total_amount,
       dense_rank() OVER (PARTITION BY traffic_source ORDER BY total_amount DESC NULLS LAST) AS spending_rank
FROM spend LEFT JOIN visits ON visits.user_id = spend.user_id
QUALIFY spending_rank <= 3
"""

TOP_SPENDERS_FIRST_TOUCH_SQL = """
WITH s AS (SELECT user_id, SUM(amount) AS total_amount FROM shop_orders WHERE status = 'completed' GROUP BY user_id),
f AS (SELECT user_id, traffic_source FROM user_events WHERE user_id IS NOT NULL
      QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY event_ts, event_id, received_ts) = 1),
r AS (
  SELECT f.traffic_source, s.user_id, CAST(s.total_amount AS DECIMAL(28,2)) AS total_amount,
         DENSE_RANK() OVER (PARTITION BY f.traffic_source ORDER BY s.total_amount DESC NULLS LAST) AS spending_rank
  FROM s LEFT JOIN f ON f.user_id = s.user_id
)
SELECT * FROM r WHERE spending_rank <= 3
"""

REVENUE_ATTRIBUTION_SQL = """
WITH paid AS (
  SELECT order_id, user_id, order_date, COALESCE(amount, 0) AS amount FROM (
    SELECT * FROM shop_orders QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
  ) WHERE status = 'completed'
),
seen AS (
  SELECT p.order_id, p.amount, e.traffic_source,
         ROW_NUMBER() OVER (PARTITION BY p.order_id ORDER BY event_ts, event_id, received_ts) AS from_start,
         ROW_NUMBER() OVER (PARTITION BY p.order_id ORDER BY event_ts DESC, event_id DESC, received_ts DESC) AS from_end
  FROM paid p LEFT JOIN user_events e
    ON e.user_id = p.user_id AND e.traffic_source IS NOT NULL AND e.event_date BETWEEN p.order_date - 30 AND p.order_date
),
shares AS (
  SELECT order_id, traffic_source, ANY_VALUE(amount) AS amount, MIN(from_start) = 1 AS is_first, MIN(from_end) = 1 AS is_last
  FROM seen GROUP BY order_id, traffic_source
)
SELECT traffic_source, COUNT(*) AS orders,
       CAST(SUM(CASE WHEN is_first THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS first_touch_gmv,
       CAST(SUM(CASE WHEN is_last THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS last_touch_gmv,
       SUM(CAST(amount AS DOUBLE) / parts) AS equal_share_gmv
FROM (SELECT *, COUNT(*) OVER (PARTITION BY order_id) AS parts FROM shares) GROUP BY traffic_source
"""
