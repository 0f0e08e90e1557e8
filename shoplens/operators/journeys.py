"""Users' journeys through traffic sources, and the orders behind their events.

Timelines are ordered within windows by user and hour, joined by one summary row per
hour, so a very active user is spread over as many tasks as they have active hours.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import type_is, utc_hour_start
from shoplens.functions.sequencing import with_neighbor, with_running_sum
from shoplens.operators.cleaning import once_per_event

def _chance_of_purchase(steps: np.ndarray, without: int | None = None) -> float:
    """Probability of getting from the first state to the last but one; the last one is loss.

    ``steps`` counts steps between states. With ``without``, every step into that state is a loss.
    """
    inner = [k for k in range(len(steps) - 2) if k != without]
    share = steps[inner] / steps[inner].sum(axis=1, keepdims=True)
    return float(np.linalg.solve(np.eye(len(inner)) - share[:, inner], share[:, -2])[0])


def removal_effect_attribution(events: DataFrame, purchase: str = "purchase", most_sources: int = 500) -> DataFrame:
    """Per traffic source, the purchases credited to it by what would be lost without it.

    A journey runs up to a purchase or to the user's last event. Its steps lead from the
    start through the sources of its events to purchase or loss, and their shares make a
    Markov chain. ``removal_effect`` is the part of all conversions that the chain loses
    if every step into the source is a loss; ``credited_purchases`` divides the converted
    journeys in proportion. Journeys without any source are left out.

    Only counts of steps between sources reach the driver; tables with more than
    ``most_sources`` sources are refused.
    """
    spark = events.sparkSession
    known = once_per_event(events, "user_id", "event_ts", "event_type", "traffic_source").where(F.col("user_id").isNotNull())
    visits = known.withColumns(
        {"bought": F.coalesce(type_is(purchase), F.lit(False)).cast("int"), "_hour": utc_hour_start("event_ts")}
    ).where((F.col("bought") == 1) | F.col("traffic_source").isNotNull())
    order = ["event_ts", "event_id"]

    numbered = with_running_sum(visits, "user_id", "_hour", order, "bought", "_upto", "long")
    through = (
        numbered.where(F.col("traffic_source").isNotNull())
        .groupBy("traffic_source", "user_id", (F.col("_upto") - F.col("bought")).alias("_journey")).agg(F.lit(1))
        .groupBy("traffic_source").agg(F.count(F.lit(1)).alias("journeys"))
    )
    journeys = {r.traffic_source: r.journeys for r in through.limit(most_sources + 1).collect()}
    if len(journeys) > most_sources:
        raise ValueError(f"more than {most_sources} traffic sources")

    last = with_neighbor(visits, "user_id", "_hour", order, ["bought", "traffic_source"], "prev", "last_")
    came_from = F.when(F.col("last_bought") == 0, F.col("last_traffic_source")).alias("came_from")
    sources = {s: k + 1 for k, s in enumerate(sorted(journeys))}  # the start is state 0
    bought, lost = len(sources) + 1, len(sources) + 2
    steps = np.zeros((lost + 1, lost + 1))
    for r in last.groupBy(came_from, "traffic_source", "bought").agg(F.count(F.lit(1)).alias("n")).collect():
        at = sources[r.came_from] if r.came_from is not None else 0
        if at:
            steps[at, lost] -= r.n  # that visit was not the last one
        if r.traffic_source is not None:
            to = sources[r.traffic_source]
            steps[at, to] += r.n
            steps[to, bought if r.bought else lost] += r.n
        elif at:
            steps[at, bought] += r.n

    converted = steps[:, bought].sum()
    effects = {}
    if converted:
        whole = _chance_of_purchase(steps)
        effects = {s: 1 - _chance_of_purchase(steps, k) / whole for s, k in sources.items()}
    total = sum(effects.values())
    rows = [(s, n, effects.get(s), float(converted * effects[s] / total) if effects else None) for s, n in journeys.items()]
    return spark.createDataFrame(rows, "traffic_source string, journeys long, removal_effect double, credited_purchases double")


def orders_as_of_event(events: DataFrame, orders: DataFrame) -> DataFrame:
    """For every event, the state of the user's latest order as it stood at that moment.

    Of the order versions written up to the event, the one with the latest order date, then
    the greatest order id, then the latest update counts. Events and versions share one
    timeline, in which that version is a running maximum, so no event is paired with many versions.
    """
    state = F.struct("order_date", "order_id", "updated_at", "amount", "status")
    versions = orders.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("updated_at").alias("event_ts"), F.lit(False).alias("_event"), state.alias("_state")
    )
    known = once_per_event(events, "user_id", "event_ts", "event_type").where(F.col("user_id").isNotNull())
    moments = known.withColumn("_event", F.lit(True)).unionByName(versions, allowMissingColumns=True)
    moments = moments.withColumn("_hour", utc_hour_start("event_ts"))
    upto = Window.partitionBy("user_id", "_hour").orderBy("event_ts", "_event").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("user_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("user_id", "_hour").agg(F.max("_state").alias("_most")).select(
        "user_id", "_hour", F.max("_most").over(before).alias("_before")
    )
    found = moments.withColumn("_within", F.max("_state").over(upto)).where("_event").join(hours, ["user_id", "_hour"])
    latest = found.withColumn("_latest", F.greatest("_within", "_before"))
    return latest.select(
        "event_id", "user_id", "event_ts", "event_type", *[F.col(f"_latest.{c}").alias(c) for c in ("order_id", "order_date", "amount", "status")]
    )


ORDERS_AS_OF_EVENT_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM user_events ORDER BY event_id, received_ts)
SELECT e.event_id, e.user_id, e.event_ts, e.event_type, o.order_id, o.order_date, o.amount, o.status
FROM e LEFT JOIN shop_orders o ON o.user_id = e.user_id AND o.updated_at <= e.event_ts
WHERE e.user_id IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY e.event_id ORDER BY o.order_date DESC NULLS LAST, o.order_id DESC, o.updated_at DESC) = 1
"""
