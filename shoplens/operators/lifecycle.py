"""User lifecycle: ordered funnels, retention, purchase cohorts and lifetime value.

Funnel steps are found with one join per step between that step's events
and the per-user time of the previous step, each followed by a ``min``
aggregate. Every intermediate is one row per user; the only large side is
the step's events, of which a very active user's are dealt over many tasks. Retention and cohorts first reduce events or
orders to distinct (user, day) or (user, month) rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import (
    MICROS_PER_DAY,
    micros_between,
    month_start,
    months_apart,
    ratio,
    status_is,
    with_scalars,
)
from shoplens.functions.spreading import busy_keys, spread_join
from shoplens.operators.cleaning import current_orders, distinct_users, once_per_event

DEFAULT_STEPS = ("view_product", "click", "purchase")


def _funnel_reach(
    events: DataFrame, steps: Sequence[str], window_days: float | None, with_source: bool
) -> DataFrame:
    """One row per user who entered: entry time, optional entry source and ``t1 .. tn`` reach times."""
    steps = list(steps)
    ev = events.where(F.col("user_id").isNotNull() & F.col("event_type").isin(steps))
    is_entry = F.col("event_type") == steps[0]
    entered = [F.min(F.when(is_entry, F.col("event_ts"))).alias("t1"), F.count(F.lit(1)).alias("_n")]
    if with_source:
        source = F.min_by("traffic_source", F.when(is_entry, F.struct("event_ts", "event_id")))
        entered.append(source.alias("entry_source"))
    entry = ev.groupBy("user_id").agg(*entered).where(F.col("t1").isNotNull())
    busy = busy_keys(entry, "_n", "user_id")
    reach = entry.drop("_n")
    prev = "t1"
    for i, step in enumerate(steps[1:], start=2):
        cand = spread_join(
            ev.where(F.col("event_type") == step).select("user_id", "event_ts"),
            reach.where(F.col(prev).isNotNull()).select("user_id", "t1", F.col(prev).alias("_prev")),
            "user_id", "event_ts", busy,
        )
        cond = F.col("event_ts") > F.col("_prev")
        if window_days is not None:
            cond = cond & (micros_between("event_ts", "t1") <= F.lit(int(window_days * MICROS_PER_DAY)))
        hit = cand.where(cond).groupBy("user_id").agg(F.min("event_ts").alias(f"t{i}"))
        reach = reach.join(hit, "user_id", "left")
        prev = f"t{i}"
    return reach


def _unpivot_steps(counts: DataFrame, keys: list[str], steps: Sequence[str]) -> DataFrame:
    pairs = ", ".join(f"{i}L, '{s}', c{i}" for i, s in enumerate(steps, start=1))
    stacked = counts.selectExpr(*keys, f"stack({len(steps)}, {pairs}) AS (step_index, step_name, users)")
    return stacked.withColumn("users", F.col("users").cast("long"))


def ordered_funnel(events: DataFrame, steps: Sequence[str] = DEFAULT_STEPS, window_days: float | None = None) -> DataFrame:
    """Users reaching each step in order, with step-to-step and overall rates."""
    reach = _funnel_reach(events, steps, window_days, with_source=False)
    counts = reach.agg(*[F.count(f"t{i}").alias(f"c{i}") for i in range(1, len(steps) + 1)])
    rows = _unpivot_steps(counts, [], steps)
    order = Window.orderBy("step_index")
    return rows.select(
        "step_index",
        "step_name",
        "users",
        ratio("users", F.lag("users").over(order)).alias("rate_from_previous"),
        ratio("users", F.first("users").over(order)).alias("rate_from_first"),
    )


def funnel_by_source(
    events: DataFrame, steps: Sequence[str] = DEFAULT_STEPS, window_days: float | None = 3
) -> DataFrame:
    """The ordered funnel per traffic source of each user's entry event, over deduplicated events."""
    once = once_per_event(events, "user_id", "event_ts", "event_type", "traffic_source")
    reach = _funnel_reach(once, steps, window_days, with_source=True)
    counts = reach.groupBy("entry_source").agg(*[F.count(f"t{i}").alias(f"c{i}") for i in range(1, len(steps) + 1)])
    rows = _unpivot_steps(counts, ["entry_source"], steps)
    first = F.first("users").over(Window.partitionBy("entry_source").orderBy("step_index"))
    return rows.select("entry_source", "step_index", "step_name", "users", ratio("users", first).alias("rate_from_first"))


def daily_retention(events: DataFrame, max_offset: int = 30) -> DataFrame:
    """Share of each first-active-day cohort active exactly N days later, N = 0 .. ``max_offset``."""
    last_day = events.agg(F.max("event_date").alias("_last"))
    user_days = events.where(F.col("user_id").isNotNull()).select("user_id", "event_date").distinct()
    cohorted = user_days.withColumn("cohort_date", F.min("event_date").over(Window.partitionBy("user_id")))
    cells = cohorted.groupBy(
        "cohort_date", F.datediff("event_date", "cohort_date").alias("day_offset")
    ).agg(F.count(F.lit(1)).alias("retained_users"))
    sizes = cells.where(F.col("day_offset") == 0).select("cohort_date", F.col("retained_users").alias("cohort_size"))
    spine = with_scalars(sizes, last_day).select(
        "cohort_date",
        "cohort_size",
        F.explode(
            F.sequence(F.lit(0), F.least(F.lit(max_offset), F.datediff("_last", "cohort_date")))
        ).alias("day_offset"),
    )
    out = spine.join(cells, ["cohort_date", "day_offset"], "left").select(
        "cohort_date",
        F.col("day_offset").cast("long").alias("day_offset"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        F.coalesce("retained_users", F.lit(0)).cast("long").alias("retained_users"),
    )
    return out.withColumn("retention_rate", ratio("retained_users", "cohort_size"))


def retention_by_first_source(events: DataFrame, offsets: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Day-N retention of new users by the traffic source of their first event."""
    last_day = events.agg(F.max("event_date").alias("_last"))
    known = events.where(F.col("user_id").isNotNull())
    firsts = known.groupBy("user_id").agg(
        F.min_by(F.struct("event_date", "traffic_source"), F.struct("event_ts", "event_id", "received_ts")).alias("_f")
    ).select("user_id", F.col("_f.event_date").alias("first_date"), F.col("_f.traffic_source").alias("first_source"))
    user_days = known.select("user_id", "event_date").distinct()
    offs = list(offsets)
    hits = (
        user_days.join(firsts.select("user_id", "first_date"), "user_id")
        .withColumn("_off", F.datediff("event_date", "first_date"))
        .where(F.col("_off").isin(offs))
        .groupBy("user_id")
        .agg(*[F.bool_or(F.col("_off") == o).alias(f"_r{o}") for o in offs])
    )
    flags = with_scalars(firsts.join(hits, "user_id", "left"), last_day)
    aggs = []
    for o in offs:
        eligible = F.date_add("first_date", o) <= F.col("_last")
        aggs.append(F.count(F.when(eligible, True)).alias(f"e{o}"))
        aggs.append(F.count(F.when(eligible & F.coalesce(F.col(f"_r{o}"), F.lit(False)), True)).alias(f"k{o}"))
    counts = flags.groupBy("first_source").agg(*aggs)
    pairs = ", ".join(f"{o}L, e{o}, k{o}" for o in offs)
    stacked = counts.selectExpr(
        "first_source", f"stack({len(offs)}, {pairs}) AS (day_offset, eligible_users, retained_users)"
    )
    return stacked.select(
        "first_source",
        "day_offset",
        F.col("eligible_users").cast("long").alias("eligible_users"),
        F.col("retained_users").cast("long").alias("retained_users"),
        ratio("retained_users", "eligible_users").alias("retention_rate"),
    )


def cohort_revenue(orders: DataFrame, completed: str = "completed") -> DataFrame:
    """Buyers and GMV by month of first completed order and whole months since."""
    done = orders.where(status_is(completed) & F.col("user_id").isNotNull())
    user_months = done.groupBy("user_id", month_start("order_date").alias("_month")).agg(F.sum("amount").alias("_gmv"))
    cohorted = user_months.withColumn("cohort_month", F.min("_month").over(Window.partitionBy("user_id")))
    cells = cohorted.groupBy("cohort_month", months_apart("_month", "cohort_month").alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_buyers"), F.sum("_gmv").cast("decimal(28,2)").alias("gmv")
    )
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_buyers"))).over(Window.partitionBy("cohort_month"))
    return cells.select(
        "cohort_month",
        "month_offset",
        size.cast("long").alias("cohort_size"),
        "active_buyers",
        "gmv",
    ).withColumn("gmv_per_cohort_user", ratio("gmv", "cohort_size"))


def ltv_by_signup_cohort(users: DataFrame, orders: DataFrame, completed: str = "completed") -> DataFrame:
    """Cumulative completed GMV per user of each sign-up month, by months since sign-up."""
    last_month = orders.agg(month_start(F.max("order_date")).alias("_last_month"))
    cohort_users = distinct_users(users.where(F.col("signup_date").isNotNull()).select("user_id", "signup_date"))
    cohort_users = cohort_users.select("user_id", month_start("signup_date").alias("signup_month"))
    sizes = cohort_users.groupBy("signup_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    current = current_orders(orders.select("order_id", "user_id", "order_date", "amount", "status", "updated_at"))
    spend = (
        current.where(status_is(completed) & F.col("user_id").isNotNull())
        .groupBy("user_id", month_start("order_date").alias("_month"))
        .agg(F.sum("amount").alias("_gmv"))
    )
    cells = (
        spend.join(cohort_users, "user_id")
        .withColumn("month_offset", months_apart("_month", "signup_month"))
        .where(F.col("month_offset") >= 0)
        .groupBy("signup_month", "month_offset")
        .agg(F.sum("_gmv").alias("_gmv"))
    )
    spine = with_scalars(sizes, last_month).withColumn("_n", months_apart("_last_month", "signup_month"))
    spine = spine.where(F.col("_n") >= 0).select(
        "signup_month", "cohort_users", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n"))).alias("month_offset")
    )
    so_far = Window.partitionBy("signup_month").orderBy("month_offset").rowsBetween(Window.unboundedPreceding, 0)
    filled = spine.join(cells, ["signup_month", "month_offset"], "left")
    cum = F.coalesce(F.sum("_gmv").over(so_far), F.lit(0)).cast("decimal(28,2)")
    return filled.select(
        "signup_month",
        F.col("month_offset").cast("long").alias("month_offset"),
        F.col("cohort_users").cast("long").alias("cohort_users"),
        cum.alias("cumulative_gmv"),
    ).withColumn("ltv", ratio("cumulative_gmv", "cohort_users"))


def repeat_purchase_survival(orders: DataFrame, completed: str = "completed") -> DataFrame:
    """Share of buyers still without a second completed order, by days since the first (Kaplan-Meier estimate).

    A buyer without a second order is followed up to the latest order date of the whole table,
    and counts as at risk only for so long, so recent buyers don't lower the result.
    """
    done = current_orders(orders.select("order_id", "user_id", "order_date", "status", "updated_at")).where(
        status_is(completed) & F.col("user_id").isNotNull()
    )
    number = F.row_number().over(Window.partitionBy("user_id").orderBy("order_date", "order_id"))
    first_two = done.withColumn("_number", number).where("_number <= 2")  # each task keeps two orders a user before the shuffle
    buyers = first_two.groupBy("user_id").agg(
        F.min("order_date").alias("_first"), F.max(F.when(F.col("_number") == 2, F.col("order_date"))).alias("_second")
    )
    buyers = with_scalars(buyers, orders.agg(F.max("order_date").alias("_last")))
    followed = F.datediff(F.coalesce("_second", "_last"), "_first").cast("long")
    ends = buyers.groupBy(followed.alias("days")).agg(
        F.count(F.lit(1)).alias("_ended"), F.count("_second").alias("repeat_buyers")
    )
    # From here on there is at most one row for each day of the table.
    days = ends.agg(F.max("days").alias("_most")).where("_most IS NOT NULL").select(F.explode(F.sequence(F.lit(0).cast("long"), "_most")).alias("days"))
    rest = Window.orderBy("days").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    upto = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    risk = days.join(ends, "days", "left").fillna(0).withColumn("buyers_at_risk", F.sum("_ended").over(rest))
    waiting = F.product(F.lit(1.0) - ratio("repeat_buyers", "buyers_at_risk")).over(upto)
    return risk.select("days", "buyers_at_risk", "repeat_buyers", waiting.alias("share_waiting"))


REPEAT_PURCHASE_SURVIVAL_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY order_id, updated_at DESC),
b AS (
  SELECT list(order_date ORDER BY order_date, order_id) AS dates FROM o WHERE status = 'completed' AND user_id IS NOT NULL GROUP BY user_id
),
f AS (SELECT coalesce(dates[2], (SELECT max(order_date) FROM shop_orders)) - dates[1] AS n, len(dates) > 1 AS again FROM b),
d AS (
  SELECT days, (SELECT count(*) FROM f WHERE n >= days) AS buyers_at_risk, (SELECT count(*) FROM f WHERE again AND n = days) AS repeat_buyers
  FROM (SELECT unnest(range(0, (SELECT max(n) FROM f) + 1)) AS days)
)
SELECT days, buyers_at_risk, repeat_buyers, product(1 - repeat_buyers / buyers_at_risk) OVER (ORDER BY days) AS share_waiting FROM d
"""


ORDERED_FUNNEL_SQL = """
WITH e AS (SELECT * FROM user_events WHERE user_id IS NOT NULL),
s1 AS (SELECT user_id, MIN(event_ts) AS t1 FROM e WHERE event_type = 'view_product' GROUP BY user_id),
s2 AS (SELECT s1.user_id, s1.t1, MIN(e.event_ts) AS t2 FROM s1 JOIN e ON e.user_id = s1.user_id
       AND e.event_type = 'click' AND e.event_ts > s1.t1 GROUP BY s1.user_id, s1.t1),
s3 AS (SELECT s2.user_id, MIN(e.event_ts) AS t3 FROM s2 JOIN e ON e.user_id = s2.user_id
       AND e.event_type = 'purchase' AND e.event_ts > s2.t2 GROUP BY s2.user_id),
c AS (
  SELECT 1 AS step_index, 'view_product' AS step_name, (SELECT COUNT(*) FROM s1) AS users
  UNION ALL SELECT 2, 'click', (SELECT COUNT(*) FROM s2)
  UNION ALL SELECT 3, 'purchase', (SELECT COUNT(*) FROM s3)
)
SELECT CAST(step_index AS BIGINT) AS step_index, step_name, users,
       CAST(users AS DOUBLE) / NULLIF(LAG(users) OVER (ORDER BY step_index), 0) AS rate_from_previous,
       CAST(users AS DOUBLE) / NULLIF(FIRST_VALUE(users) OVER (ORDER BY step_index), 0) AS rate_from_first
FROM c
"""

FUNNEL_BY_SOURCE_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, user_id, event_ts, event_type, traffic_source
           FROM user_events WHERE user_id IS NOT NULL ORDER BY event_id, received_ts),
s1 AS (SELECT user_id, event_ts AS t1, traffic_source AS entry_source FROM e WHERE event_type = 'view_product'
       QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY event_ts, event_id) = 1),
s2 AS (SELECT s1.user_id, MIN(e.event_ts) AS t2 FROM s1 JOIN e ON e.user_id = s1.user_id
       AND e.event_type = 'click' AND e.event_ts > s1.t1 AND e.event_ts <= s1.t1 + INTERVAL 3 DAY GROUP BY s1.user_id),
s3 AS (SELECT s1.user_id, MIN(e.event_ts) AS t3 FROM s1 JOIN s2 USING (user_id) JOIN e ON e.user_id = s1.user_id
       AND e.event_type = 'purchase' AND e.event_ts > s2.t2 AND e.event_ts <= s1.t1 + INTERVAL 3 DAY
       GROUP BY s1.user_id),
c AS (
  SELECT s1.entry_source, COUNT(*) AS c1, COUNT(s2.t2) AS c2, COUNT(s3.t3) AS c3
  FROM s1 LEFT JOIN s2 USING (user_id) LEFT JOIN s3 USING (user_id) GROUP BY s1.entry_source
),
r AS (
  SELECT entry_source, 1 AS step_index, 'view_product' AS step_name, c1 AS users, c1 FROM c
  UNION ALL SELECT entry_source, 2, 'click', c2, c1 FROM c
  UNION ALL SELECT entry_source, 3, 'purchase', c3, c1 FROM c
)
SELECT entry_source, CAST(step_index AS BIGINT) AS step_index, step_name, users,
       CAST(users AS DOUBLE) / NULLIF(c1, 0) AS rate_from_first
FROM r
"""

DAILY_RETENTION_SQL = """
WITH ud AS (SELECT DISTINCT user_id, event_date FROM user_events WHERE user_id IS NOT NULL),
last AS (SELECT MAX(event_date) AS d FROM user_events),
co AS (SELECT user_id, MIN(event_date) AS cohort_date FROM ud GROUP BY user_id),
sizes AS (SELECT cohort_date, COUNT(*) AS cohort_size FROM co GROUP BY cohort_date),
spine AS (
  SELECT s.cohort_date, s.cohort_size, CAST(o.k AS BIGINT) AS day_offset
  FROM sizes s, last, range(0, 31) o(k)
  WHERE s.cohort_date + CAST(o.k AS INTEGER) <= last.d
),
hits AS (
  SELECT co.cohort_date, CAST(date_diff('day', co.cohort_date, ud.event_date) AS BIGINT) AS day_offset,
         COUNT(*) AS retained_users
  FROM ud JOIN co USING (user_id) GROUP BY ALL
)
SELECT spine.cohort_date, spine.day_offset, spine.cohort_size, COALESCE(hits.retained_users, 0) AS retained_users,
       CAST(COALESCE(hits.retained_users, 0) AS DOUBLE) / spine.cohort_size AS retention_rate
FROM spine LEFT JOIN hits USING (cohort_date, day_offset)
"""

RETENTION_BY_FIRST_SOURCE_SQL = """
WITH e AS (SELECT * FROM user_events WHERE user_id IS NOT NULL),
last AS (SELECT MAX(event_date) AS d FROM user_events),
f AS (SELECT user_id, event_date AS first_date, traffic_source AS first_source FROM e
      QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY event_ts, event_id, received_ts) = 1),
offs AS (SELECT * FROM (VALUES (1), (7), (30)) t(day_offset)),
x AS (
  SELECT f.first_source, offs.day_offset,
         f.first_date + offs.day_offset <= last.d AS eligible,
         EXISTS (SELECT 1 FROM e WHERE e.user_id = f.user_id AND e.event_date = f.first_date + offs.day_offset) AS hit
  FROM f, offs, last
)
SELECT first_source, CAST(day_offset AS BIGINT) AS day_offset,
       COUNT(CASE WHEN eligible THEN 1 END) AS eligible_users,
       COUNT(CASE WHEN eligible AND hit THEN 1 END) AS retained_users,
       CAST(COUNT(CASE WHEN eligible AND hit THEN 1 END) AS DOUBLE)
         / NULLIF(COUNT(CASE WHEN eligible THEN 1 END), 0) AS retention_rate
FROM x GROUP BY first_source, day_offset
"""

COHORT_REVENUE_SQL = """
WITH c AS (SELECT * FROM shop_orders WHERE status = 'completed' AND user_id IS NOT NULL),
co AS (SELECT user_id, CAST(date_trunc('month', MIN(order_date)) AS DATE) AS cohort_month FROM c GROUP BY user_id),
cells AS (
  SELECT co.cohort_month,
         CAST(date_diff('month', co.cohort_month, CAST(date_trunc('month', c.order_date) AS DATE)) AS BIGINT) AS month_offset,
         COUNT(DISTINCT c.user_id) AS active_buyers,
         CAST(SUM(c.amount) AS DECIMAL(28,2)) AS gmv
  FROM c JOIN co USING (user_id) GROUP BY ALL
),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM co GROUP BY cohort_month)
SELECT cells.cohort_month, cells.month_offset, sizes.cohort_size, cells.active_buyers, cells.gmv,
       CAST(cells.gmv AS DOUBLE) / sizes.cohort_size AS gmv_per_cohort_user
FROM cells JOIN sizes USING (cohort_month)
"""

LTV_BY_SIGNUP_COHORT_SQL = """
WITH cur AS (
  SELECT * FROM shop_orders
  QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
u AS (SELECT DISTINCT user_id, CAST(date_trunc('month', signup_date) AS DATE) AS signup_month
      FROM app_users WHERE signup_date IS NOT NULL),
last AS (SELECT CAST(date_trunc('month', MAX(order_date)) AS DATE) AS m FROM shop_orders),
sizes AS (SELECT signup_month, COUNT(*) AS cohort_users FROM u GROUP BY signup_month),
spine AS (
  SELECT s.signup_month, s.cohort_users, CAST(o.k AS BIGINT) AS month_offset
  FROM sizes s, last, range(0, 1000) o(k)
  WHERE o.k <= date_diff('month', s.signup_month, last.m)
),
cells AS (
  SELECT u.signup_month,
         date_diff('month', u.signup_month, CAST(date_trunc('month', c.order_date) AS DATE)) AS month_offset,
         SUM(c.amount) AS gmv
  FROM cur c JOIN u USING (user_id) WHERE c.status = 'completed' GROUP BY ALL
)
SELECT spine.signup_month, spine.month_offset, spine.cohort_users,
       CAST(COALESCE((SELECT SUM(gmv) FROM cells WHERE cells.signup_month = spine.signup_month
                      AND cells.month_offset BETWEEN 0 AND spine.month_offset), 0) AS DECIMAL(28,2)) AS cumulative_gmv,
       CAST(COALESCE((SELECT SUM(gmv) FROM cells WHERE cells.signup_month = spine.signup_month
                      AND cells.month_offset BETWEEN 0 AND spine.month_offset), 0) AS DOUBLE)
         / spine.cohort_users AS ltv
FROM spine
"""
