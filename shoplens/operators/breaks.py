"""Days on which a daily series moves to another level.

Spark counts the distinct users of each source and day; what is left per source is
one row a day, which a task cuts into stretches of even level.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import type_is, with_scalars
from shoplens.operators.engagement import distinct_users_by


def level_changes(values: Sequence[int], min_days: int = 7) -> list[int]:
    """Positions at which ``values`` is best cut into stretches of at least ``min_days`` values.

    The cuts minimise the squared distances of the values from their stretch's mean plus a price
    per cut, ``3 ln(n)`` times the noise between neighbours. On a tie fewer cuts win, then earlier ones.
    The best cuts of every tail of the series are found from the shortest tail to the longest.
    """
    n = len(values)
    if n < 2 * min_days:
        return []
    x = np.asarray(values, dtype=np.int64)
    x = (x - int(np.mean(x))).astype(float)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    price = 3 * np.log(n) * np.mean(np.diff(x) ** 2) / 2
    equal = 1e-12 * (squares[-1] + price)
    cost, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.full(n + 1, n)
    cost[n], cuts[n] = -price, -1
    for start in range(n - min_days, -1, -1):
        ends = np.arange(start + min_days, n + 1)
        apart = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        totals = apart + price + cost[ends]
        ties = ends[totals <= totals.min() + equal]
        end = ties[np.argmin(cuts[ties])]
        cost[start], cuts[start], following[start] = totals[end - ends[0]], cuts[end] + 1, end
    found, at = [], following[0]
    while at < n:
        found.append(int(at))
        at = following[at]
    return found


def metric_breaks(events: DataFrame, min_days: int = 7, view: str = "view_product", purchase: str = "purchase") -> DataFrame:
    """Per traffic source, the days on which its daily users, viewers or purchasers changed level.

    Each series has every calendar day of the table, 0 where nobody came; ``break_date`` begins the
    new stretch. A task holds one row per day of one source.
    """
    metrics = ["active_users", "view_users", "purchase_users"]
    flags = {"view_users": type_is(view), "purchase_users": type_is(purchase)}
    daily = distinct_users_by(events, ["traffic_source", "event_date"], flags, active="active_users")
    span = events.agg(F.min("event_date").alias("first_day"), F.max("event_date").alias("last_day"))
    series = with_scalars(daily, span).withColumn("day", F.datediff("event_date", "first_day")).drop("event_date")

    def breaks(pdf: pd.DataFrame) -> pd.DataFrame:
        source, first, last = pdf["traffic_source"].iloc[0], pdf["first_day"].iloc[0], pdf["last_day"].iloc[0]
        return pd.DataFrame(
            [(source, metric, *row) for metric in metrics for row in rows(pdf, metric, first, (last - first).days + 1)],
            columns=["traffic_source", "metric", "break_date", "mean_before", "mean_after"],
        )

    def rows(pdf: pd.DataFrame, metric: str, first: dt.date, days: int) -> Iterator[tuple]:
        values = np.zeros(days, dtype=np.int64)
        values[pdf["day"]] = pdf[metric]
        edges = [0, *level_changes(values, min_days), days]
        for before, at, after in zip(edges, edges[1:], edges[2:]):
            yield first + dt.timedelta(days=at), values[before:at].mean(), values[at:after].mean()

    schema = "traffic_source string, metric string, break_date date, mean_before double, mean_after double"
    return series.groupBy("traffic_source").applyInPandas(breaks, schema)
