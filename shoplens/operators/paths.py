"""Ordered patterns of event types that many sessions share.

Sessions become lists of event types, and equal lists are counted once with their number of
sessions. Longer patterns are then grown from shorter ones, one pass over the lists per length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.columns import MICROS_PER_SECOND
from shoplens.operators.sessions import sessionize
from shoplens.session import shared_dir

#: Seconds of a session whose events are gathered at once.
SLICE_SECONDS = 300


def needed_events(kinds: Sequence[str], length: int) -> list[str]:
    """``kinds`` without the events that no pattern of up to ``length`` types needs.

    A pattern is found by going from each of its types to the next event of the following type. Events
    that take more than ``length`` such steps to reach are left out; all patterns stay. The
    same holds for lists joined from shortened parts, so a very long session can be shortened in parts.
    """
    if len(kinds) <= length:
        return list(kinds)
    kept = []
    # Per type, the fewest steps to any event from its last occurrence on.
    steps_since: dict[str, int] = {}
    for kind in kinds:
        steps = steps_since.get(kind, 0) + 1
        if steps <= length:
            kept.append(kind)
        for other, fewest in steps_since.items():
            if steps < fewest:
                steps_since[other] = steps
        steps_since[kind] = steps
    return kept


def _session_types(events: DataFrame, gap_minutes: float, length: int) -> DataFrame:
    """Different lists of event types (``kinds``) and the number of ``sessions`` with each."""

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def shortened(lists: pd.Series) -> pd.Series:
        return lists.map(lambda kinds: needed_events(kinds, length))

    piece = F.floor(F.unix_micros("event_ts") / (SLICE_SECONDS * MICROS_PER_SECOND)).alias("_piece")
    in_order = F.sort_array(F.collect_list(F.struct("event_ts", "event_id", "event_type")))["event_type"]
    pieces = sessionize(events, gap_minutes).groupBy("user_id", "session_start", piece).agg(in_order.alias("_kinds"))
    joined = F.flatten(F.sort_array(F.collect_list(F.struct("_piece", "_kinds")))["_kinds"])
    whole = (
        pieces.withColumn("_kinds", shortened("_kinds"))
        .groupBy("user_id", "session_start")
        .agg(joined.alias("_kinds"))
        .select(shortened("_kinds").alias("kinds"))
    )
    return whole.groupBy("kinds").agg(F.count(F.lit(1)).alias("sessions"))


def _grown(paths: Iterable[tuple], kinds: Iterable[str]) -> list[tuple]:
    """Paths one type longer than ``paths`` of which every part one type shorter is among them."""
    paths, kinds = set(paths), list(kinds)
    longer = (path + (kind,) for path in paths for kind in kinds)
    return [p for p in longer if all(p[:i] + p[i + 1 :] in paths for i in range(len(p)))]


def _count_paths(lists: DataFrame, candidates: list[tuple]) -> dict[tuple, int]:
    """Number of sessions that contain each candidate; all candidates have the same length."""
    tree: dict = {}
    for number, path in enumerate(candidates):
        node = tree
        for kind in path[:-1]:
            node = node.setdefault(kind, {})
        node[path[-1]] = number

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(len(candidates), dtype=np.int64)
        for pdf in frames:
            for kinds, sessions in zip(pdf["kinds"], pdf["sessions"]):
                kinds = list(kinds)
                waiting = [(tree, 0)]
                while waiting:
                    node, start = waiting.pop()
                    rest = set(kinds[start:])
                    for kind, child in node.items():
                        if kind not in rest:
                            continue
                        if isinstance(child, dict):
                            waiting.append((child, kinds.index(kind, start) + 1))
                        else:
                            totals[child] += sessions
        found = np.flatnonzero(totals)
        yield pd.DataFrame({"number": found, "sessions": totals[found]})

    counted = lists.mapInPandas(count, "number long, sessions long").groupBy("number").agg(F.sum("sessions"))
    return {candidates[number]: sessions for number, sessions in counted.collect()}


def frequent_session_paths(
    events: DataFrame, gap_minutes: float = 30, min_share: float = 0.05, max_length: int = 5
) -> DataFrame:
    """Paths of 2 to ``max_length`` event types that at least ``min_share`` of all sessions contain in this order.

    Other events may lie between a path's types, and a session counts once for a path. A path can only be
    frequent if all its parts are, so each length is counted for paths grown from the frequent ones
    before. Only counts of such paths reach the driver; their number depends on the types and ``min_share``,
    not on the number of events.
    """
    spark = events.sparkSession
    shared_dir(spark)
    lists = _session_types(events, gap_minutes, max_length).checkpoint()
    total = lists.agg(F.sum("sessions")).first()[0]
    frequent = lambda counts: {path: n for path, n in counts.items() if n / total >= min_share}
    single = lists.select(F.explode(F.array_distinct("kinds")).alias("kind"), "sessions").groupBy("kind")
    shares = single.agg(F.sum("sessions").alias("n")).where(F.col("n") / F.lit(total) >= min_share)
    current = {(kind,): n for kind, n in shares.collect()}
    kinds = [kind for (kind,) in current]
    found: dict[tuple, int] = {}
    for _ in range(max_length - 1):
        candidates = _grown(current, kinds)
        if not candidates:
            break
        current = frequent(_count_paths(lists, candidates))
        found |= current
    rows = [(list(path), n, n / total) for path, n in found.items()]
    return spark.createDataFrame(rows, "path array<string>, sessions bigint, share double")


FREQUENT_SESSION_PATHS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT ON (event_id) event_id, user_id, event_ts, event_type
  FROM user_events WHERE user_id IS NOT NULL ORDER BY event_id, received_ts
),
g AS (
  SELECT *, ROW_NUMBER() OVER w AS i,
         COALESCE(epoch_us(event_ts) - epoch_us(LAG(event_ts) OVER w) > 1800000000, TRUE) AS starts
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)
),
s AS (SELECT user_id, i, event_type, SUM(starts::INT) OVER (PARTITION BY user_id ORDER BY i) AS session FROM g),
p AS (
  SELECT user_id, session, [event_type] AS path, MIN(i) AS i FROM s GROUP BY ALL
  UNION ALL
  SELECT p.user_id, p.session, list_append(p.path, s.event_type) AS path, MIN(s.i) AS i
  FROM p JOIN s ON s.user_id = p.user_id AND s.session = p.session AND s.i > p.i
  WHERE len(p.path) < 5 GROUP BY ALL
)
SELECT path, COUNT(*) AS sessions, COUNT(*) / (SELECT COUNT(*) FROM g WHERE starts) AS share
FROM p WHERE len(path) > 1 GROUP BY path HAVING share >= 0.05
"""
