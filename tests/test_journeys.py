"""Journeys and audiences against brute-force versions and exact counts."""

import collections
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shoplens.operators import audiences, journeys
from shoplens.operators.cleaning import distinct_users
from shoplens.plans import behaviour_reports
from shoplens.sources import tables


def _paths(events):
    """Each journey as its sources and whether it ended in a purchase."""
    first = {}
    for event in sorted(events, key=lambda e: e[5]):
        first.setdefault(event[0], event)
    users = collections.defaultdict(list)
    for event in sorted(first.values(), key=lambda e: (e[2], e[0])):
        if event[1] is not None:
            users[event[1]].append(event)
    for own in users.values():
        path = []
        for _, _, _, kind, source, _ in own:
            path += [source] if source is not None else []
            if kind == "purchase":
                yield path, True
                path = []
        yield path, False


def _purchase_chance(paths, removed=None):
    """Probability of a purchase, by exact elimination of one state after another."""
    steps = collections.defaultdict(collections.Counter)
    for path, won in paths:
        states = ["start", *[("at", s) for s in path], "won" if won else "lost"]
        for a, b in zip(states, states[1:]):
            steps[a]["lost" if b == ("at", removed) else b] += 1
    chance = {a: {b: Fraction(n, sum(to.values())) for b, n in to.items()} for a, to in steps.items()}
    for gone in [s for s in chance if s != "start"]:
        out = chance.pop(gone)
        stay = out.pop(gone, 0)
        for to in chance.values():
            if gone in to:
                share = to.pop(gone) / (1 - stay)
                for b, p in out.items():
                    to[b] = to.get(b, 0) + share * p
    return chance["start"].get("won", 0)


@pytest.mark.parametrize("kinds", [["view", "view", "view", "purchase"], ["view"]])
def test_removal_effects(spark, kinds):
    draw = random.Random(7)
    events = []
    for k in range(600):
        ts = draw.randint(0, 400_000)
        events.append((k, draw.choice([None, *range(40), *[0] * 10]), ts, draw.choice(kinds), draw.choice([None, "paid", "Paid", "organic", "email"]), ts + 5))
        if k % 20 == 0:
            events.append((*events[-1][:5], ts + 99))
    frame = spark.createDataFrame(events, "event_id long, user_id long, ts long, event_type string, traffic_source string, received long").selectExpr(
        "event_id", "user_id", "timestamp_seconds(ts) AS event_ts", "event_type", "traffic_source", "timestamp_seconds(received) AS received_ts"
    )
    found = {r.traffic_source: r for r in journeys.removal_effect_attribution(frame).collect()}
    paths = [p for p in _paths(events) if p[0]]
    sources = {s for path, _ in paths for s in path}
    assert {s: r.journeys for s, r in found.items()} == {s: sum(s in path for path, _ in paths) for s in sources}
    won = sum(w for _, w in paths)
    if not won:
        assert all(r.removal_effect is None and r.credited_purchases is None for r in found.values())
        return
    whole = _purchase_chance(paths)
    effects = {s: 1 - _purchase_chance(paths, s) / whole for s in sources}
    for s, r in found.items():
        assert r.removal_effect == pytest.approx(float(effects[s]))
        assert r.credited_purchases == pytest.approx(float(won * effects[s] / sum(effects.values())))
    assert journeys.removal_effect_attribution(frame.limit(0)).collect() == []


def test_audience_overlap_is_close_to_exact_counts(spark, data_root, scratch):
    root = f"{data_root}/sf0.1"
    events = tables.user_events(spark, root).where("user_id IS NOT NULL AND traffic_source IS NOT NULL")
    for period in ((None, None), ("2025-02-01", "2025-02-07")):
        found = behaviour_reports.run_audience_overlap(spark, root, *period).collect() if period == (None, None) else audiences.audience_overlap(
            audiences.daily_audiences(events), *period
        ).collect()
        chosen = events.where(F.col("event_date").between(*period)) if period[0] else events
        users = {r[0]: set(r[1]) for r in chosen.groupBy("traffic_source").agg(F.collect_set("user_id")).collect()}
        assert {(r.source_a, r.source_b) for r in found} == {(a, b) for a in users for b in users if a < b}
        for r in found:
            a, b = users[r.source_a], users[r.source_b]
            assert abs(r.users_a - len(a)) <= max(1, 0.02 * len(a)) and abs(r.users_b - len(b)) <= max(1, 0.02 * len(b))
            assert abs(r.shared_users - len(a & b)) <= max(1, 0.02 * len(a | b))


def test_kpi_cube_is_close_to_exact_counts(spark, data_root):
    root = f"{data_root}/odd"
    events, users = tables.user_events(spark, root), tables.app_users(spark, root)
    found = {tuple(r)[:6]: r for r in audiences.kpi_cube(events, users).collect()}
    joined = events.join(distinct_users(users).select("user_id", "country", "device"), "user_id", "left")
    by = ["country", "device", "traffic_source"]
    for mask in range(8):
        chosen = [c for k, c in enumerate(by) if mask >> k & 1]
        count = lambda kind: F.count_distinct(F.when(F.col("event_type") == kind, F.col("user_id")))
        exact = joined.groupBy(*chosen).agg(F.count_distinct("event_id"), F.count_distinct("user_id"), count("view_product"), count("purchase")).collect()
        for r in exact:
            key = (*[c in chosen for c in by], *[r[c] if c in chosen else None for c in by])
            own = found.pop(key)
            assert all(abs(a - b) <= max(1, 0.05 * b) for a, b in zip(tuple(own)[6:10], tuple(r)[len(chosen):]))
    assert not found
