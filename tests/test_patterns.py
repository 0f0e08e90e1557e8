"""Level changes and session paths against brute-force searches, and tails of the chi-square distribution."""

import datetime as dt
import itertools
import math
import random
from fractions import Fraction

import pytest

from shoplens.operators import breaks, paths
from shoplens.plans import behaviour_reports
from shoplens.sources.schemas import USER_EVENTS
from tests.compare import duck


def _best_cuts(values, least):
    n = len(values)
    noise = Fraction(sum((b - a) ** 2 for a, b in zip(values, values[1:])), 2 * (n - 1))
    price = Fraction(3 * math.log(n)) * noise

    def cost(cuts):
        total = price * len(cuts)
        for a, b in itertools.pairwise([0, *cuts, n]):
            part = values[a:b]
            total += sum(v * v for v in part) - Fraction(sum(part) ** 2, b - a)
        return total, len(cuts), cuts

    ways = (c for k in range(n // least) for c in itertools.combinations(range(least, n - least + 1), k))
    return list(min(cost(c) for c in ways if all(b - a >= least for a, b in itertools.pairwise(c)))[2])


def test_level_changes_equal_the_best_of_all_cuts():
    draw = random.Random(3)
    found = 0
    for _ in range(150):
        levels = [draw.choice([0, 3, 20]) for _ in range(4)]
        values = [levels[i // 4] + draw.randint(0, draw.choice([0, 1, 2])) for i in range(draw.randint(6, 16))]
        cuts = breaks.level_changes(values, 3)
        assert cuts == _best_cuts(values, 3), values
        found += len(cuts)
    assert found > 50
    assert breaks.level_changes([5] * 40) == breaks.level_changes([0, 100] * 6) == breaks.level_changes([]) == []


def test_metric_breaks_counts_each_user_once_a_day(spark):
    day = dt.date(2025, 3, 1)
    rows = []
    for i in range(30):
        for user in range(2 if i < 12 else 9 + i % 2):
            ts = dt.datetime(2025, 3, 1, 12) + dt.timedelta(days=i)
            rows += [(100 * i + user, user, ts, day + dt.timedelta(days=i), "view", None, None, ts)] * 2
    rows.append((9999, None, ts, day, "purchase", "paid", None, ts))
    got = breaks.metric_breaks(spark.createDataFrame(rows, USER_EVENTS)).collect()
    assert [tuple(r) for r in got] == [(None, "active_users", dt.date(2025, 3, 13), 2.0, 9.5)]
    assert breaks.metric_breaks(spark.createDataFrame([], USER_EVENTS)).count() == 0


def _patterns(kinds, length):
    return {p for k in range(1, length + 1) for p in itertools.combinations(kinds, k)}


def test_shortened_lists_keep_all_patterns():
    draw = random.Random(5)
    for _ in range(200):
        kinds = draw.choices("abc", [6, 3, 1], k=draw.randint(0, 18))
        short = paths.needed_events(kinds, 3)
        assert _patterns(short, 3) == _patterns(kinds, 3)
        cut = draw.randint(0, len(kinds))
        parts = paths.needed_events(kinds[:cut], 3) + paths.needed_events(kinds[cut:], 3)
        assert _patterns(paths.needed_events(parts, 3), 3) == _patterns(kinds, 3)
    assert len(paths.needed_events(["a", "b"] * 50_000, 5)) < 20


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_session_paths_match_duckdb(spark, data_root, folder):
    got = behaviour_reports.run_frequent_session_paths(spark, f"{data_root}/{folder}").collect()
    want = duck(f"{data_root}/{folder}").execute(paths.FREQUENT_SESSION_PATHS_SQL).fetchall()
    assert len(want) > 10
    assert {(tuple(r.path), r.sessions, r.share) for r in got} == {(tuple(p), n, share) for p, n, share in want}
    assert len(got) == len(want)


def test_session_paths_of_an_empty_table(spark):
    assert paths.frequent_session_paths(spark.createDataFrame([], USER_EVENTS)).count() == 0
