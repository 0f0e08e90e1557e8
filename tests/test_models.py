"""Model-based segments and propensities: structural checks and held-out quality."""

import collections
import datetime as dt
import random

import numpy as np
from shoplens.operators.recommendations import unseen_product_suggestions
from shoplens.sources.schemas import USER_EVENTS


def _rank_quality(scores, outcomes):
    """Chance that a user with the outcome has a higher score than one without."""
    scores, outcomes = np.array(scores), np.array(outcomes, dtype=bool)
    yes, no = scores[outcomes], np.sort(scores[~outcomes])
    return np.mean((np.searchsorted(no, yes, "left") + np.searchsorted(no, yes, "right")) / 2 / len(no))


def test_suggested_products_are_unseen_and_of_the_users_taste(spark):
    draw = random.Random(2)
    ts = dt.datetime(2025, 3, 1, 12)
    seen = {user: set(draw.sample(range(30), 12)) for user in range(60)} | {77: set(range(30)) - {4}}
    # Even users view products of one kind, odd users those of another; user 99 has seen everything.
    name = lambda user, n: f"https://shop.example/{'ab'[user % 2]}{n}"
    pages = [(user, name(user, n)) for user, own in seen.items() for n in own]
    pages += [(99, name(kind, n)) for kind in (0, 1) for n in range(30)]
    rows = [(i, u, ts, ts.date(), "view_product", None, p + "?ref=1", ts) for i, (u, p) in enumerate(pages)]
    got = unseen_product_suggestions(spark.createDataFrame(rows, USER_EVENTS), 5).collect()
    assert not {(r.user_id, r.product) for r in got} & set(pages)
    assert collections.Counter(r.user_id for r in got) == {user: 5 for user in seen}
    assert sorted(r.suggestion_rank for r in got if r.user_id == 3) == [1, 2, 3, 4, 5]
    own = sum(r.product.split("/")[-1][0] == "ab"[r.user_id % 2] for r in got if r.user_id != 77)
    assert own > 0.95 * 5 * 60
    assert next(r.product for r in got if r.user_id == 77 and r.suggestion_rank == 1) == name(77, 4)
    assert unseen_product_suggestions(spark.createDataFrame([], USER_EVENTS)).count() == 0
