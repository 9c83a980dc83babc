"""The similarity join finds what comparing all pairs of items finds, without forming all pairs."""

import random

import numpy as np
import pytest
from compare import assert_keyed

from statloom.operators import recommend as rec
from statloom.plans import ratings


def brute(rows, limit):
    """Centred cosine of all pairs of (item, user, rating) rows."""
    items, users = ({v: k for k, v in enumerate(sorted({r[c] for r in rows}))} for c in (0, 1))
    rated, value = np.zeros((len(items), len(users))), np.zeros((len(items), len(users)))
    for i, u, r in rows:
        rated[items[i], users[u]], value[items[i], users[u]] = 1, r
    centred = (value - (value.sum(axis=1) / rated.sum(axis=1))[:, None]) * rated
    norm = np.linalg.norm(centred, axis=1)
    common, dot = rated @ rated.T, centred @ centred.T
    names = list(items)
    return {
        (names[i], names[j]): (int(common[i, j]), dot[i, j] / norm[i] / norm[j])
        for i in range(len(names)) for j in range(i + 1, len(names))
        if norm[i] > 1e-9 and norm[j] > 1e-9 and common[i, j] >= 2 and dot[i, j] / norm[i] / norm[j] >= limit
    }


@pytest.mark.parametrize("limit", [0.1, 0.4, 0.7])
def test_equals_all_pairs(spark, limit, monkeypatch):
    monkeypatch.setattr(rec, "PAIR_SLICE_ROWS", 7)  # busy users are cut into slices
    rng = random.Random(3)
    rows = []
    for i in range(60):
        taste = rng.choice([-1, 1])
        users = ["busy1", "busy2", "busy3"] + [f"u{k}" for k in rng.sample(range(150), rng.randint(2, 30))]
        constant = i % 15 == 0
        rows += [(f"i{i:02}", u, 3.0 if constant else float(min(5, max(1, 3 + taste * (int(u[-1]) % 3 - 1) + rng.randint(-1, 1))))) for u in users]
    df = spark.createDataFrame(rows, "asin string, reviewer_id string, rating double")
    pairs, looked_at = rec.similar_items(rec.centre(df), min_similarity=limit)
    got = {(r["item_a"], r["item_b"]): (r["n_common"], r["similarity"]) for r in pairs.collect()}
    assert_keyed(got, brute(rows, limit), "similar items")
    if limit == 0.7:
        # The busy users, whom all items share, do not make every pair a candidate.
        assert looked_at < 56 * 55 / 2


def test_tails_are_looked_up_only_for_pairs_they_could_make_similar(spark):
    """A pair far below the limit is counted as looked at and then left alone."""
    rng = random.Random(5)
    rows = [(f"i{i:02}", f"u{k}", float(rng.randint(1, 5))) for i in range(40) for k in rng.sample(range(200), 60) + ["busy"]]
    df = spark.createDataFrame(rows, "asin string, reviewer_id string, rating double")
    stored = {}

    def stage(table, name):
        stored[name] = table.checkpoint()
        return stored[name]

    pairs, looked_at = rec.similar_items(rec.centre(df), min_similarity=0.3, stage=stage)
    got = {(r["item_a"], r["item_b"]): (r["n_common"], r["similarity"]) for r in pairs.collect()}
    assert_keyed(got, brute(rows, 0.3), "similar items")
    assert stored["candidates"].count() == looked_at
    assert len(got) <= stored["near"].count() < looked_at / 2


def test_similar_products(spark, tables):
    kept = [tuple(r) for r in ratings.support_filter(spark, tables).collect()]
    got = {(r["asin_a"], r["asin_b"]): (r["n_common"], r["similarity"]) for r in ratings.similar_products(spark, tables).collect()}
    assert_keyed(got, brute(kept, 0.1) if kept else {}, "similar products")
