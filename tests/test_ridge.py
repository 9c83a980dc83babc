"""Joint word effects against a dense solver, and ratings estimated from texts."""

import random
from collections import Counter

import numpy as np
from compare import close

from statloom.operators import ridge
from statloom.plans import associations
from statloom.sources.tables import SCHEMAS


def reviews(spark, folder, rows):
    """A made-up reviews table of (text, overall, verified)."""
    full = [(i, f"R{i}", "B1", o, v, t, None) for i, (t, o, v) in enumerate(rows)]
    spark.createDataFrame(full, "review_id long, reviewer_id string, asin string, overall double, verified boolean, review_text string, review_time timestamp").select(
        *SCHEMAS["reviews"].names
    ).repartition(3).write.parquet(f"{folder}/reviews.parquet")
    return str(folder)


def made_up(n=300):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(12)]
    rows = []
    for _ in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(0, 9))]
        stars = float(min(5, max(1, round(3 + text.count("w1") - text.count("w2") + rng.gauss(0, 1)))))
        rows.append((" ".join(text) if rng.random() < 0.97 else None, stars if rng.random() < 0.95 else None, rng.choice([True, False, None])))
    return rows


def dense_effects(rows, penalty):
    counts = Counter(w for t, _, _ in rows for w in (t or "").split())
    words = sorted(counts, key=lambda w: (-counts[w], w))[: associations.VOCABULARY_SIZE]
    valid = [(t.split(), y, z) for t, y, z in rows if t and y is not None and z is not None]
    if not valid:
        return {w: (0, None) for w in words}
    x = np.array([[t.count(w) / len(t) for w in words] + [float(z)] for t, _, z in valid])
    y = np.array([y for _, y, _ in valid])
    use = x.std(axis=0) > 1e-12
    standard = (x[:, use] - x[:, use].mean(axis=0)) / x[:, use].std(axis=0)
    beta = np.full(len(use), np.nan)
    if y.std() > 1e-12:
        # Least squares with one more equation for each penalized coefficient.
        a = np.vstack([standard / np.sqrt(len(y)), np.sqrt(penalty) * np.eye(use.sum())])
        b = np.concatenate([(y - y.mean()) / y.std() / np.sqrt(len(y)), np.zeros(use.sum())])
        beta[use] = np.linalg.lstsq(a, b, rcond=None)[0]
    return {w: (len(y), None if np.isnan(b) else b) for w, b in zip(words, beta)}


def effects(spark, folder):
    return {r["word"]: (r["n"], r["beta"]) for r in associations.joint_word_effects(spark, folder).collect()}


def test_joint_effects_equal_a_dense_solver(spark, tmp_path):
    cases = {
        "ordinary": made_up(),
        "constant": [("a b", 4.0, True), ("b a", 2.0, True), ("a b", 5.0, True)],
        "equal": [("a b", 4.0, True), ("a", 4.0, False)],
        "none": [("a b", None, True), ("", 3.0, True)],
    }
    for name, rows in cases.items():
        got, want = effects(spark, reviews(spark, tmp_path / name, rows)), dense_effects(rows, ridge.PENALTY)
        assert got.keys() == want.keys(), name
        assert all(close(got[w][1], want[w][1], rel=1e-7) and got[w][0] == want[w][0] for w in want), name


def test_a_rating_has_no_part_in_its_own_estimate(spark, tmp_path):
    rows = made_up()
    changed = [(t, 1.0 if i == 7 else y, z) for i, (t, y, z) in enumerate(rows)]
    missing = [(t, None if i == 7 else y, z) for i, (t, y, z) in enumerate(rows)]
    first, *others = [
        {r["review_id"]: r["predicted"] for r in associations.rating_from_text(spark, reviews(spark, tmp_path / str(k), v)).collect()}
        for k, v in enumerate((rows, changed, missing))
    ]
    assert first.keys() == {i for i, (t, _, _) in enumerate(rows) if t}
    assert None not in first.values()
    for other in others:
        assert close(other[7], first[7])


def test_estimates_tell_good_from_bad(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(associations, "TEXT_STRENGTH", 10)
    rows = made_up(900)
    got = {r["review_id"]: (r["overall"], r["predicted"]) for r in associations.rating_from_text(spark, reviews(spark, tmp_path, rows)).collect()}
    y, p = np.array([v for v in got.values() if v[0] is not None]).T
    assert ((y - p) ** 2).mean() < 0.8 * y.var()
