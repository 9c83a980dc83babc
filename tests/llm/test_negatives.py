import math
import random

import numpy as np
import pytest

from statloom.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>"
ANCHOR = "vec_id % 10 = 0"


def brute(rows, scale=256):
    """Every score, in whole numbers."""
    rows = [(i, c, [math.floor(float(np.float32(x)) * scale) for x in v]) for i, c, v in rows if i is not None and c is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, label, x in rows:
        if a % 10:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, c) for i, c, y in rows if i != a)
        for ps, p, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 50 * -ps <= 100 * -s[0] <= 95 * -ps][:3]
            out |= {(a, p, k, n, -ps, -ns) for k, (ns, n, _) in enumerate(fit, 1)}
    return out


def made_up(seed, n=400, width=20):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(3)]
    rows = []
    for i in range(n):
        c = rng.randrange(3)
        rows.append((i, c if rng.random() < 0.7 else rng.randrange(4), [round(x + rng.gauss(0, 0.5), 1) for x in centres[c]]))
    return rows


@pytest.mark.parametrize("seed", range(2))
def test_all_negatives_equal_brute_force(spark, seed, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 15)  # several blocks of anchors
    rows = made_up(seed)
    rows[3:9] = [(3, None, rows[3][2]), (4, 1, None), (5, 1, [None, *rows[5][2][1:]]), (6, 0, [math.nan, *rows[6][2][1:]]), (7, 0, [math.inf, *rows[7][2][1:]]), (None, 0, rows[8][2])]
    rows[20] = (20, 1, [])  # counts as zeros
    got = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), ANCHOR)
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute(rows)


def test_scores_beyond_exact_floating_point(spark):
    rows = [(i, i % 2, [float(1 << 21), float(i * 4096), 0.0]) for i in range(1, 31)]
    assert {tuple(r) for r in negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), ANCHOR).collect()} == brute(rows)


def test_segment_bounds_enclose_the_score():
    rng = np.random.default_rng(1)
    x, y = rng.normal(1, 2, (2, 50, 32))
    widths = []
    for (xm, xr), (ym, yr) in zip(negatives.summaries(x), negatives.summaries(y)):
        middle, spread = xm @ ym.T, xr @ yr.T
        assert (np.abs(x @ y.T - middle) <= spread + 1e-9).all()
        widths.append(spread.mean())
    assert widths == sorted(widths, reverse=True)


def test_repeated_rows_and_a_table_without_anchors(spark):
    rows = [(10, 1, [1.0, 0.0]), (10, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 0, [0.75, 0.0])]
    got = sorted(tuple(r) for r in negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), ANCHOR).collect())
    assert got == [(10, 1, 1, 2, 65536, 49152)] * 2
    assert negatives.hard_negatives(spark.createDataFrame(rows[2:], SCHEMA), ANCHOR).collect() == []
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), ANCHOR).collect() == []
