"""Pairs of words that follow each other, the false-discovery rule, audience summaries and line positions."""

import math
import random
from collections import Counter

import brute
import pytest
from compare import assert_keyed
from pyspark.sql import functions as F

from statloom.operators import audience
from statloom.operators import inference as inf
from statloom.plans import associations, ratings


def step_up(p, m):
    """q of each p, from the largest to the smallest."""
    out, least = {}, 1.0
    for x in sorted(set(p), reverse=True):
        least = min(least, m * x / sum(y <= x for y in p))
        out[x] = least
    return out


def test_false_discovery_equals_the_step_up_rule(spark):
    rng = random.Random(2)
    p = [round(rng.random() ** 4, 3) for _ in range(3000)] + [0.0] * 3 + [1.0] * 50
    tests = spark.createDataFrame([(i, x) for i, x in enumerate(p)] + [(-1, None)], "i int, p double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several ranges, though there are few tests
    try:
        got = {r["i"]: r["q"] for r in inf.false_discovery(tests, 5000).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = step_up(p, 5000)
    assert_keyed(got, {i: want[x] for i, x in enumerate(p)} | {-1: None}, "q")
    assert inf.false_discovery(tests.where("i is null"), 5).collect() == []


def brute_phrases(folder, k):
    texts = [[*brute.TOKEN.findall(r["review_text"].lower())] for r in brute.rows(folder, "reviews") if r["review_text"] is not None]
    counts = Counter(t for text in texts for t in text)
    words = {w for w in sorted(counts, key=lambda w: (-counts[w], w.encode()))[:k] if w not in '.,!?;"'}
    pairs = Counter(p for text in texts for p in zip(text, text[1:]))
    total, first, second = sum(pairs.values()), Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    tests = {}
    for (a, b), n in pairs.items():
        if a in words and b in words:
            r, c = first[a], second[b]
            cells = ((n, r * c), (r - n, r * (total - c)), (c - n, (total - r) * c), (total - r - c + n, (total - r) * (total - c)))
            g2 = 2 * math.fsum(o * math.log(o * total / e) for o, e in cells if o)
            tests[a, b] = n, r * c / total, g2, 0.5 * math.erfc(math.sqrt(max(g2, 0) / 2)) if n > r * c / total else 1.0
    q = step_up([t[3] for t in tests.values()], len(words) ** 2)
    return {k: (*t[:3], q[t[3]] if q[t[3]] >= 1e-300 else 0.0) for k, t in tests.items() if q[t[3]] <= 0.05}


def test_review_phrases(spark, tables, monkeypatch):
    monkeypatch.setattr(associations, "VOCABULARY_SIZE", 150)
    got = {(r["a"], r["b"]): tuple(r)[2:] for r in associations.review_phrases(spark, tables).collect()}
    assert got
    assert_keyed(got, brute_phrases(tables, 150), "phrases", rel=1e-6, abs_=1e-12)


def test_audiences_are_close_and_grow(spark, tables):
    category = {r["asin"]: r["category"] for r in brute.rows(tables, "products")}
    exact = {}
    for r in brute.rows(tables, "reviews"):
        if category.get(r["asin"]):
            exact.setdefault(category[r["asin"]], set()).add(r["reviewer_id"])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in ratings.category_audience_overlap(spark, tables).collect()}
    names = sorted(exact)
    assert got.keys() == {(a, b) for a in names for b in names if a < b}
    for (a, b), sizes in got.items():
        a, b = exact[a], exact[b]
        want = len(a), len(b), len(a & b), len(a - b), len(b - a), len(a | b)
        assert all(abs(x - y) <= 0.03 * len(a | b) for x, y in zip(sizes, want, strict=True))


def test_summaries_take_in_later_rows(spark):
    users = lambda first, last: spark.range(first, last).select(F.lit("x").alias("g"), F.col("id").cast("string").alias("u"))
    whole = audience.summaries(users(0, 300_000), "g", "u")
    first = audience.summaries(users(0, 200_000), "g", "u")
    for _ in range(2):  # the second time changes nothing
        first = audience.add_summaries(first, audience.summaries(users(150_000, 300_000), "g", "u"), "g")
    size = lambda df: df.select(F.theta_sketch_estimate("users")).first()[0]
    assert size(first) == size(whole)
    assert abs(size(whole) - 300_000) < 6000
