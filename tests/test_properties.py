"""Properties on generated rows: results do not depend on splits, partitioning or seeds."""

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statloom.operators import custom, recommend, sampling

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=40)


def pop(vals):
    m = math.fsum(vals) / len(vals)
    return len(vals), m, math.sqrt(math.fsum((v - m) ** 2 for v in vals) / len(vals))


keys = st.lists(st.text("abcxyz019", min_size=1, max_size=6), min_size=1, max_size=60)


@SETTINGS
@given(keys=keys, f1=st.floats(0.01, 1.0), f2=st.floats(0.01, 1.0))
def test_samples_nest_as_the_rate_grows(spark, keys, f1, f2):
    lo, hi = sorted((f1, f2))
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "user_id string, v long")
    for pick in (
        lambda f: {r[0] for r in sampling.sample_keys(df, "user_id", f).collect()},
        lambda f: {r[0] for r in sampling.hash_sample(df, "user_id", f).collect()},
    ):
        small, big = pick(lo), pick(hi)
        assert small <= big
    exact = {r[0] for r in sampling.sample_keys(df, "user_id", hi).collect()}
    assert len(exact) == math.floor(hi * len(set(keys)))
    # a sampled key keeps every one of its rows
    rows = sampling.hash_sample(df, "user_id", hi).collect()
    chosen = {r[0] for r in rows}
    assert len(rows) == sum(1 for k in keys if k in chosen)


ratings = st.dictionaries(
    st.tuples(st.sampled_from([f"u{i}" for i in range(8)]), st.sampled_from([f"i{i}" for i in range(6)])),
    st.integers(1, 5),
    min_size=4,
    max_size=48,
)


@SETTINGS
@given(ratings=ratings, parts=st.integers(1, 5))
def test_similarity_symmetric_and_predictions_in_range(spark, ratings, parts):
    rows = [(u, i, float(r)) for (u, i), r in ratings.items()]
    df = spark.createDataFrame(rows, "reviewer_id string, asin string, rating double").repartition(parts)
    filtered = recommend.support_filter(df, min_item=2, min_user=2)
    centred = recommend.centre(filtered)
    sims = {(r["target"], r["neighbor"]): r["similarity"] for r in recommend.item_similarity(centred, None).collect()}
    for (t, j), s in sims.items():
        assert 0 < s <= 1
        assert math.isclose(s, sims[(j, t)], rel_tol=1e-12)
    done = recommend.complete_ratings(df, None, min_item=2, min_user=2).collect()
    by_user = defaultdict(dict)
    for u, i, r in filtered.collect():
        by_user[u][i] = r
    for row in done:
        if row["is_predicted"]:
            near = [by_user[row["reviewer_id"]][j] for (t, j) in sims if t == row["asin"] and j in by_user[row["reviewer_id"]]]
            assert len(near) >= 2
            assert min(near) - 1e-9 <= row["rating"] <= max(near) + 1e-9
        else:
            assert by_user[row["reviewer_id"]][row["asin"]] == row["rating"]


@SETTINGS
@given(
    groups=st.dictionaries(st.sampled_from("pqrs"), st.lists(st.integers(-50, 50), min_size=1, max_size=60), min_size=1),
)
def test_tree_reducer_equals_direct_sum(spark, groups):
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "k string, v double")
    got = dict(
        tuple(r)
        for r in custom.reduce_groups(df, ["k"], lambda key, vals: {"v": float(vals["v"].sum())}).collect()
    )
    assert got == {g: float(sum(vals)) for g, vals in groups.items()}


@SETTINGS
@given(arrays=st.lists(st.lists(st.sampled_from(["a", "b", "é", "", "ab"]), max_size=30), min_size=1, max_size=6))
def test_value_counts_sum_to_length(spark, arrays):
    from statloom.functions.text import value_counts

    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "id int, t array<string>")
    for r in df.select("id", F.aggregate(value_counts("t"), F.lit(0), lambda acc, e: acc + e["count"]).alias("s")).collect():
        assert r["s"] == len(arrays[r["id"]])


def test_results_ignore_shuffle_partitions(spark, tables):
    from compare import assert_keyed

    from statloom.plans import associations, ratings, text

    def run(parts):
        old = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            return (
                {r[0]: tuple(r)[1:] for r in text.letter_stats(spark, tables).collect()},
                {(r[0], r[1]): tuple(r)[2:] for r in ratings.item_similarity(spark, tables).collect()},
                {r[0]: tuple(r)[1:] for r in associations.word_associations_controlled(spark, tables).collect()},
            )
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", old)

    (l3, s3, w3), (l17, s17, w17) = run(3), run(17)
    assert l3 == l17  # exact integer sums
    assert_keyed(s3, s17, "item_similarity", rel=1e-12, abs_=0.0)
    assert_keyed(w3, w17, "word_associations_controlled", rel=1e-9, abs_=1e-12)


def test_rating_scale_and_unit_independence(spark, tables):
    from compare import assert_keyed

    # Ratings made up for the test: whole, half, quarter and four-decimal values, and a NULL.
    for values, want in (([1.0, 5.0, None], 1), ([1.5, 2.0], 10), ([0.25, 3.0], 100), ([4.1234], 10_000)):
        df = spark.createDataFrame([(v,) for v in values], "rating double")
        assert recommend.rating_scale(df) == want
    reviews = spark.read.parquet(f"{tables}/reviews.parquet")
    latest = recommend.latest_ratings(reviews)
    targets = spark.read.parquet(f"{tables}/targets.parquet")

    def done(scale):
        rows = recommend.complete_ratings(latest, targets, scale=scale).collect()
        return {(r[0], r[1]): tuple(r)[2:] for r in rows}

    assert_keyed(done(1), done(10_000), "unit independence", rel=1e-12, abs_=1e-12)
