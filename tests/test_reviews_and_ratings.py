"""Review ingest, association and rating jobs against plain-Python versions."""

import math
import random
import statistics

import brute
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from compare import assert_keyed

from statloom.operators import inference as inf
from statloom.plans import associations, ratings


def keyed(df, nkey):
    out = {}
    for r in df.collect():
        r = tuple(r)
        k = r[0] if nkey == 1 else r[:nkey]
        out[k] = r[nkey:] if len(r) - nkey > 1 else r[nkey]
    return out


def test_ingest_review_json(spark, tables):
    got = keyed(associations.ingest_review_json(spark, tables), 1)
    want = {}
    for line_id, (p, bad) in brute.ingest_review_json(tables).items():
        fields = (None,) * 6 if bad else tuple(p.values())
        want[line_id] = fields + (bad,)
    assert_keyed(got, want, "ingest_review_json")


def test_valid_reviews_and_frequencies(spark, tables):
    got = keyed(associations.valid_reviews(spark, tables), 1)
    want = {}
    vocab = [w for w, _ in brute.vocabulary(tables).values()]
    freqs = {}
    for r in brute.rows(tables, "reviews"):
        if r["review_text"] is None or r["overall"] is None or r["verified"] is None:
            continue
        toks = brute.TOKEN.findall(r["review_text"].lower())
        if toks:
            want[r["review_id"]] = (r["overall"], int(r["verified"]), len(toks))
            for w in set(toks) & set(vocab):
                c = toks.count(w)
                freqs[(r["review_id"], w)] = (c, len(toks), c / len(toks))
    assert_keyed(got, want, "valid_reviews")
    assert_keyed(keyed(associations.term_frequencies(spark, tables), 2), freqs, "term_frequencies")


def _fits(df):
    return {r["word"]: (r["n"], r["beta"], r["t"], r["dof"], r["p"], r["p_bonferroni"]) for r in df.collect()}


def test_word_associations(spark, tables):
    recs = brute.review_records(tables)
    simple = {w: tuple(v) for w, v in brute.word_associations(recs, "simple").items()}
    assert_keyed(_fits(associations.word_associations(spark, tables)), simple, "simple", rel=1e-7, abs_=1e-10)
    controlled = {w: tuple(v) for w, v in brute.word_associations(recs, "controlled").items()}
    assert_keyed(
        _fits(associations.word_associations_controlled(spark, tables)), controlled, "controlled", rel=1e-7, abs_=1e-10
    )
    sub = {w: tuple(v) for w, v in brute.word_associations(recs, "simple", match="substring").items()}
    assert_keyed(_fits(associations.word_associations_substring(spark, tables)), sub, "substring", rel=1e-7, abs_=1e-10)


def test_word_associations_by_year(spark, tables):
    want = {k: tuple(v) for k, v in brute.word_associations_by_year(tables).items()}
    got = keyed(associations.word_associations_by_year(spark, tables), 3)
    assert_keyed(got, want, "by_year", rel=1e-7, abs_=1e-10)


def test_word_associations_by_category(spark, tables):
    want = {k: tuple(v) for k, v in brute.word_associations_by_category(tables, k=60).items()}
    got = keyed(associations.word_associations_by_category(spark, tables), 3)
    assert len({k[0] for k in got}) * 2 * associations.VOCABULARY_SIZE == len(got)
    fits = {k: got[k][:4] for k in want}
    assert_keyed(fits, {k: v[:4] for k, v in want.items()}, "by_category", rel=1e-7, abs_=1e-9)


def test_reference_variance(spark, tables):
    recs = brute.review_records(tables)
    want = {}
    for model in ("simple", "controlled"):
        for w, v in brute.word_associations(recs, model, match="substring", variance="all_pairs").items():
            n, beta, t, dof, p = v[:5]
            want[(model, w)] = (n, beta, t, dof, p, None if p is None else p * 1000)
    got = keyed(associations.word_associations_reference_variance(spark, tables), 2)
    assert_keyed(got, want, "reference_variance", rel=1e-7, abs_=1e-10)


def test_extreme_effects(spark, tables):
    recs = brute.review_records(tables)
    want = {}
    for model in ("simple", "controlled"):
        fits = brute.word_associations(recs, model)
        live = [(w, v[1], v[5]) for w, v in fits.items() if v[1] is not None]
        for side, key in (("top", lambda x: (-x[1], x[0])), ("bottom", lambda x: (x[1], x[0]))):
            for rank, (w, b, pb) in enumerate(sorted(live, key=key)[:20], start=1):
                want[(model, side, rank)] = (w, b, pb)
    got = keyed(associations.extreme_effects(spark, tables), 3)
    assert_keyed(got, want, "extreme_effects", rel=1e-7, abs_=1e-10)


def test_feed_word_associations(spark, tables):
    recs = brute.line_records(tables)
    want = {}
    for model in ("simple", "controlled"):
        for w, v in brute.word_associations(recs, model).items():
            want[(model, w)] = tuple(v)
    got = keyed(associations.feed_word_associations(spark, tables), 2)
    assert_keyed(got, want, "feed_word_associations", rel=1e-7, abs_=1e-10)


def test_latest_and_moments(spark, tables):
    lat = brute.review_ratings(tables)
    want = {k: (v["rating"], v["row"]["review_time"], v["row"]["review_id"]) for k, v in lat.items()}
    assert_keyed(keyed(ratings.latest_ratings(spark, tables), 2), want, "latest_ratings")
    reviews = spark.read.parquet(f"{tables}/reviews.parquet")
    # Batches by month of review time, merged latest month first, the oldest merged twice.
    month = F.date_format("review_time", "yyyy-MM")
    months = sorted((r[0] for r in reviews.select(month).distinct().collect()), reverse=True)
    batches = [reviews.where(month == m) for m in months] + [reviews.where(month == months[-1])]
    assert_keyed(keyed(ratings.upsert_latest(spark, batches), 2), want, "upsert_latest")
    by_item = {}
    for (u, i), v in lat.items():
        by_item.setdefault(i, []).append(v["rating"])
    assert_keyed(
        keyed(ratings.item_rating_moments(spark, tables), 1),
        {i: brute.pop_stats(v) for i, v in by_item.items()},
        "item_rating_moments",
    )


def test_support_and_centre(spark, tables):
    filtered = brute.support_filter(brute.review_ratings(tables))
    want = {(i, u): r for (u, i), r in filtered.items()}
    assert_keyed(keyed(ratings.support_filter(spark, tables), 2), want, "support_filter")
    raw, cen = brute.centred(filtered)
    centred = {(i, u): (float(raw[i][u]), float(c)) for i, us in cen.items() for u, c in us.items()}
    assert_keyed(keyed(ratings.mean_center(spark, tables), 2), centred, "mean_center")
    norms = {i: (len(us), float(sum(c * c for c in us.values())) ** 0.5) for i, us in cen.items()}
    assert_keyed(keyed(ratings.vector_norms(spark, tables), 1), norms, "vector_norms")
    vectors = {i: (len(us), {u: float(r) for u, r in us.items()}) for i, us in raw.items()}
    assert_keyed(keyed(ratings.rating_vectors(spark, tables), 1), vectors, "rating_vectors")


def test_similarity_and_prediction(spark, tables):
    filtered = brute.support_filter(brute.review_ratings(tables))
    targets = brute.surviving_targets(tables, filtered)
    _, _, _, pairs, sims = brute.similarities(filtered, targets)
    assert_keyed(
        keyed(ratings.co_rated_pairs(spark, tables), 2),
        {k: (n, float(d)) for k, (n, d) in pairs.items()},
        "co_rated_pairs",
    )
    assert_keyed(keyed(ratings.item_similarity(spark, tables), 2), sims, "item_similarity")
    done = brute.complete(filtered, targets)
    preds = {k: (v[2], v[0]) for k, v in done.items() if v[1]}
    assert_keyed(keyed(ratings.predict_ratings(spark, tables), 2), preds, "predict_ratings")
    want = {k: v[:2] for k, v in done.items()}
    assert_keyed(keyed(ratings.complete_ratings(spark, tables), 2), want, "complete_ratings")
    ref = {k: v[:2] for k, v in brute.complete(filtered, targets, keep_constant=False).items()}
    assert_keyed(keyed(ratings.complete_ratings_reference(spark, tables), 2), ref, "complete_ratings_reference")


def test_complete_all_items(spark, tables):
    filtered = brute.support_filter(brute.review_ratings(tables))
    items = sorted({i for (_, i) in filtered})
    want = {k: v[:2] for k, v in brute.complete(filtered, items).items()}
    assert_keyed(keyed(ratings.complete_ratings_all_items(spark, tables), 2), want, "complete_ratings_all_items")


def test_recommend_top_products(spark, tables):
    filtered = brute.support_filter(brute.review_ratings(tables))
    targets = brute.surviving_targets(tables, filtered)
    by_user = {}
    for (t, u), v in brute.complete(filtered, targets).items():
        if v[1]:
            by_user.setdefault(u, []).append((t, v[0]))
    want = {}
    for u, items in by_user.items():
        items.sort(key=lambda tr: (-round(tr[1], 9), tr[0]))
        for rank, (t, r) in enumerate(items[:5], start=1):
            want[(u, rank)] = (t, r)
    assert_keyed(keyed(ratings.recommend_top_products(spark, tables), 2), want, "recommend_top_products")


def test_feed_complete_ratings(spark, tables):
    lat = brute.line_ratings(tables)
    filtered = brute.support_filter(lat)
    targets = brute.surviving_targets(tables, filtered)
    want = {k: v[:2] for k, v in brute.complete(filtered, targets).items()}
    assert_keyed(keyed(ratings.feed_complete_ratings(spark, tables), 2), want, "feed_complete_ratings")


def test_rating_holdout(spark, tables):
    lat = brute.review_ratings(tables)
    targets = {r["asin"] for r in brute.rows(tables, "targets")}
    held = {k: v["rating"] for k, v in lat.items() if k[1] in targets and brute.bucket(k[0]) < 200_000}
    train = {k: v for k, v in lat.items() if k not in held}
    filtered = brute.support_filter(train)
    done = brute.complete(filtered, brute.surviving_targets(tables, filtered))
    want = {}
    for t in {i for (_, i) in held}:
        errs = [done[(t, u)][0] - r for (u, i), r in held.items() if i == t and (t, u) in done and done[(t, u)][1]]
        n = sum(1 for (_, i) in held if i == t)
        rmse = (sum(e * e for e in errs) / len(errs)) ** 0.5 if errs else None
        mae = sum(abs(e) for e in errs) / len(errs) if errs else None
        want[t] = (n, len(errs), rmse, mae)
    assert_keyed(keyed(ratings.rating_holdout_rmse(spark, tables), 1), want, "rating_holdout_rmse")


def test_sliced_pair_join_equals_plain(spark, tables, monkeypatch):
    from statloom.operators import recommend as rec

    latest = rec.latest_ratings(raw_reviews(spark, tables))
    centred = rec.centre(rec.support_filter(latest.select("reviewer_id", "asin", "rating"), min_item=2, min_user=2))
    plain = {(r[0], r[1]): tuple(r[2:]) for r in rec.co_rated_pairs(centred, None).collect()}
    monkeypatch.setattr(rec, "PAIR_SLICE_ROWS", 3)
    sliced = {(r[0], r[1]): tuple(r[2:]) for r in rec.co_rated_pairs(centred, None).collect()}
    assert len(plain) > 0
    assert_keyed(sliced, plain, "sliced pairs")


@pytest.mark.parametrize("terms", [1, 1_000_000])
def test_predictions_by_blocks_equal_the_sums_and_shuffle_no_terms(spark, monkeypatch, terms):
    """Every group of targets meets every group of users; only similarities and ratings are dealt out."""
    from statloom.operators import recommend as rec

    rng = random.Random(5)
    items = [f"i{k}" for k in range(40)]
    rated = {(f"u{u}", i): float(rng.randint(1, 5)) for u in range(60) for i in rng.sample(items, rng.randint(0, 12))}
    sims = {(t, j): rng.random() + 0.01 for t in items[:25] for j in rng.sample(items, rng.randint(0, 20)) if t != j}
    want = {}
    for t in items:
        for u in {u for u, _ in rated}:
            near = [(sims[t, j], r) for (v, j), r in rated.items() if v == u and (t, j) in sims]
            if len(near) >= 2 and (u, t) not in rated:
                want[t, u] = (len(near), sum(s * r for s, r in near) / sum(s for s, _ in near))
    monkeypatch.setattr(rec, "BLOCK_ROWS", 100)
    monkeypatch.setattr(rec, "TERMS", terms)
    ratings_ = spark.createDataFrame([(u, i, r) for (u, i), r in rated.items()], "reviewer_id string, asin string, rating double")
    sims_ = spark.createDataFrame([(t, j, s) for (t, j), s in sims.items()], "target string, neighbor string, similarity double")
    got = rec.predict_ratings(ratings_, sims_)
    assert_keyed(keyed(got, 2), want, "predictions")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "HashAggregate" not in plan


def test_large_ratings_are_summed_exactly(spark):
    """Where sums could leave 64 bits, they are taken as decimals, with the same result."""
    from statloom.operators import recommend as rec

    rows = [(f"u{u}", i, float(1 + (u * k) % 5)) for u in range(30) for k, i in enumerate("abc", 1)]
    df = spark.createDataFrame(rows, "reviewer_id string, asin string, rating double")
    small, large = ({(r[0], r[1]): tuple(r[2:]) for r in rec.co_rated_pairs(rec.centre(df, scale=s), None).collect()} for s in (1, 10**8))
    assert len(small) == 6
    assert_keyed(large, small, "dot products")


def raw_reviews(spark, tables):
    return spark.read.parquet(f"{tables}/reviews.parquet")


def test_verified_rating_gap(spark, tables):
    """Against the test computed product by product in plain Python."""
    sides = {}
    for r in pq.read_table(f"{tables}/reviews.parquet").to_pylist():
        if r["overall"] is not None and r["verified"] is not None:
            sides.setdefault(r["asin"], {True: [], False: []})[r["verified"]].append(r["overall"])
    want = {}
    for asin, by in sides.items():
        a, b = by[True], by[False]
        mean = [statistics.fmean(x) if x else None for x in (a, b)]
        gap = mean[1] - mean[0] if a and b else None
        t = dof = p = None
        if len(a) > 1 and len(b) > 1 and (v := [statistics.variance(x) / len(x) for x in (a, b)]) != [0, 0]:
            t = gap / math.sqrt(sum(v))
            dof = sum(v) ** 2 / sum(u * u / (len(x) - 1) for u, x in zip(v, (a, b), strict=True))
            p = brute.betainc(dof / 2, 0.5, dof / (dof + t * t))
        want[asin] = [len(a), len(b), *mean, gap, t, dof, p]
    m = sum(v[-1] is not None for v in want.values())
    want = {k: (*v, None if v[-1] is None else min(1.0, v[-1] * m)) for k, v in want.items()}
    assert m > 0
    assert_keyed(keyed(associations.verified_rating_gap(spark, tables), 1), want, "gap", rel=1e-7, abs_=1e-10)


def test_untested_rows_have_no_corrected_p(spark):
    tests = spark.createDataFrame([("a", 0.01), ("b", 0.9), ("c", None)], "word string, p double")
    got = {r["word"]: r["p_bonferroni"] for r in inf.bonferroni(tests, "p", m=2).collect()}
    assert got == {"a": 0.02, "b": 1.0, "c": None}
