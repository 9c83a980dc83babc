"""Text, moment, sampling and set jobs against plain-Python versions of their definitions."""

import brute
from compare import assert_keyed

from statloom.operators import custom, sampling
from statloom.plans import sets, text, transactions


def keyed(df, nkey):
    out = {}
    for r in df.collect():
        r = tuple(r)
        k = r[0] if nkey == 1 else r[:nkey]
        out[k] = r[nkey:] if len(r) - nkey > 1 else r[nkey]
    return out


def test_word_counts(spark, tables):
    assert_keyed(keyed(text.word_count(spark, tables), 1), brute.text_word_count(tables), "word_count")
    assert_keyed(keyed(text.review_word_count(spark, tables), 1), brute.review_word_count(tables), "review_word_count")


def test_token_sequences(spark, tables):
    assert_keyed(keyed(text.whitespace_tokens(spark, tables), 2), brute.whitespace_tokens(tables), "whitespace_tokens")
    assert_keyed(keyed(text.review_tokens(spark, tables), 2), brute.review_tokens(tables), "review_tokens")


def test_token_count_and_vocabulary(spark, tables):
    assert_keyed(keyed(text.token_count(spark, tables), 1), brute.token_count(tables), "token_count")
    assert_keyed(keyed(text.vocabulary(spark, tables), 1), brute.vocabulary(tables), "vocabulary")


def test_letters(spark, tables):
    assert_keyed(keyed(text.letter_counts(spark, tables), 2), brute.letter_counts(tables), "letter_counts")
    full = brute.letter_stats(tables)
    assert_keyed(keyed(text.letter_stats(spark, tables), 1), full, "letter_stats")
    assert_keyed(
        keyed(text.letter_stats_partial_fill(spark, tables), 1),
        brute.letter_stats(tables, fill="abcdefghijklmn"),
        "letter_stats_partial_fill",
    )
    assert_keyed(
        keyed(text.letter_stats_by_source(spark, tables), 2),
        brute.letter_stats(tables, by_source=True),
        "letter_stats_by_source",
    )
    assert_keyed(keyed(text.pooled_letter_stats(spark, tables), 1), full, "pooled_letter_stats")
    assert_keyed(keyed(sets.reduce_groups(spark, tables), 1), full, "reduce_groups")


def test_merge_moments(spark, tables):
    assert_keyed(keyed(text.merge_moments(spark, tables), 1), brute.merge_moments(tables), "merge_moments")


def test_moments(spark, tables):
    (row,) = transactions.moments(spark, tables).collect()
    assert_keyed({0: tuple(row)}, {0: brute.moments(tables)}, "moments")
    assert_keyed(keyed(transactions.per_user_moments(spark, tables), 1), brute.per_user_moments(tables), "per_user")
    got = sorted(tuple(r) for r in transactions.standardize_amounts(spark, tables).collect())
    want = sorted(brute.standardize_amounts(tables), key=lambda r: (r[0], r[1], r[2] is None, r[2] or 0))
    got = sorted(got, key=lambda r: (r[0], r[1], r[2] is None, r[2] or 0))
    assert_keyed(dict(enumerate(got)), dict(enumerate(want)), "standardize_amounts")


def test_keys(spark, tables):
    assert_keyed(keyed(transactions.distinct_keys(spark, tables), 1), brute.distinct_keys(tables), "distinct_keys")
    users = {r["user_id"] for r in brute.txns(tables)}
    want = {u: (brute.bucket(u), brute.h60(u)) for u in users}
    assert_keyed(keyed(transactions.key_buckets(spark, tables), 1), want, "key_buckets")


def test_samples(spark, tables):
    rs = brute.txns(tables)
    users = [r["user_id"] for r in rs]
    for f in (0.01, 0.05, 0.3, 1.0):
        want = {u: brute.h60(u) for u in brute.exact_keys(users, f)}
        assert_keyed(keyed(transactions.sample_keys(spark, tables, f), 1), want, f"sample_keys {f}")
        got = sorted(tuple(r) for r in transactions.hash_sample(spark, tables, f).collect())
        keys = brute.hash_keys(users, f)
        exp = sorted(
            (tuple(r.values()) for r in rs if r["user_id"] in keys),
            key=lambda r: (r[0], r[1].replace(tzinfo=None), r[2], r[3] is None, r[3] or 0),
        )
        got = sorted(got, key=lambda r: (r[0], r[1], r[2], r[3] is None, r[3] or 0))
        assert_keyed(dict(enumerate(got)), dict(enumerate(exp)), f"hash_sample {f}")
        for job, ref in (
            (transactions.exact_sample_stats, brute.exact_sample_stats),
            (transactions.hash_sample_stats, brute.hash_sample_stats),
            (transactions.hash_sample_stats_first, brute.hash_sample_stats_first),
        ):
            (row,) = job(spark, tables, f).collect()
            assert_keyed({0: tuple(row)}, {0: ref(tables, f)}, f"{job.__name__} {f}")


def test_rows_for_keys_equals_exact_sample(spark, tables):
    from statloom.operators import sampling as smp

    df = spark.read.parquet(f"{tables}/transactions.parquet")
    keys = smp.sample_keys(df, "user_id", 0.3)
    doubled = keys.unionAll(keys)  # repeated keys must not repeat rows
    got = sorted(map(str, smp.rows_for_keys(df, doubled, "user_id").collect()))
    _, rows = smp.exact_sample(df, "user_id", 0.3)
    assert got == sorted(map(str, rows.collect()))


def test_first_per_key(spark, tables):
    want = {u: (r["txn_id"], r["txn_time"], r["amount"]) for u, r in brute.first_per_key(brute.txns(tables)).items()}
    assert_keyed(keyed(transactions.first_per_key(spark, tables), 1), want, "first_per_key")


def test_sweeps(spark, tables):
    assert_keyed(keyed(transactions.sampler_sweep(spark, tables), 2), brute.sweep(brute.txns(tables)), "sweep")
    assert_keyed(keyed(transactions.csv_sample_stats(spark, tables), 2), brute.csv_sample_stats(tables), "csv")


def test_hash_sampler_spread(spark, tables):
    got = keyed(transactions.hash_sampler_spread(spark, tables), 1)
    assert_keyed(got, brute.hash_sampler_spread(tables), "hash_sampler_spread", rel=1e-9, abs_=1e-9)


def test_hash_sample_daily(spark, tables):
    got = keyed(transactions.hash_sample_daily(spark, tables), 1)
    assert_keyed(got, brute.hash_sample_daily(tables), "hash_sample_daily", rel=1e-9, abs_=1e-9)


def test_dedupe(spark, tables):
    got = transactions.dedupe_transactions(spark, tables)
    want = {r["txn_id"]: (r["txn_time"], r["user_id"], r["amount"]) for r in brute.txns(tables)}
    assert_keyed(keyed(got, 1), want, "dedupe")
    again = got.dropDuplicates(["txn_id"])
    assert again.count() == got.count()


def test_ingest_csv(spark, tables):
    got = keyed(transactions.ingest_transaction_csv(spark, tables), 1)
    assert_keyed(got, brute.ingest_transaction_csv(tables), "ingest_transaction_csv")


def test_sets(spark, tables):
    members = sets.set_members(spark, tables).select("set_id", "pos", "label", "element")
    assert_keyed(keyed(members, 2), brute.set_members(tables), "set_members")
    got = {r[0] for r in sets.set_difference(spark, tables).collect()}
    assert got == brute.set_difference(tables)
    single = {r[0] for r in sets.set_difference_singletons(spark, tables).collect()}
    assert single == brute.set_difference(tables, singletons=True)
    assert single <= got


def test_matrices(spark, tables):
    assert_keyed(keyed(sets.to_coordinates(spark, tables), 3), brute.to_coordinates(tables), "to_coordinates")
    assert_keyed(keyed(sets.matrix_row_stats(spark, tables), 1), brute.matrix_row_stats(tables), "matrix_row_stats")


def test_expand_rows_gives_one_summary_per_document_letter(spark, tables):
    got = sorted((r["letter"], r["n"], r["mean"], r["std"]) for r in sets.expand_rows(spark, tables).collect())
    want = sorted((letter, 1, float(n), 0.0) for (_, letter), n in brute.letter_counts(tables).items())
    assert got == want


def test_reduce_groups(spark, monkeypatch):
    # Rows made up for the test: one hot key holding most rows, a single-row key, a NULL key, a
    # key whose only value is NULL, and a key that the finish function drops.
    rows = [("hot", float(i)) for i in range(50)] + [("cold", 2.0), ("nul", None), ("drop", 1.0), (None, 3.0), (None, 4.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    calls = lambda key, values: {"v": float(values["v"].fillna(0.0).sum())}
    last = lambda key, row: None if key == ("drop",) else row
    for slices in (1, 3, 256):
        monkeypatch.setattr(custom, "SLICES", slices)
        got = dict(tuple(r) for r in custom.reduce_groups(df, ["k"], calls, last).collect())
        assert got == {"hot": 1225.0, "cold": 2.0, "nul": 0.0, None: 7.0}


def test_sample_size_takes_the_fraction_as_written():
    assert [sampling.sample_size(100, f) for f in (0.29, 0.57, 0.01, 1)] == [29, 57, 1, 100]
