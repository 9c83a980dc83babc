"""Physical plans: no pair products, no row-at-a-time Python, and pruned scans."""

import contextlib
import io
import re

import pytest

from statloom.plans import associations, ratings, sets, text, transactions

# Jobs whose result is a lazy plan over the input tables (jobs that write a table return
# the stored table, whose plan is a plain scan).
LAZY = [
    text.word_count, text.review_word_count, text.whitespace_tokens, text.review_tokens, text.token_count,
    text.vocabulary, text.letter_counts, text.letter_stats, text.letter_stats_by_source, text.merge_moments,
    transactions.moments, transactions.per_user_moments, transactions.standardize_amounts,
    transactions.distinct_keys, transactions.key_buckets, transactions.sample_keys, transactions.hash_sample,
    transactions.first_per_key, transactions.exact_sample_stats, transactions.hash_sample_stats,
    transactions.hash_sample_stats_first, transactions.sampler_sweep, transactions.hash_sampler_spread,
    transactions.hash_sample_daily,
    sets.set_members, sets.set_difference, sets.set_difference_singletons, sets.to_coordinates,
    sets.matrix_row_stats, sets.reduce_groups, associations.valid_reviews, associations.term_frequencies,
    ratings.latest_ratings, ratings.item_rating_moments, ratings.support_filter, ratings.mean_center,
    ratings.rating_vectors, ratings.vector_norms, ratings.co_rated_pairs, ratings.item_similarity,
    ratings.predict_ratings,
]


def plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", LAZY, ids=lambda j: j.__name__)
def test_no_pair_products_or_row_udfs(spark, small_tables, job):
    text_ = plan(job(spark, small_tables))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert node not in text_, f"{job.__name__}: {node}"


def read_columns(text_):
    """Column names of every Parquet scan's ReadSchema."""
    out = []
    for schema in re.findall(r"ReadSchema: struct<(.*)>", text_):
        out.append({f.split(":")[0] for f in re.split(r",(?![^<]*>)", schema)})
    return out


def test_rating_jobs_never_read_review_text(spark, small_tables):
    for job in (ratings.latest_ratings, ratings.support_filter, ratings.item_similarity, ratings.predict_ratings):
        for cols in read_columns(plan(job(spark, small_tables))):
            assert "review_text" not in cols, job.__name__


def test_similar_products_pick_latest_ratings_once(spark, small_tables, monkeypatch):
    """Support filters and centring each read their input more than once, so it is stored."""
    plans = {}
    for name in ("support_filter", "centre"):
        job = getattr(ratings.rec, name)
        monkeypatch.setattr(ratings.rec, name, lambda df, *a, n=name, f=job, **k: plans.update({n: plan(df)}) or f(df, *a, **k))
    ratings.similar_products(spark, small_tables)
    assert set(plans) == {"support_filter", "centre"}
    for name, text_ in plans.items():
        assert "max_by" not in text_ and "Exchange" not in text_, name


def test_similar_pairs_are_not_broadcast(spark, small_tables):
    """However few they are here, their number grows with the ratings."""
    text_ = ratings.similar_products(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"SortMergeJoin \[item_[ab]#\d+\], \[item_[ab]#\d+\]", text_)) == 2


def test_scans_read_only_needed_columns(spark, small_tables):
    (cols,) = {frozenset(c) for c in read_columns(plan(transactions.moments(spark, small_tables)))}
    assert cols == {"amount"}
    for cols in read_columns(plan(transactions.standardize_amounts(spark, small_tables))):
        assert cols <= {"txn_id", "user_id", "amount"}
    for cols in read_columns(plan(text.letter_stats(spark, small_tables))):
        assert cols <= {"doc_id", "text"}


def test_association_sums_have_one_shuffle_per_word(spark, small_tables):
    """Per-review counts happen in the row: the sums shuffle only by word."""
    from pyspark.sql import functions as F

    from statloom.operators import inference as inf
    from statloom.operators import text as tx

    df = spark.read.parquet(f"{small_tables}/reviews.parquet")
    vocab = tx.top_tokens(tx.token_count(df, "review_text"), 1000)
    valid = inf.valid_reviews(inf.tokenized_reviews(df, "review_id", "review_text", "overall", "verified"))
    sums = inf.token_frequencies(valid, vocab).groupBy("word").agg(F.sum("x"))
    text_ = plan(sums)
    assert "hashpartitioning(id" not in text_
    assert "hashpartitioning(word" in text_


def test_resampling_weights_are_hashed_once(spark, small_tables):
    """Spark repeats a hash that a filter or the branches of a condition use again."""
    text_ = plan(transactions.sample_stats_intervals(spark, small_tables))
    (line,) = [x for x in text_.splitlines() if "md5(cast(concat(cast(b" in x]
    assert "CASE WHEN" not in line
