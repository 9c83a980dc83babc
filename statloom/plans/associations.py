"""Review ingest and word-rating association tests over ``reviews`` and ``review_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.text import review_tokens
from statloom.operators import inference as inf
from statloom.operators import ridge
from statloom.operators import text as tx
from statloom.plans._io import log, output, store, store_parsed, table
from statloom.sources.reviews import parse_review_lines

VOCABULARY_SIZE = 1000
EXTREMES = 20
PUNCTUATION = '.,!?;"'
FALSE_DISCOVERIES = 0.05
TEXT_FOLDS = 5
TEXT_STRENGTH = 12_000  # reviews
REPORTED_TESTS = 1000  # the fixed multiplier of p in the legacy, uncapped report form

FIT_COLUMNS = ["word", "n", "beta", "t", "dof", "p", "p_bonferroni"]


def _reviews(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "reviews")


def _sums(spark, df, match="token", key="review_id", text="review_text"):
    return inf.association_sums(spark, df, key, text, "overall", "verified", VOCABULARY_SIZE, match)


def _fits(sums, models, variance="ols"):
    fits = inf.fit_models(sums, models, variance)
    return inf.bonferroni(fits, "p", by=["model"])


def valid_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews usable by the models: review_id, y, z (verified 0/1), n_tokens."""
    tok = inf.tokenized_reviews(_reviews(spark, tables), "review_id", "review_text", "overall", "verified")
    return inf.valid_reviews(tok).select(
        F.col("id").alias("review_id"), "y", "z", "n_tokens"
    )


def term_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Sparse per-review counts and shares of the vocabulary words."""
    df = _reviews(spark, tables)
    vocab = tx.top_tokens(tx.token_count(df, "review_text"), VOCABULARY_SIZE)
    tok = inf.tokenized_reviews(df, "review_id", "review_text", "overall", "verified")
    freqs = inf.token_frequencies(inf.valid_reviews(tok), vocab)
    return freqs.select(F.col("id").alias("review_id"), "word", "count", "n_tokens", "x")


def word_associations(spark: SparkSession, tables: str) -> DataFrame:
    """Per common word: standardized slope of rating on word share, OLS t-test, Bonferroni."""
    fits = _fits(_sums(spark, _reviews(spark, tables)), ("simple",))
    return store(fits.select(*FIT_COLUMNS), output(spark, "word_associations"), "result")


def word_associations_controlled(spark: SparkSession, tables: str) -> DataFrame:
    """As word_associations, controlling for verified purchase."""
    fits = _fits(_sums(spark, _reviews(spark, tables)), ("controlled",))
    return store(fits.select(*FIT_COLUMNS), output(spark, "word_associations_controlled"), "result")


def word_associations_substring(spark: SparkSession, tables: str) -> DataFrame:
    """Word-rating association where a word's count is its substring occurrences in the text."""
    fits = _fits(_sums(spark, _reviews(spark, tables), match="substring"), ("simple",))
    return fits.select(*FIT_COLUMNS)


def word_associations_reference_variance(spark: SparkSession, tables: str) -> DataFrame:
    """The legacy report form: substring shares, all-pairs standard error, p x 1000.

    Both models; p_scaled is not capped. Documented as invalid for inference.
    """
    sums = _sums(spark, _reviews(spark, tables), match="substring")
    fits = inf.fit_models(sums, ("simple", "controlled"), variance="all_pairs")
    fits = inf.bonferroni(fits, "p", m=REPORTED_TESTS, cap=False, out="p_scaled")
    return fits.select("model", "word", "n", "beta", "t", "dof", "p", "p_scaled")


def extreme_effects(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 most positive and 20 most negative coefficients of both models, written."""
    fits = _fits(_sums(spark, _reviews(spark, tables)), ("simple", "controlled"))
    ranked = inf.extreme_effects(fits, EXTREMES)
    return store(ranked, output(spark, "extreme_effects"), "result", order_by=["model", "side", "rank"])


def word_associations_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """The association tests run separately for each year of review time.

    Every year tests the same words (the corpus-wide vocabulary), with and without the
    verified-purchase control, and the Bonferroni correction counts the tests within each
    year and model. A word that no valid review of a year contains is not tested in that
    year. Shows whether a word's effect on the rating is stable over time.
    """
    folder = output(spark, "word_associations_by_year")
    # The year of the UTC instant, whatever the session's time zone.
    zone = spark.conf.get("spark.sql.session.timeZone")
    reviews = _reviews(spark, tables).withColumn("year", F.year(F.to_utc_timestamp("review_time", zone)))
    base = inf.grouped_association_sums(
        spark, reviews, "year", "review_id", "review_text", "overall", "verified", VOCABULARY_SIZE,
        stage=lambda d: store(d, folder, "sums"),
    )
    fits = inf.fit_table(base, ["year", "word", "rank"], ("simple", "controlled"))
    fits = inf.bonferroni(fits, "p", by=["year", "model"])
    return store(fits.select("year", "model", *FIT_COLUMNS), folder, "result")


def word_associations_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """The association tests run separately in each product category, over the corpus-wide vocabulary.

    Reviews of products without a category, or missing from the catalogue, form one group with a NULL category. Every
    category has a row for each model and word; words that never occur there have no fit.
    """
    folder = output(spark, "word_associations_by_category")
    # Within a struct, a NULL category is a group like any other.
    catalogue = table(spark, tables, "products").select("asin", "category")
    reviews = _reviews(spark, tables).join(catalogue, "asin", "left").withColumn("category", F.struct("category"))
    base = inf.grouped_association_sums(
        spark, reviews, "category", "review_id", "review_text", "overall", "verified", VOCABULARY_SIZE,
        stage=lambda d: store(d, folder, "sums"), every_word=True,
    )
    fits = inf.fit_table(base, ["category", "word", "rank"], ("simple", "controlled"))
    fits = inf.bonferroni(fits, "p", by=["category", "model"])
    return store(fits.select("category.category", "model", *FIT_COLUMNS), folder, "result")


def review_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of common words that follow each other more often than chance, with false discoveries held to 5 %."""
    folder = output(spark, "review_phrases")
    texts = _reviews(spark, tables).where(F.col("review_text").isNotNull()).select(review_tokens("review_text").alias("tokens"))
    counts = texts.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    words = store(tx.top_tokens(counts, VOCABULARY_SIZE).where(~F.col("token").isin(list(PUNCTUATION))), folder, "words")
    tests = store(inf.pair_tests(store(inf.word_pairs(texts, words), folder, "pairs")), folder, "tests")
    found = inf.false_discovery(tests, words.count() ** 2, stage=lambda d, name: store(d, folder, name))
    smallest = F.when(F.col("q") < 1e-300, 0.0).otherwise(F.col("q"))
    return found.where(F.col("q") <= FALSE_DISCOVERIES).select("a", "b", "n", "expected", "g2", smallest.alias("q"))


def _vocabulary(tokenized: DataFrame) -> list[str]:
    """The commonest tokens over all reviews with text, at most VOCABULARY_SIZE."""
    counts = tokenized.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    return [r["token"] for r in tx.top_tokens(counts, VOCABULARY_SIZE).orderBy("rank").collect()]


def joint_word_effects(spark: SparkSession, tables: str) -> DataFrame:
    """Each common word's effect on the rating with all other common words and verified purchase held fixed."""
    tokenized = inf.tokenized_reviews(_reviews(spark, tables), "review_id", "review_text", "overall", "verified")
    effects = ridge.joint_effects(spark, inf.valid_reviews(tokenized), _vocabulary(tokenized))
    return store(effects, output(spark, "joint_word_effects"), "result")


def rating_from_text(spark: SparkSession, tables: str) -> DataFrame:
    """Each review's rating as estimated from its words, by a model that has not seen the review's own rating.

    Reviews are dealt into folds by their id. Fills in missing ratings, and shows reviews whose text and stars disagree.
    """
    tokenized = inf.tokenized_reviews(_reviews(spark, tables), "review_id", "review_text", "overall", "verified")
    reviews = tokenized.where(F.size("tokens") > 0).withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(TEXT_FOLDS)))
    predicted = ridge.predictions(reviews, _vocabulary(tokenized), TEXT_FOLDS, TEXT_STRENGTH)
    return reviews.select(F.col("id").alias("review_id"), F.col("y").alias("overall"), predicted.alias("predicted"))


def verified_rating_gap(spark: SparkSession, tables: str) -> DataFrame:
    """Products that reviewers without a verified purchase rate differently from verified buyers.

    One test of equal mean ratings per product, corrected for the number of products tested.
    """
    folder = output(spark, "verified_rating_gap")
    gaps = inf.two_sided_gaps(_reviews(spark, tables), "asin", "overall", "verified")
    tests = store(gaps, folder, "tests")
    corrected = inf.bonferroni(tests, "p", m=tests.where(F.col("p").isNotNull()).count())
    names = {f"{c}_{old}": f"{c}_{new}" for c in ("n", "mean") for old, new in (("true", "verified"), ("false", "unverified"))}
    return store(corrected.withColumnsRenamed(names), folder, "result")


def parsed_review_lines(spark: SparkSession, tables: str) -> DataFrame:
    """``review_lines`` parsed with the fixed review schema, one row per line."""
    return parse_review_lines(table(spark, tables, "review_lines"), "line", "line_id")


def ingest_review_json(spark: SparkSession, tables: str) -> DataFrame:
    """Parse raw JSON review lines; write typed reviews and a quarantine of malformed lines.

    Returns one row per line, malformed lines flagged with their six fields NULL.
    """
    folder = output(spark, "ingest_review_json")
    parsed = store_parsed(table(spark, tables, "review_lines"), parse_review_lines, "line_id", "malformed", folder)
    store(parsed.where(~F.col("malformed")).drop("malformed"), folder, "reviews")
    return parsed


def feed_word_associations(spark: SparkSession, tables: str) -> DataFrame:
    """The association job from raw JSON lines: parse, set aside malformed lines, test
    every common word with and without control, write the result table."""
    folder = output(spark, "feed_word_associations")
    parsed = store_parsed(table(spark, tables, "review_lines"), parse_review_lines, "line_id", "malformed", folder)
    log.info("feed_word_associations: %d malformed lines set aside", parsed.where("malformed").count())
    good = parsed.where(~F.col("malformed"))
    sums = _sums(spark, good, key="line_id", text="review_text")
    fits = _fits(sums, ("simple", "controlled"))
    return store(fits.select("model", *FIT_COLUMNS), folder, "result")
