"""Latest ratings and item-based rating completion over ``reviews`` (or raw ``review_lines``).

Ratings are each reviewer's latest non-null rating of a product, by (review_time,
review_id). The support filters keep products with at least 25 reviewers, then reviewers
with at least 5 remaining products.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators import audience, directions
from statloom.operators import moments as mom
from statloom.operators import recommend as rec
from statloom.plans._io import log, output, store, store_parsed, table
from statloom.sources.reviews import parse_review_lines
from statloom.sources.sinks import append_batch, compact_keyed, read_keyed

USER, ITEM = "reviewer_id", "asin"
HOLDOUT_FRACTION = 0.2
TOP_PRODUCTS = 5
COMPACT_EVERY = 50  # batches
DIMENSIONS = 5
MIN_SIMILARITY = 0.1


def _latest(spark: SparkSession, tables: str) -> DataFrame:
    return rec.latest_ratings(table(spark, tables, "reviews"), USER, ITEM, "overall", ("review_time", "review_id"))


def _filtered(spark: SparkSession, tables: str, stage=None) -> DataFrame:
    """Latest ratings after the support filters. ``stage(df, name)``, when given, stores the latest ratings, which are read three times."""
    latest = _latest(spark, tables).select(USER, ITEM, "rating")
    return rec.support_filter(stage(latest, "latest") if stage else latest, USER, ITEM)


def _targets(spark: SparkSession, tables: str, filtered: DataFrame) -> DataFrame:
    return rec.surviving_targets(filtered, table(spark, tables, "targets"), ITEM)


def _scale(spark: SparkSession, tables: str) -> int:
    """The exact rating unit for the reviews: one aggregate over the rating column alone."""
    return rec.rating_scale(table(spark, tables, "reviews").select(F.col("overall").alias("rating")))


def _stager(folder: str):
    def stage(df: DataFrame, name: str) -> DataFrame:
        return store(df, folder, name)

    return stage


def latest_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """One rating per reviewer and product: the latest non-null one."""
    return _latest(spark, tables)


def item_rating_moments(spark: SparkSession, tables: str) -> DataFrame:
    """Per product: raters, mean and population std of their latest ratings (no filter)."""
    return mom.moments(_latest(spark, tables), "rating", by=[ITEM])


def support_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Ratings that survive the minimum-support rules."""
    return _filtered(spark, tables).select(ITEM, USER, "rating")


def mean_center(spark: SparkSession, tables: str) -> DataFrame:
    """Item-centred ratings after the support filters, with the raw rating."""
    return rec.centre(_filtered(spark, tables), USER, ITEM, _scale(spark, tables)).select(ITEM, USER, "rating", "centered")


def rating_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Each product's surviving ratings as a map from reviewer to rating."""
    return rec.rating_vectors(_filtered(spark, tables), USER, ITEM)


def vector_norms(spark: SparkSession, tables: str) -> DataFrame:
    """L2 norm of each product's whole centred rating vector."""
    return rec.vector_norms(_filtered(spark, tables), ITEM, _scale(spark, tables))


def _staged_centred(spark: SparkSession, tables: str, job: str) -> DataFrame:
    """Support-filtered, centred ratings, stored once for the job's several branches."""
    centred = rec.centre(_filtered(spark, tables), USER, ITEM, _scale(spark, tables))
    return store(centred, output(spark, job), "centred")


def co_rated_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """For each target and other product: common reviewers and dot product of centred ratings."""
    centred = _staged_centred(spark, tables, "co_rated_pairs")
    targets = _targets(spark, tables, centred.select(ITEM))
    return rec.co_rated_pairs(centred, targets, USER, ITEM)


def item_similarity(spark: SparkSession, tables: str) -> DataFrame:
    """Centred-cosine similarity of each target to its positive neighbours."""
    centred = _staged_centred(spark, tables, "item_similarity")
    targets = _targets(spark, tables, centred.select(ITEM))
    return rec.item_similarity(centred, targets, USER, ITEM)


def predict_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted ratings only, with the number of neighbours used."""
    centred = _staged_centred(spark, tables, "predict_ratings")
    sims = rec.item_similarity(centred, _targets(spark, tables, centred.select(ITEM)), USER, ITEM)
    return rec.predict_ratings(centred.select(ITEM, USER, "rating"), sims, USER, ITEM)


def complete_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Known and predicted ratings of the target products, written as a table."""
    folder = output(spark, "complete_ratings")
    done = rec.complete_ratings(
        _latest(spark, tables), table(spark, tables, "targets"), USER, ITEM, stage=_stager(folder),
        scale=_scale(spark, tables),
    )
    return store(done, folder, "ratings")


def recommend_top_products(spark: SparkSession, tables: str) -> DataFrame:
    """Per reviewer, the five target products with the highest predicted rating, written.

    Built on the completed target ratings: only products the reviewer has not rated
    compete; ratings equal to nine decimals tie and go to the smaller product key.
    """
    folder = output(spark, "recommend_top_products")
    done = rec.complete_ratings(
        _latest(spark, tables), table(spark, tables, "targets"), USER, ITEM, stage=_stager(folder),
        scale=_scale(spark, tables),
    )
    return store(rec.top_predictions(done, USER, ITEM, TOP_PRODUCTS), folder, "top_products")


def complete_ratings_all_items(spark: SparkSession, tables: str) -> DataFrame:
    """Rating completion with every surviving product as a target, written as a table."""
    folder = output(spark, "complete_ratings_all_items")
    done = rec.complete_ratings(
        _latest(spark, tables), None, USER, ITEM, stage=_stager(folder), scale=_scale(spark, tables)
    )
    return store(done, folder, "ratings")


def complete_ratings_reference(spark: SparkSession, tables: str) -> DataFrame:
    """Rating completion where a target with constant ratings or one rater yields no rows."""
    folder = output(spark, "complete_ratings_reference")
    done = rec.complete_ratings(
        _latest(spark, tables), table(spark, tables, "targets"), USER, ITEM, keep_constant=False,
        stage=_stager(folder), scale=_scale(spark, tables),
    )
    return store(done, folder, "ratings")


def feed_complete_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Rating completion from raw JSON review lines, malformed lines set aside."""
    folder = output(spark, "feed_complete_ratings")
    parsed = store_parsed(table(spark, tables, "review_lines"), parse_review_lines, "line_id", "malformed", folder)
    log.info("feed_complete_ratings: %d malformed lines set aside", parsed.where("malformed").count())
    usable = parsed.where(~F.col("malformed") & F.col(USER).isNotNull() & F.col(ITEM).isNotNull())
    latest = rec.latest_ratings(usable, USER, ITEM, "overall", ("review_time", "line_id"))
    scale = rec.rating_scale(usable.select(F.col("overall").alias("rating")))
    done = rec.complete_ratings(latest, table(spark, tables, "targets"), USER, ITEM, stage=_stager(folder), scale=scale)
    return store(done, folder, "ratings")


def rating_holdout_rmse(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out accuracy of rating completion per target product.

    The target ratings of a hash-chosen fifth of the reviewers are hidden, ratings are
    completed from the rest, and the predictions are scored against the hidden ratings.
    """
    folder = output(spark, "rating_holdout_rmse")
    errors = rec.holdout_errors(
        _latest(spark, tables).select(USER, ITEM, "rating"),
        table(spark, tables, "targets"),
        USER,
        ITEM,
        HOLDOUT_FRACTION,
        stage=_stager(folder),
        scale=_scale(spark, tables),
    )
    return store(errors, folder, "errors")


def upsert_latest(spark: SparkSession, batches: Sequence[DataFrame], folder: str | None = None, first: int = 0) -> DataFrame:
    """Merge batches of reviews, in the given order, into a keyed latest-ratings table.

    The table in ``folder`` (a new run folder by default) is a log of changes: each batch adds only its own latest rating
    of every (reviewer, product), under its number, counted from ``first``. Reading it keeps the rating with the largest
    (review_time, review_id), so the result equals ``latest_ratings`` over all batches whatever the split or
    order, and a batch that is merged again changes nothing. The log is compacted now and then.
    """
    if not batches:
        raise ValueError("no batches to merge")
    folder, keys, order = folder or output(spark, "upsert_latest"), [USER, ITEM], ["review_time", "review_id"]
    for number, batch in enumerate(batches, start=first):
        latest = rec.latest_ratings(batch, USER, ITEM, "overall", order)
        append_batch(latest, folder, number)
        if (number + 1) % COMPACT_EVERY == 0:
            compact_keyed(spark, folder, latest.schema, keys, order, upto=number)
    return read_keyed(spark, folder, latest.schema, keys, order)


def similar_products(spark: SparkSession, tables: str) -> DataFrame:
    """Every two products of the catalogue that the same reviewers rate alike, with a similarity of at least 0.1."""
    stage = _stager(output(spark, "similar_products"))
    # Stored before they are centred, since a product's statistics and its ratings are two reads.
    filtered = stage(_filtered(spark, tables, stage), "filtered")
    centred = stage(rec.centre(filtered, USER, ITEM, _scale(spark, tables)), "centred")
    pairs, looked_at = rec.similar_items(centred, USER, ITEM, MIN_SIMILARITY, stage=stage)
    log.info("similar_products: %d pairs of products looked at", looked_at)
    return pairs.withColumnsRenamed({"item_a": "asin_a", "item_b": "asin_b"})


def category_audience_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How many reviewers every two product categories share, from a stored summary of each category's reviewers.

    Later reviews are added to the stored ``audiences`` with ``audience.add_summaries``.
    """
    known = table(spark, tables, "products").where(F.col("category").isNotNull())
    reviews = table(spark, tables, "reviews").select(USER, ITEM).join(known, ITEM)
    return audience.overlaps(store(audience.summaries(reviews, "category", USER), output(spark, "category_audience_overlap"), "audiences"), "category")


def adjusted_product_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Each product's mean rating, and that mean corrected for how generous or strict its own reviewers are."""
    ratings = store(_latest(spark, tables).select(USER, ITEM, "rating"), output(spark, "adjusted_product_ratings"), "ratings")
    return rec.fair_scores(ratings, USER, ITEM)


def rating_dimensions(spark: SparkSession, tables: str) -> DataFrame:
    """The five main dimensions of taste: leading directions of the centred product-by-reviewer matrix."""
    cells = _staged_centred(spark, tables, "rating_dimensions").select(ITEM, USER, F.col("centered").alias("value"))
    return directions.leading_directions(cells, ITEM, USER, DIMENSIONS)
