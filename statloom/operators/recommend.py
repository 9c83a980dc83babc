"""Item-based collaborative filtering.

Pipeline: latest rating per (user, item) -> support filters (items with >= 25 raters, then
users with >= 5 remaining items, each applied once) -> item-centred ratings -> centred
cosine between each target and every item sharing raters -> similarity-weighted mean of a
user's raw ratings of the target's positive neighbours.

Exact arithmetic where a decision depends on it. Ratings are held as integers ``R`` in units
of 1/scale, where the scale is the smallest of 1, 10, 100, 1,000 and 10,000 that makes every
rating whole (1 for whole stars, 10 for half stars); a small scale keeps the exact sums far
from the DECIMAL(38) limit even for an item with billions of raters. With
``n`` raters and ``S = sum R`` for an item, the scaled centred value ``e = n R - S`` is an
integer, and

  sim(t, j) = sum_u e_t(u) e_j(u) / (sqrt(Q_t) sqrt(Q_j)),  Q = sum e^2 = n (n sum R^2 - S^2)

is the centred cosine (the scale cancels). Dot products and Q are summed as DECIMAL(38,0),
so "similarity > 0" and "zero norm" are decided exactly, not by floating-point noise.

Nothing is collected to the driver. Per-item statistics are partial aggregates joined back,
never windows, and stored before the join, which lets adaptive execution split a hot item's or
user's rows; the self-join on the user starts from the target items only. Predictions are a product of
two sparse matrices, similarities and ratings. It is taken block by block, so that only these two are shuffled and never
the terms of the sums, of which there are many times more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statloom.sources.sinks import pick_per_key

SCALES = (1, 10, 100, 1_000, 10_000)  # candidate rating units: whole numbers up to four decimals
SCALE = SCALES[-1]
DEC = "decimal(38,0)"


def latest_ratings(
    df: DataFrame,
    user: str = "reviewer_id",
    item: str = "asin",
    rating: str = "overall",
    order: Sequence[str] = ("review_time", "review_id"),
) -> DataFrame:
    """``user, item, rating, *order``: per (user, item) the non-null rating with the largest order.

    A later row without a rating never replaces an earlier rating. NULLs in ``order``
    sort first.
    """
    rows = df.where(F.col(rating).isNotNull()).select(
        F.col(user), F.col(item), F.col(rating).cast("double").alias("rating"), *order
    )
    return pick_per_key(rows, [user, item], list(order), largest=True).select(
        user, item, "rating", *order
    )


def support_filter(
    ratings: DataFrame,
    user: str = "reviewer_id",
    item: str = "asin",
    min_item: int = 25,
    min_user: int = 5,
) -> DataFrame:
    """Keep items with >= ``min_item`` raters, then users with >= ``min_user`` remaining items.

    Each filter runs once, so an item may end below ``min_item``; that is intended. The kept
    keys are stored before they are joined back, so that a hot item or user can be split.
    """
    items = ratings.groupBy(item).agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") >= min_item).checkpoint()
    kept = ratings.join(items.select(item), item, "left_semi")
    users = kept.groupBy(user).agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") >= min_user).checkpoint()
    return kept.join(users.select(user), user, "left_semi")


def rating_scale(ratings: DataFrame) -> int:
    """The smallest of ``SCALES`` that turns every rating into a whole number.

    One aggregate row: for each candidate, whether some rating is not whole at that scale.
    Ratings with more than four decimals have no such scale and raise a ValueError.
    """
    r = F.col("rating")
    flags = [
        F.max(F.when(F.abs(r * F.lit(float(s)) - F.round(r * F.lit(float(s)))) > F.lit(1e-6), 1).otherwise(0)).alias(f"s{s}")
        for s in SCALES
    ]
    row = ratings.agg(*flags).first()
    for s in SCALES:
        if not row[f"s{s}"]:
            return s
    raise ValueError("ratings must have at most four decimals")


def item_stats(ratings: DataFrame, item: str = "asin", scale: int = SCALE) -> DataFrame:
    """``item, n, s, q``: raters, sum of scaled ratings and Q = sum of squared scaled centred values."""
    r = F.round(F.col("rating") * F.lit(scale)).cast("bigint")
    agg = ratings.groupBy(item).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(r).alias("s"),
        F.sum(r.cast(DEC) * r.cast(DEC)).alias("_s2"),
    )
    n = F.col("n").cast(DEC)
    q = n * (n * F.col("_s2") - F.col("s").cast(DEC) * F.col("s").cast(DEC))
    return agg.select(item, "n", "s", q.cast(DEC).alias("q"))


def centre(
    ratings: DataFrame, user: str = "reviewer_id", item: str = "asin", scale: int | None = None
) -> DataFrame:
    """``item, user, rating, e, n, q, centered, scale``: ratings with their exact item-centred value.

    ``centered`` = rating - item mean, as a double; ``e`` is the exact value in units of
    ``1 / (n * scale)``. ``scale`` defaults to ``rating_scale(ratings)`` and is kept as a
    column so later steps use the same unit.
    """
    scale = rating_scale(ratings) if scale is None else int(scale)
    stats = item_stats(ratings, item, scale).checkpoint()
    r = F.round(F.col("rating") * F.lit(scale)).cast("bigint")
    joined = ratings.select(item, user, "rating").join(stats, item)
    e = F.col("n") * r - F.col("s")
    return joined.select(
        item,
        user,
        "rating",
        e.alias("e"),
        "n",
        "q",
        (e.cast("double") / (F.col("n").cast("double") * F.lit(float(scale)))).alias("centered"),
        F.lit(scale).cast("int").alias("scale"),
    )


def mean_center(ratings: DataFrame, user: str = "reviewer_id", item: str = "asin") -> DataFrame:
    """``item, user, rating, centered`` for support-filtered ratings."""
    return centre(ratings, user, item).select(item, user, "rating", "centered")


def vector_norms(ratings: DataFrame, item: str = "asin", scale: int | None = None) -> DataFrame:
    """``item, n, norm``: L2 norm of each item's whole centred rating vector (0 if constant)."""
    scale = rating_scale(ratings) if scale is None else int(scale)
    stats = item_stats(ratings, item, scale)
    norm = F.sqrt(F.col("q").cast("double")) / (F.col("n").cast("double") * F.lit(float(scale)))
    return stats.select(item, "n", norm.alias("norm"))


def rating_vectors(ratings: DataFrame, user: str = "reviewer_id", item: str = "asin") -> DataFrame:
    """``item, n, ratings``: each item's ratings as one map from user to rating.

    This is an output format: the row of an item is as large as its rater count.
    """
    entries = F.array_sort(F.collect_list(F.struct(F.col(user), F.col("rating"))))
    return ratings.groupBy(item).agg(
        F.count(F.lit(1)).alias("n"), F.map_from_entries(entries).alias("ratings")
    )


def surviving_targets(ratings: DataFrame, targets: DataFrame, item: str = "asin") -> DataFrame:
    """Target items that still have ratings after the support filters."""
    wanted = targets.select(item).distinct()
    return ratings.select(item).join(wanted, item, "left_semi").distinct()


# A reviewer's ratings are cut into slices of at most this many rows for the pair join.
PAIR_SLICE_ROWS = 10_000


def _meet(left: DataFrame, right: DataFrame, user: str, left_item: str, right_item: str) -> DataFrame:
    """Every row of ``left`` beside every row of ``right`` of the same user.

    Both sides of a user are cut into slices of about PAIR_SLICE_ROWS rows by a hash of the item, and each pair of
    slices meets in a group of its own. A user with a large share of all ratings is thus spread over
    many join tasks, none of which holds more than two slices at a time; ordinary users have one slice.
    """

    def slices(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(user).agg(F.ceil(F.count(F.lit(1)) / F.lit(PAIR_SLICE_ROWS)).cast("int").alias(name))

    cut = slices(left, "_ls").join(slices(right, "_rs"), user).checkpoint()
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda item, n: F.pmod(F.xxhash64(F.col(item)), F.col(n)).cast("int")
    a = left.join(cut, user).withColumn("_l", own(left_item, "_ls")).withColumn("_r", every("_rs")).drop("_ls", "_rs")
    b = right.join(cut, user).withColumn("_r", own(right_item, "_rs")).withColumn("_l", every("_ls")).drop("_ls", "_rs")
    return a.join(b, [user, "_l", "_r"]).drop("_l", "_r")


def _pairs(centred: DataFrame, targets: DataFrame | None, user: str, item: str) -> DataFrame:
    """Co-rating pairs (target, neighbor) with their exact dot product.

    Where every item is a target, each two items are summed up once and returned both ways.
    """
    t = centred if targets is None else centred.join(targets, item, "left_semi")
    side = lambda df, name, x: df.select(F.col(user), F.col(item).alias(name), F.col("e").alias(f"e_{x}"), F.col("n").alias(f"n_{x}"), F.col("q").cast("double").alias(f"q_{x}"), "scale")
    # No dot product exceeds the largest Q, so most ratings need no decimals.
    largest = centred.agg(F.max("q")).first()[0] or 0
    exact = "bigint" if largest < 1 << 60 else DEC
    joined = _meet(side(t, "target", "t"), side(centred, "neighbor", "j").drop("scale"), user, "target", "neighbor")
    # What belongs to an item is no key: columns that the caller does not use are not shuffled.
    pairs = joined.where(F.col("target") < F.col("neighbor") if targets is None else F.col("target") != F.col("neighbor")).groupBy("target", "neighbor").agg(
        F.count(F.lit(1)).alias("n_common"),
        F.sum(F.col("e_t").cast(exact) * F.col("e_j").cast(exact)).cast(DEC).alias("dot_e"),
        *(F.max(c).alias(c) for c in ("n_t", "n_j", "q_t", "q_j", "scale")),
    )
    if targets is not None:
        return pairs
    turned = pairs.withColumn("_turned", F.explode(F.array(F.lit(False), F.lit(True))))
    either = lambda a, b: F.when(F.col("_turned"), F.col(b)).otherwise(F.col(a)).alias(a)
    ends = [either(*x) for a, b in (("target", "neighbor"), ("n_t", "n_j"), ("q_t", "q_j")) for x in ((a, b), (b, a))]
    return turned.select(*ends, "scale", "n_common", "dot_e")


def similar_items(
    centred: DataFrame, user: str = "reviewer_id", item: str = "asin", min_similarity: float = 0.1, min_common: int = 2, stage=None
) -> tuple[DataFrame, int]:
    """``item_a, item_b, n_common, similarity`` of all pairs at least so similar, and how many pairs were looked at.

    Pairs that cannot be similar enough are never formed. Each item's unit vector is split: the users with
    the most ratings go into its tail for as long as the tail's length stays below ``min_similarity``. Users are ordered
    by number of ratings everywhere, so if the first common user of two items lies in one tail, all of them do, and the
    tail's length bounds the similarity. Similar items hence share a user outside both tails, and only such pairs
    are joined. The users with very many ratings, whose pairs are most of the work, are mostly in tails. What the
    tails add is then looked up for the pairs that it could make similar enough. ``stage(df, name)`` stores a table and returns it.
    """
    stage = stage or (lambda df, name: df.checkpoint())
    degree = stage(centred.groupBy(user).agg(F.floor(F.log2(F.count(F.lit(1)))).cast("int").alias("_d")), "degrees")
    unit = centred.where(F.col("q") > 0).select(item, user, (F.col("e") / F.sqrt(F.col("q").cast("double"))).alias("w")).join(degree, user)
    # Users of one order of magnitude stay together, so an item has few lines here whatever its number of raters.
    busiest = Window.partitionBy(item).orderBy(F.desc("_d"))
    length = unit.groupBy(item, "_d").agg(F.sum(F.col("w") * F.col("w")).alias("_s")).withColumn("_s", F.sum("_s").over(busiest))
    in_tail = F.col("_s") < (min_similarity * (1 - 1e-9)) ** 2
    cut = length.groupBy(item).agg(F.max(F.when(~in_tail, F.col("_d"))).alias("_cut"), F.sqrt(F.coalesce(F.max(F.when(in_tail, F.col("_s"))), F.lit(0.0))).alias("_tail"))
    cut = stage(cut.where(F.col("_cut").isNotNull()), "cuts")
    rows = stage(unit.join(cut, item).select(item, user, "w", (F.col("_d") > F.col("_cut")).alias("tail")), "vectors")

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col(item).alias(f"item_{name}"), user, F.col("w").alias(f"w_{name}"))

    heads, tails = rows.where(~F.col("tail")), rows.where("tail")
    add = F.sum(F.col("w_a") * F.col("w_b")).alias("similarity"), F.count(F.lit(1)).alias("n_common")
    met = _meet(side(heads, "a"), side(heads, "b"), user, "item_a", "item_b").where(F.col("item_a") < F.col("item_b"))
    found = stage(met.groupBy("item_a", "item_b").agg(*add), "candidates")
    # The tails add at most the longer one's length, which leaves few pairs to look up.
    tail = lambda name: cut.select(F.col(item).alias(f"item_{name}"), F.col("_tail").alias(f"tail_{name}"))
    within = F.col("similarity") + F.greatest("tail_a", "tail_b") >= min_similarity - 1e-9
    near = stage(found.join(tail("a"), "item_a").join(tail("b"), "item_b").where(within).select(*found.columns), "near")
    # Merged, since a broadcast of the pairs would grow with the ratings.
    pairs = near.select("item_a", "item_b").hint("merge")
    of_a = pairs.join(side(tails, "a"), "item_a").join(side(rows, "b"), ["item_b", user])
    of_b = pairs.join(side(tails, "b"), "item_b").join(side(heads, "a"), ["item_a", user])
    rest = [more.groupBy("item_a", "item_b").agg(*add) for more in (of_a, of_b)]
    total = near.unionByName(rest[0]).unionByName(rest[1]).groupBy("item_a", "item_b").agg(F.sum("n_common").alias("n_common"), F.sum("similarity").alias("similarity"))
    return total.where((F.col("n_common") >= min_common) & (F.col("similarity") >= min_similarity)), found.count()


def co_rated_pairs(
    centred: DataFrame, targets: DataFrame | None, user: str = "reviewer_id", item: str = "asin"
) -> DataFrame:
    """``target, neighbor, n_common, dot``: common raters and dot product of centred ratings.

    One row per target and other item with at least one common rater. ``targets=None``
    pairs every item with every other item.
    """
    p = _pairs(centred, targets, user, item)
    unit = F.col("scale").cast("double")
    scale = F.col("n_t").cast("double") * F.col("n_j").cast("double") * unit * unit
    return p.select("target", "neighbor", "n_common", (F.col("dot_e").cast("double") / scale).alias("dot"))


def item_similarity(
    centred: DataFrame,
    targets: DataFrame | None,
    user: str = "reviewer_id",
    item: str = "asin",
    min_common: int = 2,
) -> DataFrame:
    """``target, neighbor, n_common, similarity`` for positive neighbours.

    A neighbour j of t has j != t, at least ``min_common`` common raters and a centred
    cosine exactly above 0 (norms over all raters); an item with zero norm has none.
    """
    p = _pairs(centred, targets, user, item)
    keep = (F.col("n_common") >= min_common) & (F.col("dot_e") > 0) & (F.col("q_t") > 0) & (F.col("q_j") > 0)
    denom = F.sqrt("q_t") * F.sqrt("q_j")
    sim = F.least(F.col("dot_e").cast("double") / denom, F.lit(1.0))
    return p.where(keep).select("target", "neighbor", "n_common", sim.alias("similarity"))


# Ratings are predicted in groups of about this many similarities and this many ratings.
BLOCK_ROWS = 1_000_000
# Small inputs are cut into this many groups nevertheless.
LEAST_BLOCKS = 16
# Terms of the weighted means that are held at a time.
TERMS = 1_000_000


def predict_ratings(
    ratings: DataFrame,
    sims: DataFrame,
    user: str = "reviewer_id",
    item: str = "asin",
    min_neighbors: int = 2,
    stage=None,
) -> DataFrame:
    """``item, user, n_neighbors, rating``: predictions for users who did not rate the target.

    rating = sum sim(t, j) r(j, u) / sum sim(t, j) over the target's neighbours j that u
    rated (raw ratings), when there are at least ``min_neighbors`` of them. Every positive
    neighbour is used; there is no top-k cap.

    Targets and users are cut into blocks, and each block of targets meets each block of users in one group, which
    has all it needs for its predictions. ``stage(df, name)`` stores the similarities and returns the stored table.
    """
    stage = stage or (lambda df, name: df.checkpoint())
    sims = stage(sims.select("target", "neighbor", "similarity"), "similarities")
    n_sims, n_ratings = sims.count(), ratings.count()
    across, down = 1 + n_sims // BLOCK_ROWS, 1 + n_ratings // BLOCK_ROWS
    if n_sims < n_ratings:  # the smaller side is the one to copy
        down = max(down, LEAST_BLOCKS)
    else:
        across = max(across, LEAST_BLOCKS)
    block = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = sims.select(block("target", across).alias("_t"), every(down).alias("_u"), "target", F.col("neighbor").alias("item"), "similarity")
    right = ratings.select(every(across).alias("_t"), block(user, down).alias("_u"), F.col(user).alias("user"), F.col(item).alias("item"), "rating")
    met = left.unionByName(right, allowMissingColumns=True).repartition(across * down, "_t", "_u")
    kinds = [(item, sims.schema["target"].dataType), (user, ratings.schema[user].dataType), ("n_neighbors", T.LongType()), ("rating", T.DoubleType())]
    schema = T.StructType([T.StructField(*kind) for kind in kinds])
    return met.groupBy("_t", "_u").applyInArrow(_block_predictions(schema.names, min_neighbors), schema)


def _block_predictions(names: list[str], min_neighbors: int) -> Callable:
    """The function that predicts the ratings of one block of users for one block of targets."""

    def coded(values: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
        found = pa.concat_arrays(values.chunks).dictionary_encode("encode")
        return found.indices.to_numpy().astype(np.int64), found.dictionary

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        similar = pc.is_valid(rows["similarity"])
        sims, ratings = rows.filter(similar), rows.filter(pc.invert(similar))
        if not len(sims) or not len(ratings):
            return
        (target, targets), (neighbor, neighbors), (who, users) = coded(sims["target"]), coded(sims["item"]), coded(ratings["user"])
        # Similarities by neighbour, ratings by user.
        order = np.argsort(neighbor, kind="stable")
        target, weight = target[order], sims["similarity"].to_numpy()[order]
        first = np.searchsorted(neighbor[order], np.arange(len(neighbors) + 1))
        order = np.argsort(who, kind="stable")
        who, rating = who[order], ratings["rating"].to_numpy()[order]
        place = lambda among: pc.fill_null(pc.index_in(ratings["item"], among), -1).to_numpy()[order].astype(np.int64)
        rated, own = place(neighbors), place(targets)
        own[pc.is_null(ratings["user"]).to_numpy()[order]] = -1
        terms = np.where(rated >= 0, first[rated + 1] - first[rated], 0)
        begin = np.searchsorted(who, np.arange(len(users) + 1))
        before = np.concatenate([[0], np.cumsum(terms)])[begin]
        cuts = [0, *(np.flatnonzero(np.diff(before[:-1] // TERMS)) + 1).tolist(), len(users)]
        for start, end in zip(cuts, cuts[1:]):
            a, b = begin[start], begin[end]
            n = terms[a:b]
            row = (who[a:b] - start) * len(targets)
            at = np.arange(n.sum()) + np.repeat(first[rated[a:b]] - (np.cumsum(n) - n), n)
            cell, w = np.repeat(row, n) + target[at], weight[at]
            if (end - start) * len(targets) > 4 * len(cell):  # few of the cells have terms
                cells, cell = np.unique(cell, return_inverse=True)
            else:
                cells = np.arange((end - start) * len(targets))
            total, value = (np.bincount(cell, x, len(cells)) for x in (w, w * np.repeat(rating[a:b], n)))
            found = np.bincount(cell, minlength=len(cells))
            kept = (found >= max(1, min_neighbors)) & ~np.isin(cells, (row + own[a:b])[own[a:b] >= 0])
            of = cells[kept]
            columns = [targets.take(pa.array(of % len(targets))), users.take(pa.array(start + of // len(targets))), pa.array(found[kept]), pa.array(value[kept] / total[kept])]
            yield pa.record_batch(columns, names)

    return predict


def complete_ratings(
    ratings: DataFrame,
    targets: DataFrame | None,
    user: str = "reviewer_id",
    item: str = "asin",
    min_item: int = 25,
    min_user: int = 5,
    min_common: int = 2,
    min_neighbors: int = 2,
    keep_constant: bool = True,
    stage=None,
    scale: int | None = None,
) -> DataFrame:
    """``item, user, rating, is_predicted``: known and predicted ratings of the target items.

    ``ratings`` are latest ratings (``user, item, rating``). Known ratings of surviving
    targets pass through (``is_predicted = false``) even without neighbours; users who did
    not rate a target get a prediction when they rated enough of its neighbours.
    ``targets=None`` makes every surviving item a target. With ``keep_constant=False`` a
    target whose centred ratings are all 0 (constant ratings, or a single rater) yields no
    rows at all. ``stage(df, name)``, when given, stores the centred ratings (read by every
    later step) and the similarities, and returns the stored table. ``scale`` is the rating unit (see
    ``rating_scale``; any scale that makes every input rating whole is exact); by default it
    is taken from ``ratings``.
    """
    if scale is None:
        scale = rating_scale(ratings)
    filtered = support_filter(ratings.select(user, item, "rating"), user, item, min_item, min_user)
    centred = centre(filtered, user, item, scale)
    if stage is not None:
        centred = stage(centred, "centred")
        filtered = centred.select(item, user, "rating")
    if targets is None:
        chosen = None
        target_rows = centred
    else:
        chosen = surviving_targets(filtered, targets, item)
        target_rows = centred.join(chosen, item, "left_semi")
    if not keep_constant:
        target_rows = target_rows.where(F.col("q") > 0)
        chosen = target_rows.select(item).distinct()
    sims = item_similarity(centred, chosen, user, item, min_common)
    predicted = predict_ratings(filtered, sims, user, item, min_neighbors, stage)
    known = target_rows.select(item, user, "rating", F.lit(False).alias("is_predicted"))
    guessed = predicted.select(item, user, "rating", F.lit(True).alias("is_predicted"))
    return known.unionByName(guessed)


def top_predictions(
    completed: DataFrame,
    user: str = "reviewer_id",
    item: str = "asin",
    k: int = 5,
    places: int = 9,
) -> DataFrame:
    """``user, rank, item, rating``: per user, the ``k`` items with the highest predicted rating.

    Only predicted ratings (items the user has not rated) compete. Ratings equal to
    ``places`` decimals count as tied, so the order never depends on floating-point
    summation order, and ties go to the smaller item key. The window per user holds at
    most one row per target item.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    order = Window.partitionBy(user).orderBy(F.round(F.col("rating"), places).desc(), F.col(item).asc())
    ranked = completed.where(F.col("is_predicted")).withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select(user, "rank", item, "rating")


def holdout_errors(
    ratings: DataFrame,
    targets: DataFrame,
    user: str = "reviewer_id",
    item: str = "asin",
    fraction: float = 0.2,
    stage=None,
    scale: int | None = None,
) -> DataFrame:
    """``item, held_out, predicted, rmse, mae``: accuracy of completion on hidden ratings.

    The target ratings of reviewers whose sampling bucket is below ``round(fraction *
    10^6)`` are hidden (a fixed, hash-chosen share of reviewers, so the split is the same
    on every run). Ratings are completed from the rest, and each target's predictions are
    compared with its hidden ratings: ``held_out`` hidden ratings, ``predicted`` of them
    with a prediction, and the root mean squared and mean absolute error over those.
    """
    from statloom.functions.hashing import bucket_threshold, key_bucket

    target_ratings = ratings.join(targets.select(item).distinct(), item, "left_semi")
    held = target_ratings.where(key_bucket(user) < F.lit(bucket_threshold(fraction)))
    train = ratings.join(held.select(user, item), [user, item], "left_anti")
    done = complete_ratings(train, targets, user, item, stage=stage, scale=scale)
    preds = done.where(F.col("is_predicted")).select(item, user, F.col("rating").alias("_pred"))
    err = F.col("_pred") - F.col("rating")
    scored = held.select(item, user, "rating").join(preds, [item, user], "left")
    return scored.groupBy(item).agg(
        F.count(F.lit(1)).alias("held_out"),
        F.count("_pred").alias("predicted"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )


def fair_scores(
    ratings: DataFrame, user: str = "reviewer_id", item: str = "asin", penalty: float = 5.0, accuracy: float = 1e-7
) -> DataFrame:
    """``item, n, mean, adjusted``: each item's mean rating, and its mean corrected for how generous its users are.

    Each item has a value a and each user a value b, so that the squared errors of (overall mean + a + b), plus
    ``penalty`` times the sum of all squared values, are least; adjusted is the overall mean plus a. The users' values follow
    from the items', so only those are searched for, by conjugate gradients. A step takes two joins and two
    partial aggregates over the ratings. It ends when the equations' remaining error, over ``penalty``, bounds the error of
    all values together by ``accuracy``; ratings of more items or users do not need more steps as such.
    """
    total = ratings.agg(F.avg("rating")).first()[0]
    rows = ratings.select(F.col(item).alias("i"), F.col(user).alias("u"), (F.col("rating") - F.lit(total or 0.0)).alias("y"))
    counts = rows.groupBy("u").agg((F.count(F.lit(1)) + penalty).alias("k"), F.sum("y").alias("t")).checkpoint()
    rows = rows.join(counts, "u").checkpoint()
    # Right-hand side: what an item's ratings exceed the mean by, less the share that their users account for.
    items = rows.groupBy("i").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("y"), F.sum(F.col("y") - F.col("t") / F.col("k")).alias("r"))
    weight = F.col("n") + F.lit(penalty)
    state = items.select("i", "n", "y", F.lit(0.0).alias("a"), "r", (F.col("r") / weight).alias("p")).checkpoint()

    def size(df: DataFrame) -> tuple[float, float]:
        found = df.agg(F.sum(F.col("r") * F.col("r")), F.sum(F.col("r") * F.col("r") / weight)).first()
        return found[0] or 0.0, found[1] or 0.0

    error, slope = size(state)
    while error**0.5 > accuracy * penalty:
        of_user = rows.join(state.select("i", "p"), "i").groupBy("u").agg((F.sum("p") / F.first("k")).alias("b"))
        back = rows.join(of_user, "u").groupBy("i").agg(F.sum("b").alias("b"))
        moved = state.join(back, "i").withColumn("q", weight * F.col("p") - F.col("b")).checkpoint()
        step = slope / moved.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        moved = moved.select("i", "n", "y", (F.col("a") + step * F.col("p")).alias("a"), (F.col("r") - step * F.col("q")).alias("r"), "p")
        error, following = size(moved)
        state = moved.withColumn("p", F.col("r") / weight + F.lit(following / slope) * F.col("p")).checkpoint()
        slope = following
    return state.select(F.col("i").alias(item), "n", (F.col("y") / F.col("n") + F.lit(total)).alias("mean"), (F.col("a") + F.lit(total)).alias("adjusted"))
