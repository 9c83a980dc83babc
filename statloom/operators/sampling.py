"""Key-level sampling: every row of a sampled key is kept, or none.

Two samplers:

* **exact**: exactly ``floor(fraction * distinct keys)`` keys, the ones with the smallest
  ``(h60, key)``. The k-th smallest key is found from a histogram of 20-bit hash prefixes
  (at most 2^20 rows whatever the data size), so no step sorts all keys in one task; the
  sample is then a plain filter ``(h60, key) <= boundary``.
* **hashed**: keys whose bucket ``h60 mod 1,000,000`` is below ``round(fraction * 10^6)``.
  It needs no knowledge of the key population, so it works on streams too.

Both orders are fixed by the key's MD5, so samples nest as the fraction grows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.hashing import BUCKETS, bucket_threshold, h60, key_bucket
from statloom.operators.moments import merge_moments, moments
from statloom.sources.sinks import pick_per_key

PREFIX_BITS = 20


def key_buckets(df: DataFrame, key: str = "user_id") -> DataFrame:
    """``key, bucket, h60`` for every distinct key."""
    keys = df.select(key).distinct()
    return keys.select(F.col(key), key_bucket(key).alias("bucket"), h60(key).alias("h60"))


def distinct_keys(df: DataFrame, key: str = "user_id", row_id: str = "txn_id") -> DataFrame:
    """``key, n_rows, txns``: rows per key (copies included) and distinct ``row_id`` values."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct(row_id).alias("txns")
    )


def _validate(fraction: float) -> float:
    fraction = float(fraction)
    if not 0.0 < fraction <= 1.0:
        raise ValueError(f"sampling fraction must lie in (0, 1], got {fraction}")
    return fraction


def sample_size(n_keys: int, fraction: float) -> int:
    """floor(fraction * n_keys), the exact sampler's number of keys."""
    # In decimal, as the fraction is written: 0.29 of 100 keys is 29, though 0.29 * 100 is less in binary.
    return math.floor(Decimal(str(_validate(fraction))) * n_keys)


@dataclass
class KeySample:
    """What the samplers need to know about a table's keys at one rate."""

    fraction: float
    size: int  # keys of the exact sample
    last: tuple | None  # (h60, key) of its last key; None if it is empty
    hashed: int  # keys of the hashed sample


def key_samples(df: DataFrame, key: str, fractions: Sequence[float]) -> list[KeySample]:
    """Both samples of the keys at each rate, from a single pass over the distinct keys. A NULL is no key.

    Keys are counted per 20-bit hash prefix; a cumulative sum over the (bounded) prefix
    histogram locates the prefix that holds the k-th key, and only the keys of such prefixes are
    ranked. MD5 spreads keys evenly over prefixes, so that last step touches about
    ``keys / 2^20`` keys for each rate.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct().select(F.col(key), h60(key).alias("h60"))
    keys = keys.withColumn("_prefix", F.shiftright(F.col("h60"), 60 - PREFIX_BITS)).persist()
    below = [F.count_if(F.col("h60") % F.lit(BUCKETS) < F.lit(bucket_threshold(f))).alias(f"_h{i}") for i, f in enumerate(fractions)]
    cum = F.sum("_c").over(Window.orderBy("_prefix").rowsBetween(Window.unboundedPreceding, 0))
    hist = keys.groupBy("_prefix").agg(F.count(F.lit(1)).alias("_c"), *below).withColumn("_cum", cum).persist()
    try:
        total = hist.agg(F.sum("_c").alias("_c"), *(F.sum(f"_h{i}").alias(f"_h{i}") for i in range(len(fractions)))).first()
        sizes = [sample_size(total["_c"] or 0, f) for f in fractions]
        holding = [F.min(F.when(F.col("_cum") >= k, F.struct("_prefix", "_c", "_cum"))).alias(f"k{i}") for i, k in enumerate(sizes)]
        held = hist.agg(*holding).first()
        places = [(h["_prefix"], k - h["_cum"] + h["_c"]) if k else None for k, h in zip(sizes, held, strict=True)]
        ranked = keys.where(F.col("_prefix").isin([p[0] for p in places if p])).withColumn(
            "_r", F.row_number().over(Window.partitionBy("_prefix").orderBy("h60", key))
        )
        wanted = F.struct("_prefix", "_r").isin([F.struct(F.lit(p).cast("long"), F.lit(r).cast("int")) for p, r in filter(None, places)])
        last = {(r["_prefix"], r["_r"]): (r["h60"], r[key]) for r in ranked.where(wanted).collect()} if any(places) else {}
        return [KeySample(f, k, last.get(p), total[f"_h{i}"] or 0) for i, (f, k, p) in enumerate(zip(fractions, sizes, places, strict=True))]
    finally:
        keys.unpersist()
        hist.unpersist()


def _at_or_below(key: str, boundary: tuple | None) -> Column:
    if boundary is None:
        return F.lit(False)
    b_hash, b_key = boundary
    hk = h60(key)
    return (hk < F.lit(b_hash)) | ((hk == F.lit(b_hash)) & (F.col(key) <= F.lit(b_key)))


def sample_keys(df: DataFrame, key: str = "user_id", fraction: float = 0.01) -> DataFrame:
    """``key, h60`` of the exact sample: floor(fraction * keys) keys by smallest (h60, key)."""
    (sample,) = key_samples(df, key, [fraction])
    return df.where(_at_or_below(key, sample.last)).select(key).distinct().select(F.col(key), h60(key).alias("h60"))


def exact_sample(df: DataFrame, key: str = "user_id", fraction: float = 0.01) -> tuple[int, DataFrame]:
    """``(k, rows)``: the number of sampled keys and every row of them."""
    (sample,) = key_samples(df, key, [fraction])
    return sample.size, df.where(_at_or_below(key, sample.last))


def rows_for_keys(df: DataFrame, keys: DataFrame, key: str = "user_id") -> DataFrame:
    """Every row of ``df`` whose ``key`` appears in ``keys`` (a semi join; rows are not repeated).

    Adaptive execution broadcasts the key table when it is small; otherwise both sides are
    shuffled by key and a hot key's partition is split, which it can only do because the key
    table is not the result of a grouping by the same key.
    """
    return df.join(keys.select(key), key, "left_semi").select(*df.columns)


def hash_sample(df: DataFrame, key: str = "user_id", fraction: float = 0.01) -> DataFrame:
    """Every row whose key's bucket is below round(fraction * 1,000,000); no shuffle."""
    return df.where(key_bucket(key) < F.lit(bucket_threshold(fraction)))


def first_per_key(
    df: DataFrame, key: str = "user_id", order: Sequence[str] = ("txn_time", "txn_id")
) -> DataFrame:
    """One row per key: the row with the smallest ``order`` (copies of it are identical)."""
    return pick_per_key(df, [key], list(order), largest=False).select(*df.columns)


def _stats(rows: DataFrame, value: str) -> DataFrame:
    return moments(rows, value)


def exact_sample_stats(
    df: DataFrame, key: str = "user_id", value: str = "amount", fraction: float = 0.01
) -> DataFrame:
    """``keys, n, mean, std`` over every row of the exact sample with a non-null value."""
    k, rows = exact_sample(df, key, fraction)
    return _stats(rows, value).select(F.lit(k).cast("bigint").alias("keys"), "n", "mean", "std")


def hash_sample_stats(
    df: DataFrame,
    key: str = "user_id",
    value: str = "amount",
    fraction: float = 0.01,
    rows: str = "all",
    order: Sequence[str] = ("txn_time", "txn_id"),
) -> DataFrame:
    """``keys, n, mean, std`` over the hashed sample.

    ``rows="all"`` uses every row of a sampled key; ``rows="first"`` only each key's first
    row by ``order`` (a NULL value in that row adds nothing to ``n``). ``keys`` counts the
    sampled keys that occur.
    """
    sampled = hash_sample(df, key, fraction)
    if rows == "first":
        sampled = first_per_key(sampled, key, order)
    elif rows != "all":
        raise ValueError("rows must be 'all' or 'first'")
    v = F.col(value)
    return sampled.agg(
        F.countDistinct(key).alias("keys"),
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_pop(v).alias("std"),
    )


def sample_by_period(
    df: DataFrame,
    period: Column,
    key: str = "user_id",
    value: str = "amount",
    fraction: float = 0.01,
    count_keys: bool = True,
) -> DataFrame:
    """``period, n, mean, std, sample_keys, sample_n, sample_mean, sample_std`` per period.

    The whole period's count, mean and population std of ``value`` beside those of the
    hashed sample's rows (keys whose bucket is below the threshold), and the number of
    sampled keys seen in the period. One partial aggregate per period; the sample is a
    condition inside it, so the table is read once. ``count_keys=False`` leaves out
    ``sample_keys`` (a distinct count, which streaming aggregates do not support).
    """
    sampled = key_bucket(key) < F.lit(bucket_threshold(fraction))
    v = F.col(value)
    sv = F.when(sampled, v)
    keys = [F.count_distinct(F.when(sampled, F.col(key))).alias("sample_keys")] if count_keys else []
    return df.groupBy(period.alias("period")).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_pop(v).alias("std"),
        *keys,
        F.count(sv).alias("sample_n"),
        F.avg(sv).alias("sample_mean"),
        F.stddev_pop(sv).alias("sample_std"),
    )


def sampler_stats(
    df: DataFrame,
    fractions: Sequence[float] = (0.02, 0.005),
    key: str = "user_id",
    value: str = "amount",
) -> DataFrame:
    """``sampler, fraction, keys, n, mean, std``: both samplers at each fraction, from one pass over the keys and one over the rows."""
    v, sums, rows = F.col(value), [], []
    for sample in key_samples(df, key, fractions):
        hashed = key_bucket(key) < F.lit(bucket_threshold(sample.fraction))
        for name, keys, chosen in (("exact", sample.size, _at_or_below(key, sample.last)), ("hash", sample.hashed, hashed)):
            own, i = F.when(chosen, v), len(rows)
            sums += [F.count(own).alias(f"n{i}"), F.avg(own).alias(f"mean{i}"), F.stddev_pop(own).alias(f"std{i}")]
            head = F.lit(name).alias("sampler"), F.lit(float(sample.fraction)).alias("fraction"), F.lit(keys).cast("bigint").alias("keys")
            rows.append(F.struct(*head, F.col(f"n{i}").alias("n"), F.col(f"mean{i}").alias("mean"), F.col(f"std{i}").alias("std")))
    return df.agg(*sums).select(F.inline(F.array(*rows)))


def sampler_error(
    df: DataFrame,
    fractions: Sequence[float] = (0.02, 0.005),
    key: str = "user_id",
    value: str = "amount",
) -> DataFrame:
    """``sampler_stats`` beside the whole-table moments, with each sampler's error.

    Adds ``pop_n, pop_mean, pop_std`` (all non-null values) and ``mean_error = mean -
    pop_mean``, ``std_error = std - pop_std``. The whole-table moments are one aggregate
    row, attached as literals.
    """
    pop = moments(df, value).first()
    pop_mean = F.lit(pop["mean"]).cast("double")
    pop_std = F.lit(pop["std"]).cast("double")
    return sampler_stats(df, fractions, key, value).select(
        "*",
        F.lit(pop["n"]).cast("bigint").alias("pop_n"),
        pop_mean.alias("pop_mean"),
        pop_std.alias("pop_std"),
        (F.col("mean") - pop_mean).alias("mean_error"),
        (F.col("std") - pop_std).alias("std_error"),
    )


def seeded_sample_stats(
    df: DataFrame,
    key: str = "user_id",
    value: str = "amount",
    fractions: Sequence[float] = (0.01,),
    seeds: Sequence[int] = tuple(range(1, 33)),
) -> DataFrame:
    """``fraction, seed, keys, n, mean, std``: the hashed sampler under each rate and seed.

    A seed changes which keys fall below the threshold (the key is hashed as
    ``"<seed>:<key>"``), not the rate. One pass for all rates and seeds: every key's
    ``(n, mean, std)`` is a partial aggregate (a hot key is combined inside each task before
    the shuffle), its bucket under each seed is computed once, the key summary is sent to
    every (rate, seed) that samples it, and the summaries are pooled per (rate, seed) with
    their between-key variance. A (rate, seed) that samples no key has no row.
    """
    v = F.col(value)
    per_key = df.groupBy(key).agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("std"))
    per_key = per_key.select("n", "mean", "std", *[key_bucket(key, s).alias(f"_b{i}") for i, s in enumerate(seeds)])
    picks = [
        F.when(F.col(f"_b{i}") < F.lit(bucket_threshold(f)), F.struct(F.lit(float(f)).alias("fraction"), F.lit(int(s)).alias("seed")))
        for i, s in enumerate(seeds)
        for f in fractions
    ]
    chosen = per_key.select(F.inline(F.array_compact(F.array(*picks))), "n", "mean", "std")
    keys = chosen.groupBy("fraction", "seed").agg(F.count(F.lit(1)).alias("keys"))
    pooled = merge_moments(chosen, ["fraction", "seed"])
    return keys.join(pooled, ["fraction", "seed"]).select("fraction", "seed", "keys", "n", "mean", "std")


def sampler_spread(
    df: DataFrame,
    fractions: Sequence[float] = (0.02, 0.005),
    seeds: Sequence[int] = tuple(range(1, 33)),
    key: str = "user_id",
    value: str = "amount",
) -> DataFrame:
    """How much the hashed sampler's estimates move with the hash seed, per rate.

    ``fraction, seeds, empty, mean_avg, mean_sd, mean_min, mean_max, std_avg, std_sd,
    pop_mean, pop_std``: over the seeds, the average, population std, minimum and maximum of
    the sampled mean and the average and population std of the sampled std; ``empty``
    counts seeds whose sample has no non-null value. The whole-table moments are one
    aggregate row attached as literals.
    """
    pop = moments(df, value).first()
    rates = df.sparkSession.createDataFrame([(float(f),) for f in fractions], "fraction double")
    per_seed = seeded_sample_stats(df, key, value, fractions, seeds)
    m, s = F.col("mean"), F.col("std")
    spread = per_seed.groupBy("fraction").agg(
        F.count(m).alias("_live"),
        F.avg(m).alias("mean_avg"),
        F.stddev_pop(m).alias("mean_sd"),
        F.min(m).alias("mean_min"),
        F.max(m).alias("mean_max"),
        F.avg(s).alias("std_avg"),
        F.stddev_pop(s).alias("std_sd"),
    )
    return rates.join(spread, "fraction", "left").select(
        "fraction",
        F.lit(len(seeds)).alias("seeds"),
        (F.lit(len(seeds)) - F.coalesce(F.col("_live"), F.lit(0))).cast("bigint").alias("empty"),
        "mean_avg", "mean_sd", "mean_min", "mean_max", "std_avg", "std_sd",
        F.lit(pop["mean"]).cast("double").alias("pop_mean"),
        F.lit(pop["std"]).cast("double").alias("pop_std"),
    )


RESAMPLES = 1000
# About so many weights are drawn in one task.
TASK_DRAWS = 100_000


def poisson_weight(uniform: Column) -> Column:
    """The Poisson(1) weight at a place in [0, 1): the smallest k whose cumulative probability exceeds it."""
    weight, total = F.lit(0), 0.0
    for k in range(19):
        total += math.exp(-1) / math.factorial(k)
        # A sum without conditions, since Spark then computes the place only once.
        weight += (uniform >= F.lit(total)).cast("int")
    return weight


def sample_intervals(
    df: DataFrame,
    fractions: Sequence[float] = (0.02, 0.005),
    key: str = "user_id",
    value: str = "amount",
    resamples: int = RESAMPLES,
    level: float = 0.95,
) -> DataFrame:
    """``fraction, keys, n, resamples, mean, mean_low, mean_high, std, std_low, std_high`` of the hashed sample.

    The intervals come from resampling whole keys: in resample b every row of a key has the weight
    that the hash of ``"<b>:<key>"`` draws from the Poisson distribution with mean 1, so they do not depend on
    how rows are partitioned. Rows are summed up per key first; each key then adds its weighted sums to every
    resample, and these are added up within each task before they are shuffled. Keys are dealt out for that by their number,
    since all of their few bytes would go to one task. Ends are order statistics of the
    resamples that have any weight. An empty sample has n = 0 and NULL statistics.
    """
    v = F.col(value).cast("double")
    widest = max(fractions)
    # One partial aggregate; values are taken from a common centre, so that squares stay small.
    mean, n_keys = hash_sample(df, key, widest).agg(F.avg(v), F.approx_count_distinct(key)).first()
    centre = F.lit(mean or 0.0)
    per_key = hash_sample(df, key, widest).groupBy(key).agg(
        F.count(v).alias("c"), F.coalesce(F.sum(v - centre), F.lit(0.0)).alias("s"), F.coalesce(F.sum((v - centre) * (v - centre)), F.lit(0.0)).alias("q")
    )
    per_key = per_key.repartition(1 + n_keys * resamples // TASK_DRAWS, key)
    rates = F.array(*(F.when(key_bucket(key) < F.lit(bucket_threshold(f)), F.lit(float(f))) for f in fractions))
    place = h60(F.concat(F.col("b").cast("string"), F.lit(":"), F.col(key).cast("string"))) / F.lit(float(1 << 60))
    # Resample 0 is the sample itself.
    weight = F.when(F.col("b") == 0, 1).otherwise(F.col("w")).alias("w")
    drawn = per_key.withColumn("rates", F.array_compact(rates)).withColumn("b", F.explode(F.sequence(F.lit(0), F.lit(resamples))))
    drawn = drawn.withColumn("w", poisson_weight(place)).select(F.explode("rates").alias("fraction"), "b", weight, "c", "s", "q")
    sums = drawn.groupBy("fraction", "b").agg(F.count("*").alias("keys"), *(F.sum(F.col("w") * F.col(c)).alias(c) for c in ("c", "s", "q")))
    shift = F.try_divide(F.col("s"), F.col("c"))
    spread = F.sqrt(F.greatest(F.try_divide(F.col("q"), F.col("c")) - shift * shift, F.lit(0.0)))
    each = sums.select("fraction", "b", "keys", F.col("c").cast("long").alias("n"), (shift + centre).alias("mean"), spread.alias("std"))
    again = (F.col("b") > 0) & (F.col("n") > 0)
    own = lambda c: F.max(F.when(F.col("b") == 0, F.col(c)))
    draws = lambda c: F.sort_array(F.collect_list(F.when(again, F.col(c))))
    grouped = each.groupBy("fraction").agg(
        own("keys").alias("keys"), own("n").alias("n"), F.count_if(again).alias("resamples"),
        own("mean").alias("mean"), draws("mean").alias("means"), own("std").alias("std"), draws("std").alias("stds"),
    )
    tail = Decimal(str(level))

    def end(c: str, share: Decimal) -> Column:
        # The ceil(share * resamples)-th smallest, in whole numbers.
        top, bottom = share.as_integer_ratio()
        at = F.floor((F.col("resamples") * top + (bottom - 1)) / bottom).cast("int")
        return F.when(F.col("resamples") > 0, F.get(c, at - 1))

    low, high = (1 - tail) / 2, (1 + tail) / 2
    none = df.sparkSession.createDataFrame([(float(f),) for f in fractions], "fraction double")
    return none.join(grouped, "fraction", "left").select(
        "fraction", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("keys", "n", "resamples")),
        "mean", end("means", low).alias("mean_low"), end("means", high).alias("mean_high"),
        "std", end("stds", low).alias("std_low"), end("stds", high).alias("std_high"),
    )
