"""Transaction jobs: moments, key sampling, CSV ingest and de-duplication.

Sampling is by customer (``user_id``, exact string): a sampled customer contributes all of
its rows (or, in the first-row variant, its first transaction).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators import moments as mom
from statloom.operators import sampling as smp
from statloom.plans._io import log, output, store, store_parsed, table
from statloom.sources.transactions import parse_transaction_lines

DEFAULT_FRACTION = 0.01
SWEEP_FRACTIONS = (0.02, 0.005)  # the two sampling rates of the sampler comparison
SPREAD_SEEDS = tuple(range(1, 33))  # hash seeds for the sampler-spread report


def _txn(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "transactions")


def moments(spark: SparkSession, tables: str) -> DataFrame:
    """Count, mean and population std of all non-null amounts (resent copies count)."""
    return mom.moments(_txn(spark, tables), "amount")


def per_user_moments(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer: count, mean and population std of non-null amounts."""
    return mom.moments(_txn(spark, tables), "amount", by=["user_id"])


def standardize_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Z-score of every amount within its customer (population std); copies stay."""
    df = _txn(spark, tables).select("txn_id", "user_id", "amount")
    return mom.standardize(df, "amount", ["user_id"]).select("txn_id", "user_id", "amount", "z")


def distinct_keys(spark: SparkSession, tables: str) -> DataFrame:
    """The distinct customers with their row counts and distinct transaction counts."""
    return smp.distinct_keys(_txn(spark, tables), "user_id", "txn_id")


def key_buckets(spark: SparkSession, tables: str) -> DataFrame:
    """The stable sampling bucket and 60-bit hash of every distinct customer."""
    return smp.key_buckets(_txn(spark, tables), "user_id")


def sample_keys(spark: SparkSession, tables: str, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Exactly floor(fraction * customers) customers, by smallest (h60, user_id)."""
    return smp.sample_keys(_txn(spark, tables), "user_id", fraction)


def hash_sample(spark: SparkSession, tables: str, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Every transaction of the customers whose bucket is below the rate's threshold."""
    return smp.hash_sample(_txn(spark, tables), "user_id", fraction)


def first_per_key(spark: SparkSession, tables: str) -> DataFrame:
    """Each customer's first transaction by (txn_time, txn_id)."""
    df = _txn(spark, tables)
    return smp.first_per_key(df, "user_id", ("txn_time", "txn_id")).select(
        "user_id", "txn_id", "txn_time", "amount"
    )


def exact_sample_stats(spark: SparkSession, tables: str, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Two-pass sampler: exact share of customers, then moments of all their amounts."""
    return smp.exact_sample_stats(_txn(spark, tables), "user_id", "amount", fraction)


def hash_sample_stats(spark: SparkSession, tables: str, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """One-pass hashed sampler over all rows of the sampled customers."""
    return smp.hash_sample_stats(_txn(spark, tables), "user_id", "amount", fraction, rows="all")


def hash_sample_stats_first(spark: SparkSession, tables: str, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Hashed sampler using only each sampled customer's first transaction."""
    return smp.hash_sample_stats(
        _txn(spark, tables), "user_id", "amount", fraction, rows="first", order=("txn_time", "txn_id")
    )


def sampler_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Both samplers at rates 0.02 and 0.005: one statistics row per sampler and rate."""
    return smp.sampler_stats(_txn(spark, tables), SWEEP_FRACTIONS, "user_id", "amount")


def sampler_error(spark: SparkSession, tables: str) -> DataFrame:
    """Both samplers at rates 0.02 and 0.005 beside the whole-table moments: how far each strays."""
    return smp.sampler_error(_txn(spark, tables), SWEEP_FRACTIONS, "user_id", "amount")


def sample_stats_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """The hashed sampler at rates 0.02 and 0.005 with 95 % confidence intervals of its mean and std."""
    return smp.sample_intervals(_txn(spark, tables), SWEEP_FRACTIONS, "user_id", "amount")


def hash_sampler_spread(spark: SparkSession, tables: str) -> DataFrame:
    """The hashed sampler at rates 0.02 and 0.005 under 32 hash seeds: how far its mean and
    std move with the seed, beside the whole-table mean and std."""
    return smp.sampler_spread(_txn(spark, tables), SWEEP_FRACTIONS, SPREAD_SEEDS, "user_id", "amount")


def hash_sample_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day of transaction time: the day's amount moments beside the hashed sample's
    at rate 0.02, to see whether the sample tracks the daily series."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    day = F.to_date(F.to_utc_timestamp("txn_time", zone)).alias("day")
    daily = smp.sample_by_period(_txn(spark, tables), day, "user_id", "amount", SWEEP_FRACTIONS[0])
    return daily.withColumnRenamed("period", "day")


def dedupe_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """One row per txn_id (resent copies are identical), written as the clean table."""
    clean = _txn(spark, tables).dropDuplicates(["txn_id"])
    return store(clean, output(spark, "dedupe_transactions"), "transactions")


def parsed_txn_lines(spark: SparkSession, tables: str) -> DataFrame:
    """``txn_lines`` parsed: line_no, seq, day, user_id, amount, bad."""
    return parse_transaction_lines(table(spark, tables, "txn_lines"), "line", "line_no")


def ingest_transaction_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Parse raw CSV lines, write typed good rows and a quarantine of bad lines.

    Returns one row per input line (bad lines flagged with NULL fields) and logs the good
    and bad counts.
    """
    folder = output(spark, "ingest_transaction_csv")
    stored = store_parsed(table(spark, tables, "txn_lines"), parse_transaction_lines, "line_no", "bad", folder)
    store(stored.where(~F.col("bad")).drop("bad"), folder, "transactions")
    counts = stored.groupBy().agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("bad")).alias("bad")
    ).first()
    log.info("ingest_transaction_csv: %d good lines, %d bad lines", counts["lines"] - counts["bad"], counts["bad"])
    return stored


def csv_sample_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Both samplers at rates 0.02 and 0.005 over the good lines of the CSV export.

    Bad lines are counted and set aside as a quarantine table first.
    """
    folder = output(spark, "csv_sample_stats")
    parsed = store_parsed(table(spark, tables, "txn_lines"), parse_transaction_lines, "line_no", "bad", folder)
    log.info("csv_sample_stats: %d bad lines set aside", parsed.where(F.col("bad")).count())
    good = parsed.where(~F.col("bad"))
    return smp.sampler_stats(good, SWEEP_FRACTIONS, "user_id", "amount")
