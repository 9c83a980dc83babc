"""Streaming jobs over a folder of tables, run to completion with ``availableNow``.

Each job takes ``(spark, tables)``, streams one table of the folder, writes its sink and
checkpoint below the session's shared folder and returns the final sink contents. Pass a
``checkpoint`` folder of an earlier run (with the same sink folder) to resume it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statloom.functions.hashing import bucket_threshold, key_bucket
from statloom.operators import sampling
from statloom.operators import text as tx
from statloom.operators.sampling import hash_sample
from statloom.plans._io import log
from statloom.session import run_dir
from statloom.sources.sinks import read_batches, read_keyed, read_last_batch
from statloom.sources.tables import SCHEMAS, read_table
from statloom.sources.transactions import parse_transaction_lines
from statloom.streaming import queries as sq
from statloom.streaming import vocabulary as sv

DEFAULT_FRACTION = 0.01
WINDOW_DAYS = 7


# Files taken per micro-batch: a large backlog is worked off in bounded batches.
FILES_PER_BATCH = 1000


def _stream(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return sq.stream_table(
        spark, tables.rstrip("/"), SCHEMAS[name], max_files_per_trigger=FILES_PER_BATCH, glob=f"{name}.parquet"
    )


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _latest_result(spark: SparkSession, sink: str, schema) -> DataFrame:
    return read_last_batch(spark, sink, schema).drop("batch_id")


def stream_hash_sample(spark: SparkSession, tables: str, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Stream the transactions of sampled customers into a Parquet sink."""
    out = run_dir(spark, "stream_hash_sample")
    src = _stream(spark, tables, "transactions")
    _run(sq.hash_sample_stream(src, f"{out}/sink", f"{out}/checkpoint", "user_id", fraction))
    return spark.read.schema(SCHEMAS["transactions"]).parquet(f"{out}/sink")


def _moments_schema():
    return T.StructType(
        [
            T.StructField("n", T.LongType()),
            T.StructField("mean", T.DoubleType()),
            T.StructField("std", T.DoubleType()),
        ]
    )


def stream_sample_stats(spark: SparkSession, tables: str, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Running count, mean and population std of the sampled customers' amounts."""
    out = run_dir(spark, "stream_sample_stats")
    src = hash_sample(_stream(spark, tables, "transactions"), "user_id", fraction)
    _run(sq.running_moments_stream(src, "amount", f"{out}/sink", f"{out}/checkpoint"))
    return _latest_result(spark, f"{out}/sink", _moments_schema())


def stream_running_moments(spark: SparkSession, tables: str) -> DataFrame:
    """Running count, mean and population std of all transaction amounts."""
    out = run_dir(spark, "stream_running_moments")
    src = _stream(spark, tables, "transactions")
    _run(sq.running_moments_stream(src, "amount", f"{out}/sink", f"{out}/checkpoint"))
    return _latest_result(spark, f"{out}/sink", _moments_schema())


def stream_first_seen(spark: SparkSession, tables: str, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Each sampled customer's first transaction by (txn_time, txn_id), upserted by user_id."""
    out = run_dir(spark, "stream_first_seen")
    src = hash_sample(_stream(spark, tables, "transactions"), "user_id", fraction)
    src = src.select("user_id", "txn_id", "txn_time", "amount")
    _run(sq.keyed_upsert_stream(src, ["user_id"], ["txn_time", "txn_id"], f"{out}/sink", f"{out}/checkpoint", largest=False))
    schema = src.schema
    return read_keyed(spark, f"{out}/sink", schema, ["user_id"], ["txn_time", "txn_id"], largest=False)


def stream_sample_stats_first(spark: SparkSession, tables: str, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Running count, mean and population std of each sampled customer's first amount."""
    out = run_dir(spark, "stream_sample_stats_first")
    src = hash_sample(_stream(spark, tables, "transactions"), "user_id", fraction)
    _run(sq.first_row_moments_stream(src, "user_id", ["txn_time", "txn_id"], "amount", f"{out}/sink", f"{out}/checkpoint"))
    return sq.first_row_moments(spark, f"{out}/sink")


def stream_sliding_sample_stats(spark: SparkSession, tables: str, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Statistics of the sampled customers' amounts for every 7 days that start at a midnight UTC."""
    out = run_dir(spark, "stream_sliding_sample_stats")
    src = hash_sample(_stream(spark, tables, "transactions"), "user_id", fraction)
    _run(sq.daily_parts_stream(src, "user_id", "txn_time", "amount", out, f"{out}/checkpoint"))
    return sq.sliding_moments(spark, out, WINDOW_DAYS)


def stream_latest_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Latest non-null rating per reviewer and product, upserted as reviews stream in."""
    out = run_dir(spark, "stream_latest_ratings")
    src = _stream(spark, tables, "reviews").where(F.col("overall").isNotNull())
    src = src.select("reviewer_id", "asin", F.col("overall").alias("rating"), "review_time", "review_id")
    keys, order = ["reviewer_id", "asin"], ["review_time", "review_id"]
    _run(sq.keyed_upsert_stream(src, keys, order, f"{out}/sink", f"{out}/checkpoint", largest=True))
    return read_keyed(spark, f"{out}/sink", src.schema, keys, order, largest=True)


def stream_review_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Raw JSON review lines parsed as they arrive; malformed lines quarantined."""
    out = run_dir(spark, "stream_review_ingest")
    src = _stream(spark, tables, "review_lines")
    _run(sq.review_ingest_stream(src, f"{out}/reviews", f"{out}/quarantine", f"{out}/checkpoint"))
    return ingested_reviews(spark, f"{out}/reviews", f"{out}/quarantine")


def ingested_reviews(spark: SparkSession, reviews_sink: str, quarantine_sink: str) -> DataFrame:
    """Typed reviews plus quarantined lines (all six fields NULL), one row per line."""
    good = read_batches(spark, reviews_sink, sq.REVIEW_FIELDS).drop("batch_id")
    bad = read_batches(spark, quarantine_sink, sq.LINE_FIELDS).drop("batch_id")
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in sq.REVIEW_FIELDS.fields[1:]]
    bad = bad.select("line_id", *nulls)
    return good.withColumn("malformed", F.lit(False)).unionByName(bad.withColumn("malformed", F.lit(True)))


def stream_csv_sample_stats(spark: SparkSession, tables: str, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Hashed sampler over raw CSV lines read once as a stream; bad lines counted and skipped."""
    out = run_dir(spark, "stream_csv_sample_stats")
    parsed = parse_transaction_lines(_stream(spark, tables, "txn_lines"), "line", "line_no")
    kept = (~F.col("bad")) & (key_bucket("user_id") < F.lit(bucket_threshold(fraction)))
    src = parsed.select(F.when(kept, F.col("amount")).alias("amount"), "bad")
    extra = [F.count_if(F.col("bad")).alias("bad_lines")]
    _run(sq.running_moments_stream(src, "amount", f"{out}/sink", f"{out}/checkpoint", extra=extra))
    schema = T.StructType(_moments_schema().fields + [T.StructField("bad_lines", T.LongType())])
    result = _latest_result(spark, f"{out}/sink", schema)
    row = result.first()
    if row is not None:
        log.info("stream_csv_sample_stats: %d bad lines skipped", row["bad_lines"])
    return result.select("n", "mean", "std")


def stream_hash_sample_daily(spark: SparkSession, tables: str, fraction: float = 0.02) -> DataFrame:
    """Per UTC day, the day's amount moments beside the hashed sample's, kept up to date as
    transactions stream in; a late row updates its own day whenever it arrives.

    The running aggregate keeps one state row per day, so no watermark is needed and no row
    is ever dropped for being late.
    """
    out = run_dir(spark, "stream_hash_sample_daily")
    src = _stream(spark, tables, "transactions")
    daily = sampling.sample_by_period(src, utc_day(spark, "txn_time"), "user_id", "amount", fraction, count_keys=False)
    daily = daily.withColumnRenamed("period", "day")
    _run(sq.keyed_aggregate_stream(daily, ["day"], f"{out}/sink", f"{out}/checkpoint"))
    schema = T.StructType(list(daily.schema.fields) + [T.StructField("_batch", T.LongType())])
    return read_keyed(spark, f"{out}/sink", schema, ["day"], ["_batch"], largest=True).drop("_batch")


def utc_day(spark: SparkSession, column: str):
    """The UTC calendar day of a timestamp column, whatever the session's time zone."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    return F.to_date(F.to_utc_timestamp(column, zone))


def stream_letter_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per letter: number, mean and population std of per-document letter counts (zero fill a
    to z), kept up to date as keyed texts stream in.

    Each document's histogram is computed inside its row, so only the per-letter sums are
    state: one row per letter, bounded by the alphabet.
    """
    out = run_dir(spark, "stream_letter_stats")
    src = _stream(spark, tables, "text_records")
    stats = tx.count_stats(tx.letter_counts(src, "doc_id", "text", tx.FULL_FILL), ["letter"])
    _run(sq.keyed_aggregate_stream(stats, ["letter"], f"{out}/sink", f"{out}/checkpoint"))
    schema = T.StructType(list(stats.schema.fields) + [T.StructField("_batch", T.LongType())])
    return read_keyed(spark, f"{out}/sink", schema, ["letter"], ["_batch"], largest=True).drop("_batch")


def stream_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each lower-cased white-space word, kept up to date as keyed texts
    stream in. The state is one count per distinct word, spread over the shuffle
    partitions; each micro-batch is combined map-side before it reaches the state."""
    out = run_dir(spark, "stream_word_count")
    counts = tx.word_count(_stream(spark, tables, "text_records"), "text")
    _run(sq.keyed_aggregate_stream(counts, ["word"], f"{out}/sink", f"{out}/checkpoint"))
    schema = T.StructType(list(counts.schema.fields) + [T.StructField("_batch", T.LongType())])
    return read_keyed(spark, f"{out}/sink", schema, ["word"], ["_batch"], largest=True).drop("_batch")


def stream_vocabulary(spark: SparkSession, tables: str, k: int = 1000) -> DataFrame:
    """The k most frequent review tokens with their rank, kept up to date as reviews stream in.

    The stream holds a fixed number of tokens, however many distinct ones come by.
    """
    out = run_dir(spark, "stream_vocabulary")
    columns = ["review_text", F.col("_metadata.file_path").alias("file")]
    src = _stream(spark, tables, "reviews").select(*columns)
    _run(sv.vocabulary_stream(src, "review_text", "file", out, f"{out}/checkpoint"))
    return sv.stream_vocabulary_table(spark, out, read_table(spark, tables, "reviews").select(*columns), "review_text", "file", k)
