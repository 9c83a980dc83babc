"""Streams over several micro-batches, stopped and restarted, equal the batch jobs."""

import os
import tempfile

import brute
import pyarrow.parquet as pq
import pytest
from compare import DATA, assert_keyed
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statloom.operators import recommend as rec
from statloom.operators import sampling as smp
from statloom.plans import transactions
from statloom.sources.sinks import append_batch, compact_keyed, read_batches, read_keyed, read_last_batch
from statloom.sources.tables import SCHEMAS
from statloom.streaming import jobs
from statloom.streaming import queries as sq


@pytest.fixture(params=["sf0.01", "odd"])
def src_tables(request):
    """Tables streamed by the tests: a regular scale and the odd copy (NULLs, repeats)."""
    return os.path.join(DATA, request.param)


PARTS = 4


def split_table(name, folder, tables):
    """Write the table as PARTS files in arrival order; return a function adding them."""
    t = pq.read_table(f"{tables}/{name}.parquet")
    size = (t.num_rows + PARTS - 1) // PARTS
    chunks = [t.slice(i * size, size) for i in range(PARTS)]

    def add(first, last):
        for i in range(first, last):
            pq.write_table(chunks[i], f"{folder}/part-{i:03d}.parquet")

    return add


def run_in_two_halves(spark, name, start, tables):
    """Stream ``name`` one file per batch: half, stop, then the rest after a restart."""
    work = tempfile.mkdtemp(prefix="statloom-stream-")
    src = os.path.join(work, "src")
    os.makedirs(src)
    add = split_table(name, src, tables)
    add(0, PARTS // 2)
    start(sq.stream_table(spark, src, SCHEMAS[name], max_files_per_trigger=1), work).awaitTermination()
    add(PARTS // 2, PARTS)
    start(sq.stream_table(spark, src, SCHEMAS[name], max_files_per_trigger=1), work).awaitTermination()
    return work


def test_hash_sample_stream(spark, src_tables):
    fraction = 0.2
    work = run_in_two_halves(
        spark, "transactions",
        lambda s, w: sq.hash_sample_stream(s, f"{w}/sink", f"{w}/ckpt", "user_id", fraction),
        src_tables,
    )
    got = sorted(map(tuple, spark.read.parquet(f"{work}/sink").select("txn_id", "user_id", "amount").collect()), key=str)
    batch = smp.hash_sample(spark.read.parquet(f"{src_tables}/transactions.parquet"), "user_id", fraction)
    want = sorted(map(tuple, batch.select("txn_id", "user_id", "amount").collect()), key=str)
    assert got == want


@pytest.mark.parametrize("fraction", [0.2, None])
def test_running_moments_stream(spark, fraction, src_tables):
    def start(s, w):
        src = s if fraction is None else smp.hash_sample(s, "user_id", fraction)
        return sq.running_moments_stream(src, "amount", f"{w}/sink", f"{w}/ckpt")

    work = run_in_two_halves(spark, "transactions", start, src_tables)
    rows = read_batches(spark, f"{work}/sink", jobs._moments_schema())
    assert rows.select("batch_id").distinct().count() == PARTS
    last = rows.orderBy(F.col("batch_id").desc()).first()
    if fraction is None:
        (want,) = transactions.moments(spark, src_tables).collect()
    else:
        (want,) = transactions.hash_sample_stats(spark, src_tables, fraction).select("n", "mean", "std").collect()
    assert_keyed({0: (last["n"], last["mean"], last["std"])}, {0: tuple(want)}, "running moments")


def test_first_row_moments_stream(spark, src_tables):
    """Transactions out of time order, over a restart, give the batch job's statistics."""

    def start(s, w):
        src = smp.hash_sample(s, "user_id", 0.2)
        return sq.first_row_moments_stream(src, "user_id", ["txn_time", "txn_id"], "amount", f"{w}/sink", f"{w}/ckpt")

    work = run_in_two_halves(spark, "transactions", start, src_tables)
    got = sq.first_row_moments(spark, f"{work}/sink").collect()
    want = transactions.hash_sample_stats_first(spark, src_tables, 0.2).collect()
    assert_keyed({0: tuple(got[0])}, {0: tuple(want[0])}, "first rows")


@pytest.mark.parametrize("compact_every", [None, 1])
def test_first_seen_stream(spark, compact_every, src_tables):
    fraction = 0.2
    cols = ["user_id", "txn_id", "txn_time", "amount"]
    order = ["txn_time", "txn_id"]

    def start(s, w):
        src = smp.hash_sample(s, "user_id", fraction).select(*cols)
        return sq.keyed_upsert_stream(
            src, ["user_id"], order, f"{w}/sink", f"{w}/ckpt", largest=False, compact_every=compact_every
        )

    work = run_in_two_halves(spark, "transactions", start, src_tables)
    schema = SCHEMAS["transactions"]
    schema = type(schema)([schema[c] for c in cols])
    got = read_keyed(spark, f"{work}/sink", schema, ["user_id"], order, largest=False)
    batch = smp.first_per_key(
        smp.hash_sample(spark.read.parquet(f"{src_tables}/transactions.parquet"), "user_id", fraction), "user_id", order
    )
    def as_map(df):
        return {r["user_id"]: (r["txn_id"], r["txn_time"], r["amount"]) for r in df.collect()}

    assert_keyed(as_map(got), as_map(batch), "first seen")


@pytest.mark.parametrize("compact_every", [None, 3])
def test_latest_ratings_stream(spark, compact_every, src_tables):
    keys, order = ["reviewer_id", "asin"], ["review_time", "review_id"]

    def ratings(s):
        return s.where(F.col("overall").isNotNull()).select(
            "reviewer_id", "asin", F.col("overall").alias("rating"), *order
        )

    def start(s, w):
        return sq.keyed_upsert_stream(
            ratings(s), keys, order, f"{w}/sink", f"{w}/ckpt", largest=True, compact_every=compact_every
        )

    work = run_in_two_halves(spark, "reviews", start, src_tables)
    schema = ratings(spark.read.schema(SCHEMAS["reviews"]).parquet(f"{src_tables}/reviews.parquet")).schema
    got = read_keyed(spark, f"{work}/sink", schema, keys, order, largest=True)
    batch = rec.latest_ratings(spark.read.parquet(f"{src_tables}/reviews.parquet"))

    def as_map(df):
        return {(r["reviewer_id"], r["asin"]): (r["rating"], r["review_time"], r["review_id"]) for r in df.collect()}

    assert_keyed(as_map(got), as_map(batch), "latest ratings")


def test_compacted_change_log(spark):
    """Snapshots give the same keyed table as the full log, also for rows that arrive late."""
    work = tempfile.mkdtemp(prefix="statloom-log-")
    schema = "k string, v string, t long"
    # Change-log rows made up for the test, with a NULL key.
    batches = [
        [("a", "a0", 5), ("b", "b0", 1), (None, "n0", 2)],
        [("a", "a1", 3), ("c", "c1", 4)],  # a late row for a: older than the current choice
        [("b", "b2", 9), ("b", "b2", 9), ("c", "c1", 4)],  # repeated rows, within and across batches
        [("a", "a3", 7), ("c", "c0", 3)],  # c0 arrives late and older than c1
    ]
    for i, rows in enumerate(batches):
        append_batch(spark.createDataFrame(rows, schema), work, i)
    st = spark.createDataFrame([], schema).schema

    def resolved():
        return sorted(map(tuple, read_keyed(spark, work, st, ["k"], ["t"]).collect()), key=str)

    want = resolved()
    assert compact_keyed(spark, work, st, ["k"], ["t"], upto=1) == 1
    assert resolved() == want
    assert compact_keyed(spark, work, st, ["k"], ["t"], upto=1) == 1
    assert compact_keyed(spark, work, st, ["k"], ["t"]) == 3
    assert resolved() == want
    assert {k: v for k, v, _ in want} == {"a": "a3", "b": "b2", "c": "c1", None: "n0"}
    # a batch written after the newest snapshot still counts
    append_batch(spark.createDataFrame([("b", "b4", 10)], schema), work, 4)
    assert dict((k, v) for k, v, _ in resolved())["b"] == "b4"
    # an attempt cut off before its commit record is never read
    spark.createDataFrame([("b", "lost", 99)], schema).write.parquet(f"{work}/batch_id=5/attempt=00000000T000000000000-cut")
    assert dict((k, v) for k, v, _ in resolved())["b"] == "b4"
    # a replayed batch adds a newer attempt; the earlier one is kept on disk but not read twice
    append_batch(spark.createDataFrame([("b", "b4", 10)], schema), work, 4)
    assert read_batches(spark, work, st).where("batch_id = 4").count() == 1
    assert len([d for d in os.listdir(f"{work}/batch_id=4") if d.startswith("attempt=")]) == 2
    last = read_last_batch(spark, work, st).collect()
    assert [(r["k"], r["v"], r["batch_id"]) for r in last] == [("b", "b4", 4)]


def _stream_to_parquet(spark, df, work):
    q = df.writeStream.format("parquet").option("checkpointLocation", f"{work}/ckpt").trigger(availableNow=True).start(f"{work}/sink")
    q.awaitTermination()


def test_daily_sample_stream(spark, src_tables):
    cols = ["day", "n", "mean", "std", "sample_n", "sample_mean", "sample_std"]

    def start(s, w):
        daily = smp.sample_by_period(s, jobs.utc_day(spark, "txn_time"), "user_id", "amount", 0.02, count_keys=False)
        return sq.keyed_aggregate_stream(daily.withColumnRenamed("period", "day"), ["day"], f"{w}/sink", f"{w}/ckpt", compact_every=3)

    work = run_in_two_halves(spark, "transactions", start, src_tables)
    batch = transactions.hash_sample_daily(spark, src_tables).select(*cols)
    schema = T.StructType(list(batch.schema.fields) + [T.StructField("_batch", T.LongType())])
    got = read_keyed(spark, f"{work}/sink", schema, ["day"], ["_batch"]).select(*cols)

    def as_map(df):
        return {r["day"]: tuple(r)[1:] for r in df.collect()}

    assert_keyed(as_map(got), as_map(batch), "daily sample stream")


def test_letter_stats_stream(spark, src_tables):
    from statloom.operators import text as tx

    def start(s, w):
        stats = tx.count_stats(tx.letter_counts(s, "doc_id", "text", tx.FULL_FILL), ["letter"])
        return sq.keyed_aggregate_stream(stats, ["letter"], f"{w}/sink", f"{w}/ckpt")

    work = run_in_two_halves(spark, "text_records", start, src_tables)
    batch = tx.letter_stats(spark.read.parquet(f"{src_tables}/text_records.parquet"), "doc_id", "text", tx.FULL_FILL)
    schema = T.StructType(list(batch.schema.fields) + [T.StructField("_batch", T.LongType())])
    got = read_keyed(spark, f"{work}/sink", schema, ["letter"], ["_batch"]).drop("_batch")

    def as_map(df):
        return {r["letter"]: tuple(r)[1:] for r in df.collect()}

    assert_keyed(as_map(got), as_map(batch), "letter stats stream")


def test_word_count_stream(spark, src_tables):
    from statloom.operators import text as tx

    def start(s, w):
        return sq.keyed_aggregate_stream(tx.word_count(s, "text"), ["word"], f"{w}/sink", f"{w}/ckpt", compact_every=2)

    work = run_in_two_halves(spark, "text_records", start, src_tables)
    batch = tx.word_count(spark.read.parquet(f"{src_tables}/text_records.parquet"), "text")
    schema = T.StructType(list(batch.schema.fields) + [T.StructField("_batch", T.LongType())])
    got = read_keyed(spark, f"{work}/sink", schema, ["word"], ["_batch"]).drop("_batch")
    assert dict(map(tuple, got.collect())) == dict(map(tuple, batch.collect()))
