"""Streaming operators.

* ``hash_sample_stream``: the stateless hashed-sample filter, appended to a Parquet file sink
  (exactly-once through the sink's commit log). Holds no per-key state.
* ``running_moments_stream``: a global streaming aggregate (count, mean, population std) in
  complete mode; every micro-batch's running result is stored under its batch id.
* ``keyed_upsert_stream``: per micro-batch, one row per key (the smallest or largest by an
  order) appended to a change log under the batch id; ``read_keyed`` resolves the log into
  the keyed table, so a late row that sorts before or after an earlier choice replaces it
  exactly as a batch job would. Every ``compact_every`` batches the log is compacted into a
  snapshot, so resolving it reads one snapshot plus the batches since.
* ``first_row_moments_stream``: statistics over each key's first row, kept exact when an
  earlier row arrives late, with one row of state per key.
* ``daily_parts_stream``: sums by day and key for statistics of sliding windows, with late rows in a table
  of their own.
* ``stream_text_lines``, ``stream_transaction_csv``, ``stream_review_json``: raw text, CSV
  and JSON-lines files read as streams and parsed with the batch parsers.
* ``keyed_aggregate_stream``: a grouped streaming aggregate in update mode, kept as a keyed
  table through the same change log.
* ``review_ingest_stream``: parses raw JSON lines per micro-batch into a reviews table and
  a quarantine table of malformed lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from statloom.operators.sampling import hash_sample
from statloom.sources.sinks import append_batch, compact_keyed, pick_per_key, read_batches
from statloom.sources.tables import SCHEMAS


def stream_table(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """A Parquet folder as a stream; each micro-batch takes new files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def stream_text_lines(spark: SparkSession, path: str, key: str = "line_key") -> DataFrame:
    """New lines of the text files in a folder, as a stream: ``key, file, line``.

    Lines are split on ``\n`` only, so a trailing carriage return stays for the parser to
    judge. Streams cannot number rows, so ``key`` is a 64-bit hash of the file path and
    the line's text: identical lines of one file share it (both rows are kept).
    """
    lines = spark.readStream.format("text").option("lineSep", "\n").load(path)
    file = F.col("_metadata.file_path")
    return lines.select(F.xxhash64(file, F.col("value")).alias(key), file.alias("file"), F.col("value").alias("line"))


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "append"):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True}))


def hash_sample_stream(
    stream: DataFrame, sink: str, checkpoint: str, key: str = "user_id", fraction: float = 0.01,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Forward every row of a sampled key to a Parquet sink; no state is kept."""
    return _writer(hash_sample(stream, key, fraction), checkpoint, trigger).format("parquet").start(sink)


def _store_batches(sink: str):
    def store(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, sink, batch_id)

    return store


def running_moments_stream(
    stream: DataFrame, value: str, sink: str, checkpoint: str, trigger: dict | None = None,
    extra: Sequence = (),
) -> StreamingQuery:
    """Running ``n, mean, std`` of ``value`` (plus ``extra`` aggregates), stored per batch."""
    v = F.col(value)
    agg = stream.agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("std"), *extra
    )
    return _writer(agg, checkpoint, trigger, "complete").foreachBatch(_store_batches(sink)).start()


def keyed_upsert_stream(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sink: str,
    checkpoint: str,
    largest: bool = True,
    trigger: dict | None = None,
    compact_every: int | None = 50,
) -> StreamingQuery:
    """Upsert one row per key into a keyed change log; resolve it with ``read_keyed``.

    After every ``compact_every``-th batch (None: never) the log is compacted into a
    snapshot covering that batch; a replayed batch rewrites the same snapshot.
    """
    upsert = _upserter(stream.schema, list(keys), list(order), sink, largest, compact_every)
    return _writer(stream, checkpoint, trigger).foreachBatch(upsert).start()


def _upserter(schema: T.StructType, keys: list[str], order: list[str], sink: str, largest: bool, compact_every: int | None):
    """The micro-batch step of a keyed change log: one row per key of the batch, and a snapshot now and then."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        picked = pick_per_key(batch, keys, order, largest).select(*schema.names)
        append_batch(picked, sink, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_keyed(batch.sparkSession, sink, schema, keys, order, largest, upto=batch_id)

    return upsert


FIRST_ROW_SUMS = T.StructType([T.StructField("keys", T.LongType()), T.StructField("n", T.LongType()), T.StructField("total", T.DoubleType()), T.StructField("squares", T.DoubleType())])


def first_row_moments_stream(
    stream: DataFrame, key: str, order: Sequence[str], value: str, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Sums over each key's first row, kept in a table of changes; ``first_row_moments`` adds them up.

    The state holds one row per key, the first so far by ``order`` (times or whole numbers). A row that arrives
    late but sorts before it replaces it, and emits a correction: what the new row adds, less what the old one
    did. Each micro-batch stores the sum of its corrections as one row, so no batch reads what earlier ones wrote.
    """
    places = [f"_o{i}" for i in range(len(order))]
    whole = [F.unix_micros(c) if isinstance(stream.schema[c].dataType, T.TimestampType) else F.col(c).cast("long") for c in order]
    v = F.col(value).cast("double")
    rows = stream.select(F.col(key).alias("_key"), *(c.alias(p) for c, p in zip(whole, places, strict=True)), v.isNotNull().alias("_has"), F.coalesce(v, F.lit(0.0)).alias("_v"))
    held = T.StructType([*(T.StructField(p, T.LongType()) for p in places), T.StructField("_has", T.BooleanType()), T.StructField("_v", T.DoubleType())])

    def correct(_, frames, state):
        import pandas as pd

        old = tuple(state.get) if state.exists else None
        rows = [next(f.sort_values(places)[held.names].itertuples(index=False, name=None)) for f in frames if len(f)]
        first = min([*rows, *([old] if old else [])], key=lambda r: r[: len(places)])
        if old is None or first[: len(places)] != old[: len(places)]:
            state.update(first)
            change = lambda r: (1, int(r[-2]), float(r[-1]), float(r[-1]) ** 2) if r else (0, 0, 0.0, 0.0)
            yield pd.DataFrame([[a - b for a, b in zip(change(first), change(old), strict=True)]], columns=FIRST_ROW_SUMS.names)

    changes = rows.groupBy("_key").applyInPandasWithState(correct, FIRST_ROW_SUMS, held, "update", "NoTimeout")

    def store(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.agg(*(F.sum(c).alias(c) for c in FIRST_ROW_SUMS.names)), sink, batch_id)

    return _writer(changes, checkpoint, trigger, "update").foreachBatch(store).start()


def first_row_moments(spark: SparkSession, sink: str) -> DataFrame:
    """``keys, n, mean, std`` over each key's first row, from the changes of ``first_row_moments_stream``."""
    total = read_batches(spark, sink, FIRST_ROW_SUMS).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in FIRST_ROW_SUMS.names))
    mean = F.try_divide(F.col("total"), F.col("n"))
    spread = F.try_divide(F.col("squares"), F.col("n")) - mean * mean
    return total.select("keys", "n", mean.alias("mean"), F.sqrt(F.greatest(spread, F.when(spread.isNotNull(), 0.0))).alias("std"))


DAY_MICROS = 86_400_000_000
DAY_PARTS = T.StructType(
    [
        T.StructField("day", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
    ]
)
LATE_ROWS = T.StructType([T.StructField("day", T.LongType()), T.StructField("key", T.StringType()), T.StructField("value", T.DoubleType())])
CLOCK = T.StructType([T.StructField("latest", T.LongType())])


def keyed_aggregate_stream(
    aggregated: DataFrame,
    keys: Sequence[str],
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    compact_every: int | None = 50,
) -> StreamingQuery:
    """Keep a streaming aggregate grouped by ``keys`` as a keyed table.

    The aggregate runs in update mode: each micro-batch emits the groups whose running
    result changed, tagged with the batch id, into a change log that ``read_keyed`` (order
    ``_batch``, largest) resolves to the newest result per group. The aggregate's state
    keeps one row per group (a day, a letter, a word), spread over the shuffle partitions.
    """
    keys = list(keys)
    schema = T.StructType(list(aggregated.schema.fields) + [T.StructField("_batch", T.LongType())])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.withColumn("_batch", F.lit(int(batch_id)).cast("long")), sink, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_keyed(batch.sparkSession, sink, schema, keys, ["_batch"], True, upto=batch_id)

    return _writer(aggregated, checkpoint, trigger, "update").foreachBatch(upsert).start()


REVIEW_FIELDS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("reviewer_id", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("review_time", T.TimestampType()),
    ]
)
LINE_FIELDS = SCHEMAS["review_lines"]
