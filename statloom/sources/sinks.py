"""Table sinks.

``write_table`` writes a result as Parquet and hands back the written table, so later steps
read the stored rows instead of recomputing the lineage.

Streams write through ``foreachBatch``. ``append_batch`` stores one micro-batch in a new
folder ``batch_id=<id>/attempt=<a>`` and, once that write has succeeded, records the
attempt under ``_commits``. A batch replayed after a failure writes another attempt;
readers keep only recorded attempts (the newest per batch), so output cut off by a failure
is never read and nothing is overwritten or deleted. With the stream's checkpoint this
gives exactly-once tables. ``read_keyed`` resolves such a change log into a keyed table,
one row per key, picking the row with the largest (or smallest) ordering columns.

A change log grows by one folder per micro-batch. ``compact_keyed`` stores the resolved
table up to a batch as a snapshot under ``_snapshot/upto_batch=<id>/attempt=<a>`` and then
records it in ``_snapshot_log``; ``read_keyed`` starts from the newest recorded snapshot and
reads only the batches after it, so a read costs one snapshot plus the recent batches, not
the whole history. Spark's file listing skips names starting with ``_``, so commit records
and snapshots never show up as batches.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"
COMMITS = "_commits"
SNAPSHOTS = "_snapshot"
SNAPSHOT_LOG = "_snapshot_log"
UPTO_COLUMN = "upto_batch"


def write_table(
    df: DataFrame, path: str, mode: str = "errorifexists", order_by: Sequence[str] | None = None
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table.

    ``order_by`` writes the rows sorted by those columns: a range-partitioned global sort,
    so part files follow each other in key order and every file is sorted inside, while no
    task has to hold more than its own key range.
    """
    if order_by:
        df = df.orderBy(*order_by)
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def _new_attempt() -> str:
    """A fresh attempt name; names sort by creation time."""
    return f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:10]}"


def _record(spark: SparkSession, log_dir: str, column: str, value: int, attempt: str, **extra) -> None:
    """Write one commit record ``<log_dir>/<column>=<value>/attempt=<attempt>``."""
    fields = {"ok": True, **extra}
    spark.createDataFrame([tuple(fields.values())], list(fields)).coalesce(1).write.mode(
        "errorifexists"
    ).parquet(f"{log_dir}/{column}={int(value)}/{ATTEMPT_COLUMN}={attempt}")


def append_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Store one micro-batch as a new attempt of ``batch_id`` and record it once written."""
    table_dir = table_dir.rstrip("/")
    attempt = _new_attempt()
    df.write.mode("errorifexists").parquet(f"{table_dir}/{BATCH_COLUMN}={int(batch_id)}/{ATTEMPT_COLUMN}={attempt}")
    _record(df.sparkSession, f"{table_dir}/{COMMITS}", BATCH_COLUMN, batch_id, attempt)


def _committed(spark: SparkSession, table_dir: str) -> DataFrame:
    """``batch_id, attempt``: the newest recorded attempt of every batch (one row per batch)."""
    log = T.StructType(
        [
            T.StructField("ok", T.BooleanType()),
            T.StructField(BATCH_COLUMN, T.LongType()),
            T.StructField(ATTEMPT_COLUMN, T.StringType()),
        ]
    )
    records = spark.read.schema(log).parquet(f"{table_dir}/{COMMITS}")
    return records.groupBy(BATCH_COLUMN).agg(F.max(ATTEMPT_COLUMN).alias(ATTEMPT_COLUMN))


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All recorded micro-batches of a table, with their ``batch_id``; empty if none yet.

    Attempts without a commit record (cut off by a failure, or superseded by a newer
    attempt of the same batch) are left out by a semi join on the commit records.
    """
    table_dir = table_dir.rstrip("/")
    full = T.StructType(
        list(schema.fields)
        + [T.StructField(BATCH_COLUMN, T.LongType()), T.StructField(ATTEMPT_COLUMN, T.StringType())]
    )
    try:
        rows = spark.read.schema(full).parquet(table_dir)
        committed = _committed(spark, table_dir)
    except AnalysisException as e:
        _only_missing(e)
        return spark.createDataFrame([], T.StructType(full.fields[:-1]))
    kept = rows.join(committed, [BATCH_COLUMN, ATTEMPT_COLUMN], "left_semi")
    return kept.select(*schema.fieldNames(), BATCH_COLUMN)


def _only_missing(error: AnalysisException) -> None:
    """A table that was never written is empty; every other error stands."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


def read_last_batch(spark: SparkSession, table_dir: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest recorded micro-batch only, with its ``batch_id``; empty if none yet.

    For sinks whose every batch holds the complete running result (complete-mode
    aggregates): the commit records name the batch, and only its folder is read.
    ``before`` leaves out that batch and later ones, for a batch that builds on its predecessor.
    """
    table_dir = table_dir.rstrip("/")
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        done = _committed(spark, table_dir)
        last = (done if before is None else done.where(F.col(BATCH_COLUMN) < before)).orderBy(F.col(BATCH_COLUMN).desc()).first()
    except AnalysisException as e:
        _only_missing(e)
        last = None
    if last is None:
        return spark.createDataFrame([], full)
    path = f"{table_dir}/{BATCH_COLUMN}={last[BATCH_COLUMN]}/{ATTEMPT_COLUMN}={last[ATTEMPT_COLUMN]}"
    return spark.read.schema(schema).parquet(path).withColumn(BATCH_COLUMN, F.lit(last[BATCH_COLUMN]).cast("long"))


def read_keyed(
    spark: SparkSession,
    table_dir: str,
    schema: T.StructType,
    keys: Sequence[str],
    order: Sequence[str],
    largest: bool = True,
) -> DataFrame:
    """Resolve a change log into one row per key: the row with the largest ``order``.

    With ``largest=False`` the row with the smallest ``order`` wins. Ties on ``order`` are
    copies of the same row, so the choice among them does not matter. Starts from the
    newest snapshot, if any, and reads only the batches written after it.
    """
    return _resolve(spark, table_dir, schema, keys, order, largest, None)


def compact_keyed(
    spark: SparkSession,
    table_dir: str,
    schema: T.StructType,
    keys: Sequence[str],
    order: Sequence[str],
    largest: bool = True,
    upto: int | None = None,
) -> int | None:
    """Store the keyed table resolved up to batch ``upto`` (default: all) as a snapshot.

    Returns the batch id the snapshot covers, or None when there is nothing to store.
    Nothing is written when a recorded snapshot already covers the batch.
    """
    table_dir = table_dir.rstrip("/")
    if upto is None:
        upto = read_batches(spark, table_dir, schema).agg(F.max(BATCH_COLUMN)).first()[0]
        if upto is None:
            return None
    upto = int(upto)
    if upto <= _newest_snapshot(spark, table_dir)[0]:
        return upto
    resolved = _resolve(spark, table_dir, schema, keys, order, largest, upto)
    attempt = _new_attempt()
    resolved.write.mode("errorifexists").parquet(
        f"{table_dir}/{SNAPSHOTS}/{UPTO_COLUMN}={upto}/{ATTEMPT_COLUMN}={attempt}"
    )
    _record(spark, f"{table_dir}/{SNAPSHOT_LOG}", UPTO_COLUMN, upto, attempt)
    return upto


def _newest_snapshot(spark: SparkSession, table_dir: str) -> tuple[int, str | None]:
    """``(batch id covered, attempt)`` of the newest recorded snapshot, or ``(-1, None)``."""
    log = T.StructType(
        [
            T.StructField("ok", T.BooleanType()),
            T.StructField(UPTO_COLUMN, T.LongType()),
            T.StructField(ATTEMPT_COLUMN, T.StringType()),
        ]
    )
    try:
        records = spark.read.schema(log).parquet(f"{table_dir}/{SNAPSHOT_LOG}")
        last = records.orderBy(F.col(UPTO_COLUMN).desc(), F.col(ATTEMPT_COLUMN).desc()).first()
    except AnalysisException as e:
        _only_missing(e)
        return -1, None
    return (-1, None) if last is None else (int(last[UPTO_COLUMN]), last[ATTEMPT_COLUMN])


def _resolve(spark, table_dir, schema, keys, order, largest, upto):
    table_dir = table_dir.rstrip("/")
    base, attempt = _newest_snapshot(spark, table_dir)
    if upto is not None and base > upto:
        base, attempt = -1, None
    rows = read_batches(spark, table_dir, schema).where(F.col(BATCH_COLUMN) > F.lit(base))
    if upto is not None:
        rows = rows.where(F.col(BATCH_COLUMN) <= F.lit(upto))
    rows = rows.drop(BATCH_COLUMN)
    if base >= 0:
        snap = spark.read.schema(schema).parquet(
            f"{table_dir}/{SNAPSHOTS}/{UPTO_COLUMN}={base}/{ATTEMPT_COLUMN}={attempt}"
        )
        rows = snap.select(*schema.fieldNames()).unionByName(rows.select(*schema.fieldNames()))
    return pick_per_key(rows, keys, order, largest).select(*schema.fieldNames())


def pick_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], largest: bool = True
) -> DataFrame:
    """One row per key: the row whose ``order`` columns are largest (or smallest).

    Runs as a partial (map-side) aggregate, so a hot key is reduced before the shuffle.
    """
    values = [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in values])
    by = F.struct(*[F.col(c) for c in order])
    chosen = F.max_by(payload, by) if largest else F.min_by(payload, by)
    return df.groupBy(*keys).agg(chosen.alias("_row")).select(*keys, "_row.*")
