"""Shared plumbing of the jobs: reading inputs and writing outputs."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.session import run_dir
from statloom.sources.sinks import write_table
from statloom.sources.tables import read_table

log = logging.getLogger("statloom")


# Tables whose rows carry text and get regex or JSON work per row.
TEXT_TABLES = {"reviews", "review_lines", "text_records"}


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read an input table; text tables are spread if the session asks for it."""
    df = read_table(spark, tables, name)
    return spread(df) if name in TEXT_TABLES else df


def spread(df: DataFrame) -> DataFrame:
    """The rows dealt over as many partitions as ``spark.statloom.textPartitions`` says; as they are if it is unset.

    A file written as one large row group scans as a single task, which would run all per-row
    text work on one core. Set it for such files only: it shuffles the whole table.
    """
    parts = df.sparkSession.conf.get("spark.statloom.textPartitions", None)
    return df.repartition(int(parts)) if parts else df


def output(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return run_dir(spark, job)


def store(df: DataFrame, folder: str, name: str, order_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` in ``folder`` (sorted by ``order_by`` if given) and
    return the stored table."""
    return write_table(df, f"{folder}/{name}", order_by=order_by)


def store_parsed(lines: DataFrame, parse: Callable[..., DataFrame], key: str, bad: str, folder: str) -> DataFrame:
    """The ``lines`` parsed and stored as table ``parsed``; those flagged ``bad`` also, unchanged, as ``quarantine``.

    Bad lines travel with their parsed rows, so the input is read once.
    """
    parsed = parse(lines, "line", key, keep=("line",))
    stored = store(parsed.withColumn("line", F.when(F.col(bad), F.col("line"))), folder, "parsed")
    store(stored.where(bad).select(key, "line"), folder, "quarantine")
    return stored.drop("line")
