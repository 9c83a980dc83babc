"""Set difference, sparse matrices, and the user-function operators over keyed texts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.text import letters
from statloom.operators import custom, sets
from statloom.operators.text import FULL_FILL
from statloom.plans._io import table


def set_members(spark: SparkSession, tables: str) -> DataFrame:
    """One row per list entry of every labelled set."""
    return sets.set_members(table(spark, tables, "member_sets"), "set_id", "label", "members")


def set_difference(spark: SparkSession, tables: str) -> DataFrame:
    """Elements in some set labelled R and in no set with another label."""
    return sets.set_difference(table(spark, tables, "member_sets"), "R", "label", "members")


def set_difference_singletons(spark: SparkSession, tables: str) -> DataFrame:
    """Elements occurring exactly once over all lists, in an R set."""
    return sets.set_difference(
        table(spark, tables, "member_sets"), "R", "label", "members", singletons_only=True
    )


def to_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    """Non-zero cells (matrix, i, j, value) of the dense rows."""
    return sets.to_coordinates(table(spark, tables, "dense_matrix"), "row_id", "vals", "matrix")


def matrix_row_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per matrix: rows, non-zero cells and widest row."""
    return sets.matrix_row_stats(table(spark, tables, "dense_matrix"), "row_id", "vals", "matrix")


def matrix_cross_product(spark: SparkSession, tables: str) -> DataFrame:
    """How the columns of each matrix move together: its transpose times itself, in sparse form."""
    return sets.cross_product(table(spark, tables, "dense_matrix"), "vals", "matrix")


def letter_histogram_rows(record: dict):
    """Mapper: one document to ``(letter, n, mean, std)`` partial summaries, one per letter.

    Every a-to-z letter gets a summary (count 0 when absent); other letters only where
    present. A single document's summary has n = 1, its count as mean and std 0.
    """
    text = record["text"]
    if text is None:
        return []
    counts = dict.fromkeys(FULL_FILL, 0)
    for ch in record["letters"]:
        counts[ch] = counts.get(ch, 0) + 1
    return [(letter, 1, float(c), 0.0) for letter, c in counts.items()]


def pool_summaries(key: tuple, values: pd.DataFrame) -> dict:
    """Combiner: pool ``(n, mean, std)`` summaries into one, including between-part variance.

    Combinable: pooling pooled summaries gives the same result as pooling the originals.
    """
    live = values[values["n"] > 0]
    total = int(live["n"].sum())
    if total == 0:
        return {"n": 0, "mean": None, "std": None}
    mean = float((live["n"] * live["mean"]).sum() / total)
    ss = float((live["n"] * (live["std"] ** 2 + (live["mean"] - mean) ** 2)).sum())
    return {"n": total, "mean": mean, "std": (ss / total) ** 0.5}


SUMMARY_SCHEMA = "letter string, n long, mean double, std double"


def expand_rows(spark: SparkSession, tables: str) -> DataFrame:
    """A user mapper applied to every keyed text: per-document letter summaries.

    The letters are extracted by Spark (same case mapping and letter class as the letter
    statistics); the Python mapper only turns one record into its rows.
    """
    docs = table(spark, tables, "text_records").select("doc_id", "text", letters("text").alias("letters"))
    return custom.expand_rows(docs, letter_histogram_rows, SUMMARY_SCHEMA)


def reduce_groups(spark: SparkSession, tables: str) -> DataFrame:
    """A user reducer per key: pools the mapper's per-document summaries into letter statistics.

    Equals the direct letter statistics (zero fill a to z).
    """
    rows = expand_rows(spark, tables)
    pooled = custom.reduce_groups(rows, ["letter"], pool_summaries, lambda _, pooled: pooled if pooled["n"] else None)
    return pooled.select("letter", F.col("n").alias("docs"), "mean", "std")
