"""Explicit schemas of the input tables, so no job depends on schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    # One card transaction per row, in arrival order; resent copies repeat txn_id.
    "transactions": T.StructType(
        [
            T.StructField("txn_id", T.LongType()),
            T.StructField("txn_time", T.TimestampType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("amount", T.DoubleType()),
        ]
    ),
    # Raw lines of a headerless, unquoted CSV export: seq,day,user_id,amount.
    "txn_lines": T.StructType(
        [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
    ),
    # Product reviews.
    "reviews": T.StructType(
        [
            T.StructField("review_id", T.LongType()),
            T.StructField("reviewer_id", T.StringType()),
            T.StructField("asin", T.StringType()),
            T.StructField("overall", T.DoubleType()),
            T.StructField("verified", T.BooleanType()),
            T.StructField("review_text", T.StringType()),
            T.StructField("review_time", T.TimestampType()),
        ]
    ),
    # Raw JSON lines of a review feed.
    "review_lines": T.StructType(
        [T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())]
    ),
    # Keyed short texts.
    "text_records": T.StructType(
        [
            T.StructField("doc_id", T.LongType()),
            T.StructField("source", T.StringType()),
            T.StructField("text", T.StringType()),
        ]
    ),
    # Labelled sets; label R is the left operand of set difference.
    "member_sets": T.StructType(
        [
            T.StructField("set_id", T.LongType()),
            T.StructField("label", T.StringType()),
            T.StructField("members", T.ArrayType(T.StringType())),
        ]
    ),
    # Dense numeric rows.
    "dense_matrix": T.StructType(
        [
            T.StructField("row_id", T.LongType()),
            T.StructField("matrix", T.StringType()),
            T.StructField("vals", T.ArrayType(T.DoubleType())),
        ]
    ),
    # Partial (count, mean, population std) summaries.
    "partial_moments": T.StructType(
        [
            T.StructField("summary_id", T.LongType()),
            T.StructField("grp", T.StringType()),
            T.StructField("n", T.LongType()),
            T.StructField("mean", T.DoubleType()),
            T.StructField("std", T.DoubleType()),
        ]
    ),
    # The product catalogue.
    "products": T.StructType([T.StructField("asin", T.StringType()), T.StructField("category", T.StringType())]),
    # Products whose ratings are to be completed.
    "targets": T.StructType([T.StructField("asin", T.StringType())]),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
