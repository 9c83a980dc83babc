"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes ``(spark, docs, tables)`` and works on everything its predecessor kept; all but the
last return the columns of ``documents``. ``run`` writes every stage as Parquet below the folder
named by ``spark.checkpoint.dir`` and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm import decontamination, line_dedup, packing, quality_model, queries, simhash
from statloom.session import run_dir


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = queries.quality(spark, docs, tables)
    return docs.where(model.score(F.col("text")) >= quality_model.THRESHOLD)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without boilerplate lines; ``n_chars`` follows the shorter text. A null text stays null."""
    lines = line_dedup.dedup_lines(docs, out="__lines")
    new = {"text": F.col("__lines.text"), "n_chars": F.char_length("__lines.text").cast("long")}
    changed = F.col("__lines.n_dropped") > 0
    return lines.select(*(F.when(changed, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_first(docs)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.remove_documents(docs, queries.read(spark, tables, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of every document's pieces in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = queries.read(spark, tables, "documents")
    folder = run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
