"""Word, token and letter statistics over ``text_records`` and ``reviews``, and pooled moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators import moments as mom
from statloom.operators import text as tx
from statloom.plans._io import output, store, table


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each lower-cased white-space word in the keyed texts."""
    return tx.word_count(table(spark, tables, "text_records"), "text")


def review_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """The same white-space word count over the review texts."""
    return tx.word_count(table(spark, tables, "reviews"), "review_text")


def whitespace_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Each keyed text's white-space word sequence: doc_id, pos, word."""
    return tx.word_sequence(table(spark, tables, "text_records"), "doc_id", "text")


def review_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Each review's token sequence under the association tokenizer: review_id, pos, token."""
    return tx.token_sequence(table(spark, tables, "reviews"), "review_id", "review_text")


def token_count(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every review token over the corpus."""
    return tx.token_count(table(spark, tables, "reviews"), "review_text")


def vocabulary(spark: SparkSession, tables: str, k: int = 1000) -> DataFrame:
    """The k most frequent review tokens with their rank."""
    return tx.top_tokens(tx.token_count(table(spark, tables, "reviews"), "review_text"), k)


def letter_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per-document letter histogram, zero-filled for a to z."""
    return tx.letter_counts(table(spark, tables, "text_records"), "doc_id", "text", tx.FULL_FILL)


def letter_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per letter: documents, mean and population std of per-document counts (fill a to z)."""
    return tx.letter_stats(table(spark, tables, "text_records"), "doc_id", "text", tx.FULL_FILL)


def letter_stats_partial_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Letter statistics where only a to n are zero-filled; other letters average over the
    documents that contain them."""
    return tx.letter_stats(table(spark, tables, "text_records"), "doc_id", "text", tx.PARTIAL_FILL)


def letter_stats_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Letter statistics per text source."""
    df = table(spark, tables, "text_records")
    return tx.letter_stats(df, "doc_id", "text", tx.FULL_FILL, by=["source"])


def pooled_letter_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Corpus letter statistics pooled from stored per-source partial summaries.

    Writes the per-source summaries, then pools them per letter; the result equals
    ``letter_stats`` whatever the split into sources.
    """
    parts = store(letter_stats_by_source(spark, tables), output(spark, "pooled_letter_stats"), "by_source")
    pooled = mom.merge_moments(parts, ["letter"], n="docs")
    return pooled.select("letter", F.col("n").alias("docs"), "mean", "std")


def merge_moments(spark: SparkSession, tables: str) -> DataFrame:
    """Pool partial (count, mean, population std) summaries per group.

    A summary delivered twice (same summary_id) counts once.
    """
    parts = table(spark, tables, "partial_moments").dropDuplicates(["summary_id"])
    return mom.merge_moments(parts, ["grp"])
