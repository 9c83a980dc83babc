"""Word, token and letter statistics over keyed texts.

All counts are built by exploding a per-row token array and aggregating; Spark's partial
(map-side) aggregation collapses repeats inside each task before the shuffle, so a very
common word or a very long document never concentrates raw rows in one task.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.text import letters, review_tokens, value_counts, whitespace_tokens

# Letters that get a count, possibly 0, in every document.
FULL_FILL = string.ascii_lowercase  # a to z
PARTIAL_FILL = "abcdefghijklmn"  # a to n only, the legacy fill set of the letter statistics


def _exact_std(n: Column, s1: Column, s2: Column) -> Column:
    """Population std from count, sum and sum of squares of integers, computed exactly."""
    dec = "decimal(38,0)"
    num = n.cast(dec) * s2.cast(dec) - s1.cast(dec) * s1.cast(dec)
    return F.sqrt(num.cast("double") / (n.cast("double") * n.cast("double")))


def word_count(df: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: occurrences of every lower-cased white-space-separated word."""
    words = df.select(F.explode(whitespace_tokens(text)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_sequence(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, pos, word``: each text's white-space words with their 0-based position."""
    return df.select(F.col(key), F.posexplode(whitespace_tokens(text)).alias("pos", "word"))


def token_sequence(df: DataFrame, key: str = "review_id", text: str = "review_text") -> DataFrame:
    """``key, pos, token``: each text's review tokens with their 0-based position."""
    return df.select(F.col(key), F.posexplode(review_tokens(text)).alias("pos", "token"))


def token_count(df: DataFrame, text: str = "review_text", only: DataFrame | None = None) -> DataFrame:
    """``token, n``: occurrences (not documents) of every review token over non-null texts.

    ``only`` (column ``token``) restricts the result to its tokens.
    """
    tokens = df.where(F.col(text).isNotNull()).select(F.explode(review_tokens(text)).alias("token"))
    if only is not None:
        tokens = tokens.join(only, "token", "left_semi")
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def top_tokens(counts: DataFrame, k: int = 1000, token: str = "token", n: str = "n") -> DataFrame:
    """``rank, token, n``: the ``k`` most frequent tokens, ties broken by token.

    ``orderBy().limit()`` runs as a per-partition top-k followed by one merge of at most
    ``k`` rows per partition; the rank window then sees at most ``k`` rows.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    top = counts.orderBy(F.col(n).desc(), F.col(token).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(n).desc(), F.col(token).asc()))
    return top.select(rank.cast("int").alias("rank"), F.col(token), F.col(n))


def letter_counts(
    df: DataFrame, key: str = "doc_id", text: str = "text", fill: str = FULL_FILL,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """``key, *carry, letter, n``: case-folded letter histogram per document with non-null text.

    ``carry`` names per-document columns to keep on every row (such as a grouping column).

    Letters in ``fill`` get a row in every document (0 when absent); other letters only
    where present. A document's letters are counted inside its row (``value_counts`` over
    its letters plus one copy of each fill letter, which is then taken off again), so the
    histogram needs no shuffle.
    """
    found = letters(text)
    if fill:
        fill_letters = F.array(*[F.lit(c) for c in fill])
        counted = F.transform(
            value_counts(F.concat(found, fill_letters), "letter"),
            lambda e: F.struct(
                e["letter"].alias("letter"),
                (e["count"] - F.when(F.array_contains(fill_letters, e["letter"]), 1).otherwise(0))
                .cast("bigint")
                .alias("n"),
            ),
        )
    else:
        counted = F.transform(
            value_counts(found, "letter"),
            lambda e: F.struct(e["letter"].alias("letter"), e["count"].cast("bigint").alias("n")),
        )
    return df.where(F.col(text).isNotNull()).select(F.col(key), *carry, F.inline(counted))


def count_stats(counts: DataFrame, by: list[str], n: str = "n") -> DataFrame:
    """``*by, docs, mean, std``: number, mean and population std of integer counts.

    Mean and variance come from exact integer sums, so the result does not depend on
    partitioning or summation order.
    """
    c = F.col(n)
    agg = counts.groupBy(*by).agg(
        F.count(c).alias("docs"), F.sum(c).alias("_s1"), F.sum(c * c).alias("_s2")
    )
    return agg.select(
        *by,
        "docs",
        (F.col("_s1").cast("double") / F.col("docs").cast("double")).alias("mean"),
        _exact_std(F.col("docs"), F.col("_s1"), F.col("_s2")).alias("std"),
    )


def letter_stats(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    fill: str = FULL_FILL,
    by: list[str] | None = None,
) -> DataFrame:
    """``*by, letter, docs, mean, std`` of per-document letter counts."""
    by = list(by or [])
    counts = letter_counts(df, key, text, fill, carry=tuple(by))
    return count_stats(counts, by + ["letter"])
