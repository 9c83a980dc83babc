"""Ridge regression of a rating on the shares of all common words at once.

A review's predictors are the shares of the vocabulary words among its tokens. All that a fit needs are
the sums of products of every two columns, a matrix whose size depends on the vocabulary alone. Tasks add up
a dense matrix each; the matrices are then summed row by row in two steps, and the equations (at most one per word
and further column) are solved in one place.

With folds there is one matrix per fold, so that a model can leave out any fold without another pass over the reviews.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PENALTY = 0.01
#: Reviews that are held as a dense matrix at a time.
STEP = 2048
#: Partial matrices are first summed in so many parts.
PARTS = 64


def word_shares(tokens: pa.ListArray, words: pa.Array) -> np.ndarray:
    """One row per review: the share of each of ``words`` among its tokens."""
    length = pc.list_value_length(tokens).to_numpy(zero_copy_only=False)
    found = pc.fill_null(pc.index_in(tokens.flatten(), value_set=words), -1).to_numpy().astype(np.int64)
    at = np.repeat(np.arange(len(tokens)) * len(words), length) + found
    counts = np.bincount(at[found >= 0], minlength=len(tokens) * len(words)).reshape(len(tokens), len(words))
    return counts / np.maximum(length, 1)[:, None]


def _summed(parts: DataFrame, by: list[str]) -> DataFrame:
    def add(rows: pa.Table) -> pa.Table:
        values = rows["products"].combine_chunks()
        total = values.flatten().to_numpy().reshape(len(rows), -1).sum(axis=0)
        return rows.slice(0, 1).select(by).append_column("products", pa.array([total]))

    return parts.groupBy(*by).applyInArrow(add, ", ".join([*(f"{c} int" for c in by), "products array<double>"]))


def products(reviews: DataFrame, words: Sequence[str], columns: Sequence[str], folds: int = 1) -> np.ndarray:
    """For each fold, the sums over its reviews of the products of every two columns.

    The columns are the shares of ``words``, then ``columns`` (numbers without NULLs), then a constant 1. ``reviews``
    has ``tokens`` and, with more than one fold, ``fold`` from 0.
    """
    width, vocabulary = len(words) + len(columns) + 1, pa.array(words, pa.string())

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((folds, width, width))
        for batch in batches:
            for at in range(0, len(batch), STEP):
                part = batch[at : at + STEP]
                numbers = [part[c].to_numpy(zero_copy_only=False).astype(float)[:, None] for c in columns]
                x = np.hstack([word_shares(part["tokens"], vocabulary), *numbers, np.ones((len(part), 1))])
                fold = part["fold"].to_numpy()
                for f in range(folds):
                    own = x[fold == f]
                    total[f] += own.T @ own
        fold, row = (i.ravel().astype(np.int32) for i in np.indices((folds, width)))
        yield pa.RecordBatch.from_arrays([pa.array(fold), pa.array(row), pa.array(list(total.reshape(-1, width)))], ["fold", "row", "products"])

    fold = F.col("fold").cast("int") if folds > 1 else F.lit(0)
    parts = reviews.select("tokens", *columns, fold.alias("fold")).mapInArrow(multiply, "fold int, row int, products array<double>")
    halfway = _summed(parts.withColumn("part", F.spark_partition_id() % PARTS), ["fold", "row", "part"])
    out = np.zeros((folds, width, width))
    for r in _summed(halfway.drop("part"), ["fold", "row"]).toArrow().to_pylist():
        out[r["fold"], r["row"]] = r["products"]
    return out


def solve(total: np.ndarray, outcome: int, penalty: float = PENALTY) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(beta, mean, std) per column of a matrix from ``products``, with its column ``outcome`` as the outcome.

    ``beta`` minimizes the mean squared error on standardized columns plus ``penalty`` times the sum of squares; it is
    NaN for columns that are constant, for the outcome itself, and everywhere if that is constant.
    """
    n = max(total[-1, -1], 1)
    mean = total[-1] / n
    covariance = total / n - np.outer(mean, mean)
    square = np.diag(total) / n
    # Rounding leaves a trace of variance in a constant column.
    varies = np.diag(covariance) > 1e-12 * square
    std = np.sqrt(np.where(varies, np.diag(covariance), 0))
    beta = np.full(len(total), np.nan)
    use = np.flatnonzero(varies & (np.arange(len(total)) != outcome))
    if varies[outcome] and len(use):
        correlation = covariance / np.outer(np.where(varies, std, 1), np.where(varies, std, 1))
        beta[use] = np.linalg.solve(correlation[np.ix_(use, use)] + penalty * np.eye(len(use)), correlation[use, outcome])
    return beta, mean, std


def joint_effects(spark: SparkSession, valid: DataFrame, words: Sequence[str], penalty: float = PENALTY) -> DataFrame:
    """``word, n, beta``: each word's standardized effect on ``y`` with all other words and ``z`` held fixed.

    ``valid`` has tokens, y and z without NULLs; n is its number of rows. beta is NULL for a word whose share is
    constant, and for all words if y is.
    """
    total = products(valid, words, ["z", "y"])[0]
    beta = solve(total, len(words) + 1, penalty)[0]
    rows = [(w, int(total[-1, -1]), None if np.isnan(b) else float(b)) for w, b in zip(words, beta, strict=False)]
    return spark.createDataFrame(rows, "word string, n long, beta double")


def predictions(reviews: DataFrame, words: Sequence[str], folds: int, strength: float) -> Column:
    """The outcome ``y`` estimated from a review's ``tokens`` by a model that leaves out its own ``fold``.

    The penalty is ``strength`` divided by the number of reviews, so that estimates from few reviews stay near the
    mean. Where all other folds are empty the estimate is NULL.
    """
    by_fold = products(reviews.where(F.col("y").isNotNull()), words, ["y"], folds)
    vocabulary, weights, starts = pa.array(words, pa.string()), np.zeros((folds, len(words))), np.full(folds, np.nan)
    for f in range(folds):
        rest = by_fold.sum(axis=0) - by_fold[f]
        if rest[-1, -1] < 0.5:
            continue
        beta, mean, std = solve(rest, len(words), strength / rest[-1, -1])
        fitted = np.isfinite(beta[:-2])
        weights[f, fitted] = beta[:-2][fitted] * std[-2] / std[:-2][fitted]
        starts[f] = mean[-2] - weights[f] @ mean[:-2]

    @F.arrow_udf("double")
    def estimate(tokens: pa.Array, fold: pa.Array) -> pa.Array:
        own, out = fold.to_numpy(), []
        for at in range(0, len(tokens), STEP):
            f = own[at : at + STEP]
            out.append(starts[f] + np.einsum("ij,ij->i", word_shares(tokens[at : at + STEP], vocabulary), weights[f]))
        return pa.array(np.concatenate(out) if out else np.zeros(0), from_pandas=True)

    return estimate(F.col("tokens"), F.col("fold").cast("int"))
