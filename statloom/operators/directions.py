"""Leading singular directions of a sparse matrix.

A block of vectors, one number per row of the matrix and vector, is multiplied by the matrix and its transpose again and
again; the products span a small space that holds the leading directions better with every step. Each multiplication is
two joins and two partial aggregates over the cells. Only sums of products of the vectors, a few hundred numbers squared at
most, come to one place; they give the best directions within the space and how far these still are from true ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 8
ACCURACY = 1e-6
#: Blocks held at once; after so many the search starts again from the best vectors.
MOST_BLOCKS = 12


def inner_products(df: DataFrame, column: str) -> np.ndarray:
    """Sums over all rows of the products of every two numbers in an array column."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                x = batch[column].flatten().to_numpy().reshape(len(batch), -1)
                total = total + x.T @ x
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["i", "v"])

    parts = df.select(column).mapInArrow(multiply, "i int, v array<double>")
    # Added up number by number, so that no task holds the matrices of many others.
    summed = parts.select("i", F.posexplode("v").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow()
    i, j, v = (summed[c].to_numpy() for c in ("i", "j", "v"))
    out = np.zeros((i.max(initial=-1) + 1,) * 2)
    out[i, j] = v
    return out


def combined(vectors: Column, weights: np.ndarray) -> Column:
    """Sums of the numbers in an array column, weighted by each column of ``weights``."""

    @F.arrow_udf("array<double>")
    def combine(x: pa.Array) -> pa.Array:
        out = x.flatten().to_numpy().reshape(len(x), len(weights)) @ weights
        return pa.array(list(out), pa.list_(pa.float64()))

    return combine(vectors)


def times(cells: DataFrame, vectors: DataFrame, row: str, column: str, n: int) -> DataFrame:
    """``row, product``: the matrix times its transpose times ``n`` vectors (row, v)."""

    def gathered(df: DataFrame, by: str, name: str) -> DataFrame:
        return df.groupBy(by).agg(*(F.sum(F.col("value") * F.get("v", F.lit(i))).alias(f"s{i}") for i in range(n))).select(by, F.array(*(f"s{i}" for i in range(n))).alias(name))

    return gathered(cells.join(gathered(cells.join(vectors, row), column, "v"), column), row, "product")


def leading_directions(cells: DataFrame, row: str, column: str, k: int = 5, least: float = 1e-6) -> DataFrame:
    """``dimension, row, strength, weight``: the ``k`` largest singular values and their left singular vectors.

    ``cells`` has row, column and value; missing cells are 0. A vector has length 1, and its largest entry in size is
    positive. Values below ``least`` are left out.
    """
    start = F.array(*((F.pmod(F.xxhash64(row, F.lit(i)), F.lit(2_000_003)) / 1_000_001.0 - 1) for i in range(BLOCK)))
    state = cells.select(row).distinct().select(row, start.alias("q"), F.array().cast("array<double>").alias("w")).checkpoint()
    m, new = BLOCK, BLOCK
    while True:
        last = state.select(row, F.slice("q", m - new + 1, new).alias("v"))
        state = state.join(times(cells, last, row, column, new), row).select(row, "q", F.concat("w", "product").alias("w")).checkpoint()
        both = inner_products(state.select(F.concat("q", "w").alias("x")), "x")
        if not len(both):
            return cells.sparkSession.createDataFrame([], f"dimension int, {row} string, strength double, weight double")
        qq, qw, ww = both[:m, :m], both[:m, m:], both[m:, m:]
        # Best directions in the space of q, leaving out what depends on other vectors.
        size, base = np.linalg.eigh(qq)
        base = base[:, size > 1e-10 * size[-1]] / np.sqrt(size[size > 1e-10 * size[-1]])
        square, turn = np.linalg.eigh(base.T @ (qw + qw.T) / 2 @ base)
        square, s = square[::-1], (base @ turn)[:, ::-1]
        top = min(k, len(square))
        off = np.einsum("im,ij,jm->m", s, ww, s) - square**2
        done = np.sqrt(np.maximum(off[:top], 0)) <= ACCURACY * np.maximum(square[:top], least)
        # What the last products add to the space.
        inside = base @ base.T @ both[:m, 2 * m - new :]
        add = np.vstack([-inside, np.zeros((m - new, new)), np.eye(new)])
        left, axes = np.linalg.eigh(add.T @ both @ add)
        fresh = left > 1e-12 * np.diag(ww).max()
        if done.all() or not fresh.any():
            break
        more = combined(F.concat("q", "w"), add @ axes[:, fresh] / np.sqrt(left[fresh]))
        new = int(fresh.sum())
        if m + new > BLOCK * MOST_BLOCKS:
            best = s[:, : 2 * BLOCK]
            state, m = state.select(row, F.concat(combined(F.col("q"), best), more).alias("q"), combined(F.col("w"), best).alias("w")), best.shape[1] + new
        else:
            state, m = state.select(row, F.concat("q", more).alias("q"), "w"), m + new
        state = state.checkpoint()
    kept = [i for i in range(top) if square[i] > 0 and square[i] ** 0.5 >= least]
    found = state.select(row, F.posexplode(combined(F.col("q"), s[:, kept])).alias("i", "weight"))
    sign = found.groupBy("i").agg(F.signum(F.max_by("weight", F.abs("weight"))).alias("sign"))
    strength = F.get(F.array(*(F.lit(float(square[i] ** 0.5)) for i in kept)) if kept else F.array().cast("array<double>"), F.col("i"))
    return found.join(sign, "i").select((F.col("i") + 1).cast("int").alias("dimension"), row, strength.alias("strength"), (F.col("weight") * F.col("sign")).alias("weight"))
