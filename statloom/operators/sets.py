"""Labelled sets and sparse matrices.

Set difference is one grouped aggregate per element (partial aggregation makes a popular
element cheap), rather than a distinct on each side followed by an anti join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_members(
    df: DataFrame, key: str = "set_id", label: str = "label", members: str = "members"
) -> DataFrame:
    """``key, label, pos, element``: one row per list entry, NULL elements kept."""
    return df.select(F.col(key), F.col(label), F.posexplode(members).alias("pos", "element"))


def _elements(df: DataFrame, label: str, members: str) -> DataFrame:
    rows = df.select(F.col(label).alias("_label"), F.explode(members).alias("element"))
    return rows.where(F.col("element").isNotNull())


def set_difference(
    df: DataFrame,
    left: str = "R",
    label: str = "label",
    members: str = "members",
    singletons_only: bool = False,
) -> DataFrame:
    """``element``: elements of sets labelled ``left`` found in no set with another label.

    With ``singletons_only`` an element survives only if it occurs exactly once over all
    lists of all labels (repeats within a list count), and that occurrence is in a
    ``left`` set. Elements compare as exact strings; NULL elements are ignored.
    """
    rows = _elements(df, label, members)
    is_left = F.col("_label") == F.lit(left)
    if singletons_only:
        agg = rows.groupBy("element").agg(
            F.count(F.lit(1)).alias("_c"), F.max(is_left.cast("int")).alias("_l")
        )
        return agg.where((F.col("_c") == 1) & (F.col("_l") == 1)).select("element")
    agg = rows.groupBy("element").agg(
        F.max(is_left.cast("int")).alias("_l"), F.max((~is_left).cast("int")).alias("_o")
    )
    return agg.where((F.col("_l") == 1) & (F.col("_o") == 0)).select("element")


def to_coordinates(
    df: DataFrame, row: str = "row_id", values: str = "vals", label: str = "matrix"
) -> DataFrame:
    """``matrix, i, j, value``: the non-zero, non-NULL cells of dense rows (j is 0-based)."""
    cells = df.select(
        F.col(label).alias("matrix"),
        F.col(row).alias("i"),
        F.posexplode(values).alias("j", "value"),
    )
    return cells.where(F.col("value").isNotNull() & (F.col("value") != F.lit(0.0)))


def matrix_row_stats(
    df: DataFrame, row: str = "row_id", values: str = "vals", label: str = "matrix"
) -> DataFrame:
    """``matrix, n_rows, nonzero, width`` per matrix label, counted row by row (no explode)."""
    v = F.col(values)
    nonzero = F.size(F.filter(v, lambda x: x.isNotNull() & (x != F.lit(0.0))))
    return df.groupBy(label).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(F.coalesce(nonzero, F.lit(0))), F.lit(0)).cast("bigint").alias("nonzero"),
        F.coalesce(F.max(F.coalesce(F.size(v), F.lit(0))), F.lit(0)).cast("int").alias("width"),
    ).withColumnRenamed(label, "matrix")


def cross_product(df: DataFrame, values: str = "vals", label: str = "matrix") -> DataFrame:
    """``matrix, i, j, value``: each matrix's transpose times the matrix, from its dense rows.

    Holds the column pairs that some row has non-zero in both columns. A row multiplies its own
    non-zero cells, so rows never meet before the partial sums; only pairs with i <= j are
    summed, since the product is symmetric.
    """
    numbered = F.transform(values, lambda v, k: F.struct(k.alias("k"), v.alias("v")))
    cells = F.filter(numbered, lambda c: c["v"].isNotNull() & (c["v"] != F.lit(0.0)))
    rows = df.select(F.col(label).alias("matrix"), cells.alias("cells"))
    left = rows.select("matrix", "cells", F.explode("cells").alias("a"))
    pairs = left.select("matrix", "a", F.explode(F.filter("cells", lambda b: b["k"] >= F.col("a.k"))).alias("b"))
    upper = pairs.groupBy("matrix", F.col("a.k").alias("i"), F.col("b.k").alias("j")).agg(
        F.sum(F.col("a.v") * F.col("b.v")).alias("value")
    )
    place = F.struct("i", "j")
    mirrored = F.struct(F.col("j").alias("i"), F.col("i").alias("j"))
    places = F.when(F.col("i") == F.col("j"), F.array(place)).otherwise(F.array(place, mirrored))
    return upper.select("matrix", F.explode(places).alias("at"), "value").select("matrix", "at.i", "at.j", "value")
