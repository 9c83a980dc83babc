"""How many users groups share, from one small summary per group.

A summary is a theta sketch: of all hashes of a group's users it keeps the smallest few. It has a fixed largest size,
takes in more users at any time, and two summaries tell how many users are in both groups, in either, or in one alone.
With ``SIZE_BITS`` of 16 each of these is off by about 0.4 % of the users in either group (one standard deviation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE_BITS = 16


def summaries(df: DataFrame, group: str, user: str) -> DataFrame:
    """``group, users``: a summary of the distinct users of each group. Rows without a group or user don't count."""
    rows = df.where(F.col(group).isNotNull() & F.col(user).isNotNull())
    return rows.groupBy(group).agg(F.theta_sketch_agg(user, SIZE_BITS).alias("users"))


def add_summaries(stored: DataFrame, more: DataFrame, group: str) -> DataFrame:
    """Stored summaries with those of further rows added; adding the same rows again changes nothing."""
    return stored.select(group, "users").unionByName(more.select(group, "users")).groupBy(group).agg(F.theta_union_agg("users", SIZE_BITS).alias("users"))


def overlaps(stored: DataFrame, group: str) -> DataFrame:
    """``group_a, group_b, n_a, n_b, n_both, n_only_a, n_only_b, n_either`` for every two groups, estimated.

    The result has a row for every two groups, so it grows with the square of their number, not with the users.
    """
    a = stored.select(F.col(group).alias(f"{group}_a"), F.col("users").alias("_a"))
    b = stored.select(F.col(group).alias(f"{group}_b"), F.col("users").alias("_b"))
    sizes = {
        "n_a": F.col("_a"), "n_b": F.col("_b"), "n_both": F.theta_intersection("_a", "_b"), "n_only_a": F.theta_difference("_a", "_b"),
        "n_only_b": F.theta_difference("_b", "_a"), "n_either": F.theta_union("_a", "_b", SIZE_BITS),
    }
    pairs = a.join(b, F.col(f"{group}_a") < F.col(f"{group}_b"))
    return pairs.select(f"{group}_a", f"{group}_b", *(F.theta_sketch_estimate(c).alias(name) for name, c in sizes.items()))
