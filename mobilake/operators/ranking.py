"""Sorting, top-k and per-group top-k.

Ties never depend on partitioning: every order ends in ascending keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10) -> DataFrame:
    """Global top-k; Spark plans it as a per-partition top-k then a merge."""
    return df.orderBy(*order).limit(k)


def sort_desc(df: DataFrame, desc_cols: Sequence[str], asc_cols: Sequence[str] = ()) -> DataFrame:
    """Full sort, descending with nulls first on ``desc_cols``, then ascending tie-breakers."""
    return df.orderBy(*[F.col(c).desc_nulls_first() for c in desc_cols], *[F.col(c).asc() for c in asc_cols])


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rango",
    salt_buckets: int = 64,
    salt_cols: Sequence[str] = (),
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k without gaps.

    A plain window over the group would send a whole group to one task, and a
    handful of groups (rider types) each hold millions of rows.  So the rows
    are first ranked inside (group, salt) buckets, where the salt hashes
    ``salt_cols``; only the k best of each bucket survive, and the final
    window sees at most ``k * salt_buckets`` rows per group.  The k best of a
    group are always among the k best of their own buckets, so the result is
    exact.
    """
    if salt_cols:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salt_buckets))
        bucketed = df.withColumn("_salt", salt)
        w_local = Window.partitionBy(*keys, "_salt").orderBy(*order)
        df = bucketed.withColumn("_r", F.row_number().over(w_local)).where(F.col("_r") <= k).drop("_r", "_salt")
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)
