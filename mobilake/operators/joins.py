"""Joins used by the models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilake.session import shared_dir


def join_dimension(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Inner join of a fact to a dimension on its key; unmatched rows on either side drop out.

    Spark picks the algorithm from runtime sizes (adaptive execution turns a
    sort-merge join into a broadcast join only when a side proves small).
    """
    return fact.join(dim, fact[fact_key] == dim[dim_key], "inner")


def semi_filter(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose key appears in the (filtered) dimension."""
    return fact.join(dim.select(key).where(F.col(key).isNotNull()), key, "left_semi")


def anti_filter(fact: DataFrame, gone: DataFrame, key: str) -> DataFrame:
    """Fact rows whose key does not appear in ``gone``; rows with a null key stay."""
    return fact.join(gone.select(key).where(F.col(key).isNotNull()), key, "left_anti").select(fact.columns)


def stored_keys(df: DataFrame, most_sent: int = 5_000_000) -> DataFrame:
    """The distinct rows of a narrow ``df``, computed once; up to ``most_sent`` of them go to every executor in joins.

    Spark knows the size of such a list only after it has begun to shuffle the other side, so large tables would move for a few keys.
    """
    shared_dir(df.sparkSession)
    keys = df.distinct().checkpoint()
    return F.broadcast(keys) if keys.count() <= most_sent else keys
