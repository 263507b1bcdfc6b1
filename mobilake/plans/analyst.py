"""Analyst SQL surface: ad-hoc templated SQL, saved results and drill-down to detail rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilake.operators.joins import semi_filter
from mobilake.operators.ranking import top_k


def run_sql(spark: SparkSession, text: str, params: Mapping | None = None, **views: DataFrame) -> DataFrame:
    """SQL over named DataFrames (referenced as ``{name}`` in the text).

    Parameters are bound as values (``:name`` markers), never pasted into the
    text, so a value holding quotes or SQL is matched literally.
    """
    return spark.sql(text, args=dict(params or {}), **views)


def drill_to_detail(fact: DataFrame, condition: Column, order: list[Column], limit: int = 5000) -> DataFrame:
    """Detail rows of a fact behind a dashboard filter, the first ``limit`` under ``order``."""
    return top_k(fact.where(condition), order, limit)


def drill_through(
    fact: DataFrame, dims: Mapping[str, tuple[DataFrame, str]], filters: Mapping[str, Mapping[str, object]], order: Sequence[Column], limit: int = 5000
) -> DataFrame:
    """Detail rows of a fact behind filters on several dimensions at once, the first ``limit`` under ``order``.

    ``dims`` maps a name to a dimension and the key that it shares with the fact.  ``filters`` maps the name of a dimension, or
    ``"fact"``, to the wanted value, or list of values, of its columns.  A fact row appears once however many rows of a
    dimension match.  On a fact partitioned by a dimension's key, Spark reads only the partitions that the filter leaves.
    """
    def chosen(df: DataFrame, wanted: Mapping[str, object]) -> DataFrame:
        for column, value in wanted.items():
            df = df.where(F.col(column).isin(value) if isinstance(value, (list, tuple, set)) else F.col(column) == F.lit(value))
        return df

    unknown = set(filters) - set(dims) - {"fact"}
    if unknown:
        raise ValueError(f"filters on unknown dimensions: {sorted(unknown)}")
    rows = chosen(fact, filters.get("fact", {}))
    for name, (dim, key) in dims.items():
        if filters.get(name):
            rows = semi_filter(rows, chosen(dim, filters[name]), key)
    return top_k(rows.select(fact.columns), list(order), limit)
