"""Grouped aggregates.

Every aggregate here is algebraic, so Spark computes a partial result in each
map task before the shuffle: a key holding a third of all rows still moves one
partial row per task.  Modal values are found by counting (group, value) pairs
and keeping the largest count, not by gathering a group's values in one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_value_by_count(count: Column | str, value: Column | str) -> Column:
    """Aggregate picking the value with the largest count; ties go to the smallest value.

    Use inside ``agg`` over rows that already hold one (value, count) per
    group.  It compares (-count, value) structs, so it needs no sort.
    """
    count = F.col(count) if isinstance(count, str) else count
    value = F.col(value) if isinstance(value, str) else value
    return F.min(F.struct((-count).alias("neg_count"), value.alias("value"))).getField("value")


def group_mode(df: DataFrame, keys: Sequence[str], column: str, name: str | None = None) -> DataFrame:
    """Most frequent value of ``column`` per group; ties go to the smallest value.

    Nulls are not candidates.  Two aggregations: counts per (keys, value),
    then the best count per key.
    """
    counted = df.where(F.col(column).isNotNull()).groupBy(*keys, column).agg(F.count(F.lit(1)).alias("_n"))
    return counted.groupBy(*keys).agg(top_value_by_count("_n", column).alias(name or column))


def pair_counts(df: DataFrame, origin: str, dest: str, name: str = "total_viajes") -> DataFrame:
    """Rows per directed (origin, destination) pair."""
    return df.groupBy(origin, dest).agg(F.count(F.lit(1)).alias(name))


def daily_stats(df: DataFrame, entity: str, date: str, value: str) -> DataFrame:
    """Mean, max, min and range of a value per entity and day."""
    return (
        df.groupBy(entity, date)
        .agg(F.avg(value).alias("media"), F.max(value).alias("maximo"), F.min(value).alias("minimo"))
        .withColumn("variacion_diaria", F.col("maximo") - F.col("minimo"))
    )


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation aggregate; null when undefined (under two rows or a constant column).

    Spark's ``corr`` raises on a constant column under ANSI mode, so this
    divides the co-moments with ``try_divide`` instead.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    denom = F.sqrt(sxx * syy)
    return F.when(denom > 0, F.try_divide(sxy, denom)).cast("double")


def correlate(df: DataFrame, pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """One row of Pearson coefficients, one per named (x, y) pair."""
    return df.agg(*[pearson(x, y).alias(name) for name, (x, y) in pairs.items()])
