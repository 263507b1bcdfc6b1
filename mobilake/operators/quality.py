"""Data-quality checks that return the violating rows instead of failing.

Each check is one Spark plan over the whole table: a filter, an aggregation
or an anti join.  None of them gathers a table on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _missing(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_columns(df: DataFrame, cols: Sequence[str], name: str = "columna", nan: bool = True) -> DataFrame:
    """One row per input row and listed column that holds a null (or NaN, unless ``nan`` is false): the row plus the column name.

    Built as an array of the missing names per row, then exploded: one
    narrow pass, no shuffle.
    """
    return df.withColumn(name, F.explode(missing_names(df, cols, cols, nan)))


def missing_names(df: DataFrame, cols: Sequence[str], names: Sequence[str], nan: bool = True) -> Column:
    """The names of a row's columns that hold a null (or NaN, unless ``nan`` is false), in the given order."""
    found = F.array(*[F.when(_missing(df, c) if nan else F.col(c).isNull(), F.lit(name)) for c, name in zip(cols, names, strict=True)])
    return F.filter(found, lambda x: x.isNotNull())


def key_counts(df: DataFrame, keys: Sequence[str], name: str = "filas") -> DataFrame:
    """Key values that are null or held by more than one row, with their row counts."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return counted.where(null_key | (F.col(name) > 1))


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose key is null or shared with another row (one row per holder)."""
    nulls = F.lit(False)
    for k in keys:
        nulls = nulls | F.col(k).isNull()
    bad = key_counts(df, keys).where(~nulls).select(*keys)
    return df.join(bad, list(keys), "left_semi").unionByName(df.where(nulls))


def check_domain(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose value is outside the allowed list (exact match); nulls pass."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))


def domain_violation_counts(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Offending values with the number of rows holding each."""
    return check_domain(df, column, allowed).groupBy(F.col(column).alias("valor")).agg(
        F.count(F.lit(1)).alias("filas")
    )


def check_foreign_key(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows with a non-null key that no parent holds."""
    keys = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    return child.where(F.col(child_key).isNotNull()).join(keys, F.col(child_key) == F.col("_pk"), "left_anti")


def orphan_counts(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Orphan key values with the number of child rows holding each.

    The child is aggregated per key before the anti join, so the join sees
    one row per key value whatever the child's size or skew.
    """
    per_key = child.where(F.col(child_key).isNotNull()).groupBy(child_key).agg(F.count(F.lit(1)).alias("filas"))
    return check_foreign_key(per_key, parent, child_key, parent_key)


def audit_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count, in one plan."""
    parts = [df.agg(F.count(F.lit(1)).alias("filas")).select(F.lit(name).alias("tabla"), "filas") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: the table's rows, those without a value there, and the distinct values."""

    def counted(name: str, df: DataFrame) -> DataFrame:
        own = [F.struct(F.lit(c).alias("columna"), F.count(F.lit(1)).alias("filas"), F.count_if(_missing(df, c)).alias("nulos"),
                        F.count_distinct(F.when(~_missing(df, c), F.col(c))).alias("distintos")) for c in df.columns]
        return df.agg(F.array(*own).alias("found")).select(F.lit(name).alias("tabla"), F.inline("found"))

    return reduce(DataFrame.unionByName, [counted(name, df) for name, df in tables.items()])


def compare_contents(expected: DataFrame, loaded: DataFrame) -> DataFrame:
    """Compare two tables row by row, in whatever order, repeats included.

    Returns one row: ``filas_origen`` and ``filas_cargadas``, the rows of each; ``faltan``, expected rows that the loaded
    table lacks; ``sobran``, its rows beyond the expected ones.  A changed row counts in both.  Null equals
    null and NaN equals NaN.  Equal rows are counted on each side before the shuffle, so a row
    repeated a million times moves as one.
    """
    sides = expected.withColumn("_side", F.lit(1)).unionByName(loaded.withColumn("_side", F.lit(-1)))
    rows = sides.groupBy(*expected.columns).agg(F.count_if(F.col("_side") == 1).alias("_a"), F.count_if(F.col("_side") == -1).alias("_b"))
    return rows.agg(*[
        F.coalesce(F.sum(total), F.lit(0)).cast("long").alias(name) for name, total in {
            "filas_origen": F.col("_a"), "filas_cargadas": F.col("_b"),
            "faltan": F.greatest(F.col("_a") - F.col("_b"), F.lit(0)), "sobran": F.greatest(F.col("_b") - F.col("_a"), F.lit(0)),
        }.items()
    ])


def audit_contents(tables: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """``compare_contents`` of several tables, each given as (expected, loaded), in one plan."""
    found = [compare_contents(*both).select(F.lit(name).alias("tabla"), "*") for name, both in tables.items()]
    return reduce(DataFrame.unionByName, found)


def describe_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """What each column of each table holds: type, rows, rows without a value, distinct values, least and greatest value.

    One scan and one partial aggregation per table.  Distinct values come from sketches of a fixed size: exact up to
    16,384 of them, beyond that with a standard error of 0.8 %.  Blank text is a value; null and NaN are none.
    """

    def described(name: str, df: DataFrame) -> DataFrame:
        def entry(c: str):
            value = F.when(~_missing(df, c), F.col(c))
            # a null must not be hashed: its hash would count as a value
            sketch = F.theta_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), 14)
            return F.struct(
                F.lit(c).alias("columna"), F.lit(df.schema[c].dataType.simpleString().upper()).alias("tipo"), F.count(F.lit(1)).alias("filas"),
                F.count_if(_missing(df, c)).alias("ausentes"), F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long").alias("distintos"),
                F.min(value).cast("string").alias("minimo"), F.max(value).cast("string").alias("maximo"),
            )

        return df.agg(F.array(*map(entry, df.columns)).alias("found")).select(F.lit(name).alias("conjunto"), F.inline("found"))

    return reduce(DataFrame.unionByName, [described(name, df) for name, df in tables.items()])
