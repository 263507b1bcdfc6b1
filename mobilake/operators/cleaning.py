"""Row cleaning and schema conformance.

The feeds are cleaned the same way everywhere: rows equal in every column are
collapsed to one copy, then rows holding a null (or NaN) in any column are
dropped.  The two steps commute, because a group of exact copies either all
hold a missing value or none do, so the null filter runs first: it reaches the
Parquet scan and shrinks the deduplication shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StructType, TimestampNTZType, TimestampType

from mobilake.functions import weekday_name


def dedupe_rows(df: DataFrame, copy_key: Sequence[str] | None = None) -> DataFrame:
    """Keep one copy of rows that are equal in every column.

    ``copy_key`` names columns that a table promises identify exact copies
    (two rows equal on it are equal everywhere).  Rows are then grouped on
    the key (plus any variable-width columns, which are equal within a group
    of copies anyway) and the fixed-width columns taken with ``any_value``:
    the aggregation stays hash-based, and Catalyst drops the columns a query
    never uses before the shuffle.
    """
    if not copy_key:
        return df.dropDuplicates()
    if df.isStreaming:
        # On a stream, deduplication keeps the seen keys in the state store.
        return df.dropDuplicates(list(copy_key))
    keys = list(copy_key) + [f.name for f in df.schema.fields if f.name not in copy_key and not _fixed_width(f.dataType)]
    rest = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.any_value(c).alias(c) for c in rest]).select(*df.columns)


def _fixed_width(t) -> bool:
    return isinstance(t, (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, or a NaN in a floating column, in any (listed) column.

    Written as one IS NOT NULL per column, so the checks reach the Parquet
    scan as pushed filters.
    """
    cols = list(subset) if subset else df.columns
    types = dict(df.dtypes)
    cond = None
    for c in cols:
        ok = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
        cond = ok if cond is None else cond & ok
    return df if cond is None else df.where(cond)


def clean(df: DataFrame, copy_key: Sequence[str] | None = None) -> DataFrame:
    """Exact duplicates collapsed to one copy, then incomplete rows dropped."""
    return dedupe_rows(drop_incomplete(df), copy_key)


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and alias columns in mapping order, keeping repeated rows."""
    return df.select([F.col(src).alias(dst) for src, dst in mapping.items()])


def enrich_if_dated(df: DataFrame, column: str = "fecha", name: str = "dia_semana") -> DataFrame:
    """Append the weekday name of a date column when the table has one."""
    if column not in df.columns:
        return df
    return df.withColumn(name, weekday_name(F.col(column).cast("date")))


def conform_schema(df: DataFrame, schema: StructType, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Rename, reorder and cast columns by name to a target schema.

    Columns are matched by name, never by position, so a source whose column
    order differs from the table still lands in the right places.  Missing
    columns fail the query.
    """
    renames = dict(renames or {})
    source_of = {dst: src for src, dst in renames.items()}
    cols: list[Column] = []
    for field in schema.fields:
        src = source_of.get(field.name, field.name)
        if src not in df.columns:
            raise ValueError(f"column {src!r} missing for target column {field.name!r}")
        cols.append(F.col(src).cast(field.dataType).alias(field.name))
    return df.select(cols)
