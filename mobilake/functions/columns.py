"""Row-wise value functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_integer(c: Column | str) -> Column:
    """Integer cast that truncates fractions; text such as '7.0' passes through double."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double").cast("int")


def argmax_column(cols: Sequence[str]) -> Column:
    """Name of the row's largest column; on a tie the first listed wins."""
    values = F.array(*[F.col(c) for c in cols])
    names = F.array(*[F.lit(c) for c in cols])
    return F.element_at(names, F.array_position(values, F.greatest(*[F.col(c) for c in cols])).cast("int"))


def format_message(template: str, *cols: Column | str) -> Column:
    """A printf-style sentence per row, e.g. a report line for each result row."""
    return F.format_string(template, *cols)
