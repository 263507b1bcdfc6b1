"""Column functions used by the mobility plans.

Every function returns a Spark ``Column`` built from JVM-side expressions, so
it stays inside whole-stage code generation.  Timestamps are naive
(``TIMESTAMP_NTZ``): nothing here goes through the session time zone.
"""

from mobilake.functions.time import (
    date_of,
    format_date,
    hour_of,
    iso_week,
    iso_week_year,
    parse_timestamp,
    time_of_day,
    weekday_name,
)
from mobilake.functions.columns import argmax_column, format_message, to_integer

__all__ = [
    "argmax_column",
    "date_of",
    "format_date",
    "format_message",
    "hour_of",
    "iso_week",
    "iso_week_year",
    "parse_timestamp",
    "time_of_day",
    "to_integer",
    "weekday_name",
]
