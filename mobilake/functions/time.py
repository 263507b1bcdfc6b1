"""Calendar and clock functions on naive timestamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Full English weekday names in Spark's dayofweek order (1 = Sunday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Microseconds on the clock between two naive timestamps.

    The difference is taken as an interval, since functions that count units first move both
    times into the session zone, where some do not exist.
    """
    return ((_col(end) - _col(start)).cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("bigint")


def as_utc(ts: ColumnOrName) -> Column:
    """A naive timestamp as the instant that UTC clocks show so, whatever the session zone."""
    return F.timestamp_micros(micros_between(_epoch(), ts))


def from_utc(instant: ColumnOrName) -> Column:
    """What a UTC clock shows at an instant, as a naive timestamp; undoes ``as_utc``."""
    return _epoch() + F.unix_micros(_col(instant)) * F.expr("INTERVAL '0.000001' SECOND")


def parse_timestamp(c: ColumnOrName, formats: Sequence[str] | None = None) -> Column:
    """Text to a naive timestamp; text that does not parse fails the query.

    Without ``formats`` the text must be ISO-like (``yyyy-MM-dd HH:mm:ss`` with
    optional fractions).  With several formats the first that parses wins, and
    text matching none of them still fails.
    """
    c = _col(c)
    if not formats:
        return c.cast("timestamp_ntz")
    if len(formats) == 1:
        return F.to_timestamp_ntz(c, F.lit(formats[0]))
    tried = F.coalesce(*[from_utc(F.try_to_timestamp(F.concat(c, F.lit(" UTC")), F.lit(f + " VV"))) for f in formats])
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.coalesce(tried, F.to_timestamp_ntz(c, F.lit(formats[0])))
    )


def date_of(ts: ColumnOrName) -> Column:
    """Calendar date of a naive timestamp."""
    return _col(ts).cast("date")


def hour_of(ts: ColumnOrName) -> Column:
    """Hour of day, 0 to 23, as an INT."""
    return F.hour(_col(ts)).cast("int")


def format_date(ts: ColumnOrName) -> Column:
    """``yyyy-MM-dd`` text of the date."""
    d = _col(ts).cast("date")
    return F.when(d.isNotNull(), F.format_string("%04d-%02d-%02d", F.year(d), F.month(d), F.dayofmonth(d)))


def time_of_day(ts: ColumnOrName) -> Column:
    """Zero-padded ``HH:mm:ss`` wall-clock text; fractions of a second dropped.

    Cut from the timestamp's own text, which is the same in every session zone, so a time
    that does not exist there (a daylight-saving gap) is printed as stored.  This takes less than half
    the time of formatting the fields.
    """
    return F.substring(F.substring_index(_col(ts).cast("string"), " ", -1), 1, 8)


def weekday_name(d: ColumnOrName) -> Column:
    """Full English weekday name ('Monday' ... 'Sunday')."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.dayofweek(_col(d)))


def iso_week(d: ColumnOrName) -> Column:
    """ISO-8601 week number, 1 to 53."""
    return F.weekofyear(_col(d)).cast("int")


def iso_week_year(d: ColumnOrName) -> Column:
    """ISO-8601 week-numbering year (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(d)).cast("int")
