"""Column functions on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mobilake.functions import (
    argmax_column,
    date_of,
    format_date,
    hour_of,
    iso_week,
    iso_week_year,
    parse_timestamp,
    time_of_day,
    to_integer,
    weekday_name,
)


def test_time_of_day_ignores_session_zone_gap(spark):
    # 2024-03-31 02:30 does not exist in Europe/Madrid; a naive value must print as stored.
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2024, 3, 31, 2, 30, 15, 500000),), (None,)], "ts timestamp_ntz"
        )
        got = [r[0] for r in df.select(time_of_day("ts")).collect()]
        hours = [r[0] for r in df.select(hour_of("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == ["02:30:15", None]
    assert hours == [2, None]


def test_dates_weekdays_and_iso_weeks(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2024, 1, 1),), (dt.date(2025, 1, 5),)], "d date")
    rows = df.select(weekday_name("d"), iso_week("d"), iso_week_year("d"), format_date("d")).collect()
    assert [tuple(r) for r in rows] == [
        ("Monday", 1, 2025, "2024-12-30"),
        ("Monday", 1, 2024, "2024-01-01"),
        ("Sunday", 1, 2025, "2025-01-05"),
    ]


def test_date_of_naive_timestamp(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 59, 59),)], "ts timestamp_ntz")
    assert df.select(date_of("ts")).first()[0] == dt.date(2024, 1, 1)


def test_argmax_first_listed_wins_a_tie(spark):
    df = spark.createDataFrame([(1, 5, 5, 2), (9, 1, 1, 9), (0, 0, 0, 0)], "coches long, motos long, camiones long, buses long")
    got = [r[0] for r in df.select(argmax_column(["coches", "motos", "camiones", "buses"])).collect()]
    assert got == ["motos", "coches", "coches"]


def test_to_integer_truncates_text_with_fraction(spark):
    df = spark.createDataFrame([("7.0",), ("7.9",), (None,)], "h string")
    assert [r[0] for r in df.select(to_integer("h")).collect()] == [7, 7, None]


def test_parse_timestamp_rejects_garbage(spark):
    df = spark.createDataFrame([("2024-01-01 10:00:00",), ("not a time",)], "t string")
    with pytest.raises(Exception):
        df.select(parse_timestamp("t", ["yyyy-MM-dd HH:mm:ss"])).collect()
    ok = spark.createDataFrame([("2024-01-01 10:00:00.25",)], "t string").select(parse_timestamp("t")).first()[0]
    assert ok == dt.datetime(2024, 1, 1, 10, 0, 0, 250000)


def test_parse_timestamp_tries_formats_in_order(spark):
    df = spark.createDataFrame([("01/02/2024 10:00",), ("2024-02-01 11:00:00",)], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t", ["yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm"])).collect()]
    assert got == [dt.datetime(2024, 2, 1, 10, 0), dt.datetime(2024, 2, 1, 11, 0)]
