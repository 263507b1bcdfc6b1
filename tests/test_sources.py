"""Sources and sinks as exact round trips on files the tests write."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import os
import uuid

import pytest

from mobilake.schemas import struct_of
from mobilake.sources import csv, dump
from mobilake.sources.lake import promote_dataset, write_dataset, write_mirrored, write_zone

SCHEMA = "id BIGINT, nombre STRING, ts TIMESTAMP_NTZ, x DOUBLE, n INT"


def test_csv_tokens_spaces_and_fractions(spark, tmp_path):
    path = tmp_path / "feed.csv"
    path.write_text(
        "id,nombre,ts,x,n\n"
        "1,Anual ,2024-01-01 10:00:00,1.5,3\n"
        "2,NA,2024-01-01 10:00:00.250000,null,N/A\n"
        "2,NA,2024-01-01 10:00:00.250000,null,N/A\n"
        "3,,,NaN,\n",
        encoding="utf-8",
    )
    rows = csv.read_csv(spark, str(path), struct_of(SCHEMA)).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [
        (1, "Anual ", dt.datetime(2024, 1, 1, 10, 0), 1.5, 3),
        (2, None, dt.datetime(2024, 1, 1, 10, 0, 0, 250000), None, None),
        (2, None, dt.datetime(2024, 1, 1, 10, 0, 0, 250000), None, None),
        (3, None, None, None, None),
    ]


@pytest.mark.parametrize("bad", ["x,Anual,2024-01-01 10:00:00,1.0,1", "1,Anual,yesterday,1.0,1", "1,Anual,2024-01-01 10:00:00,1.0,7.5"])
def test_csv_unparseable_text_fails(spark, tmp_path, bad):
    path = tmp_path / f"bad-{uuid.uuid4().hex}.csv"
    path.write_text("id,nombre,ts,x,n\n" + bad + "\n", encoding="utf-8")
    with pytest.raises(Exception):
        csv.read_csv(spark, str(path), struct_of(SCHEMA)).collect()


# A made-up dump for the test: two tables, escaped quotes both ways, comments between tuples,
# NULL against 'NULL', commas and parentheses inside strings, accents.
DUMP = """CREATE TABLE otra (id INT, nombre TEXT);
INSERT INTO otra (id, nombre) VALUES
(1, 'no debe aparecer');
CREATE TABLE edificios (id INT, nombre TEXT, direccion TEXT, superficie INT);
INSERT INTO edificios (id, nombre, direccion, superficie) VALUES
(1, 'O''Donnell', 'Calle A, 1 (bajo)', 100),
-- comentario (con paréntesis), y coma
(2, 'D\\'Artagnan', NULL, NULL),
(3, 'NULL', 'Peñalara; 3', 300);
INSERT INTO edificios (id, nombre, direccion, superficie) VALUES
(4, 'Año', '-- no es comentario', 400);
"""


def test_dump_rows_of_one_table(spark, tmp_path):
    path = tmp_path / "dump.sql"
    path.write_text(DUMP, encoding="utf-8")
    schema = struct_of("id BIGINT, nombre STRING, direccion STRING, superficie INT")
    rows = dump.read_dump_rows(spark, str(path), "edificios", schema).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [
        (1, "O'Donnell", "Calle A, 1 (bajo)", 100),
        (2, "D'Artagnan", None, None),
        (3, "NULL", "Peñalara; 3", 300),
        (4, "Año", "-- no es comentario", 400),
    ]


def test_dump_wrong_field_count_fails(spark, tmp_path):
    path = tmp_path / "short.sql"
    path.write_text("INSERT INTO t (a, b) VALUES\n(1, 'x'),\n(2);\n", encoding="utf-8")
    with pytest.raises(Exception):
        dump.read_dump_rows(spark, str(path), "t", struct_of("a BIGINT, b STRING")).collect()


def test_lake_writes_refuse_their_own_input(spark, tmp_path):
    root = str(tmp_path / "lake")
    stored = write_zone(spark.range(5), root, "processed", "numeros")
    with pytest.raises(ValueError):
        write_dataset(stored, f"{root}/processed/numeros")
    with pytest.raises(ValueError):
        promote_dataset(spark, f"{root}/processed/numeros", f"{root}/processed/numeros/")
    copy = promote_dataset(spark, f"{root}/processed/numeros", f"{root}/access/numeros")
    assert sorted(r[0] for r in copy.collect()) == list(range(5))
    assert spark.read.parquet(f"{root}/processed/numeros").count() == 5


def test_mirror_writes_both_roots_and_replaces(spark, tmp_path):
    roots = [str(tmp_path / "primary"), str(tmp_path / "recovery")]
    for _ in range(2):
        copy = write_mirrored(spark.range(7), roots, "processed", "numeros")
    assert copy.count() == 7
    assert spark.read.parquet(f"{roots[0]}/processed/numeros").count() == 7


def test_bound_parameters_are_matched_literally(spark):
    from mobilake.plans.analyst import run_sql

    # A made-up value that looks like SQL, to show it is never pasted into the text.
    trips = spark.createDataFrame([("Anual",), ("x' OR '1'='1",)], "tipo_usuario string")
    text = "SELECT count(*) AS n FROM {t} WHERE tipo_usuario = :tipo"
    assert run_sql(spark, text, {"tipo": "x' OR '1'='1"}, t=trips).first()["n"] == 1
    assert run_sql(spark, text, {"tipo": "Ocasional"}, t=trips).first()["n"] == 0


def test_partitioned_write_clusters_values_and_splits_a_hot_one(spark, tmp_path):
    # one day holds most rows; the others a few each, and one row repeats exactly
    hot, cold = dt.date(2024, 6, 1), [dt.date(2024, 6, d) for d in range(2, 12)]
    rows = [(i, hot, float(i)) for i in range(4000)] + [(10_000 + i, d, 1.0) for i, d in enumerate(cold * 3)]
    rows.append(rows[-1])
    df = spark.createDataFrame(rows, "id long, fecha date, v double").repartition(8)
    # Adaptive execution would merge these few kilobytes into one task; at real sizes it only merges
    # up to its advisory partition size, so the split is checked with merging off.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        path = write_dataset(df, str(tmp_path / "by_day"), ["fecha"])
    finally:
        spark.conf.set(key, previous)
    back = spark.read.parquet(path).select("id", "fecha", "v")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    files = {d: [f for f in os.listdir(tmp_path / "by_day" / f"fecha={d}") if f.endswith(".parquet")] for d in [hot, *cold]}
    assert all(len(files[d]) <= 2 for d in cold)
    assert len(files[hot]) > 1
