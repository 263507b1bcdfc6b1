"""Inputs that once lost rows or gave wrong values: dump layouts, naive times in a zone with summer time, moved trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mobilake.functions.time import as_utc, format_date, from_utc, parse_timestamp
from mobilake.operators.graph import pagerank
from mobilake.plans.quality import trip_duration_mismatches
from mobilake.schemas import struct_of
from mobilake.sources import catalog, dump
from mobilake.sources.csv import read_csv
from mobilake.sources.lake import write_dataset

LONG = "x" * 300_000
# made up for the test: comments, blank lines and text that look like the end of a statement
DUMP = f"""-- a dump; with a comment
DROP TABLE IF EXISTS t;
CREATE TABLE t (a INT, b TEXT);

-- rows of t;
INSERT INTO t (a, b) VALUES
(1, 'one;
two'),
-- between tuples;
(2, '{LONG}');

INSERT INTO u (a, b) VALUES
(9, 'other');

INSERT INTO t (a, b) VALUES
(3, 'it''s (fine), \\'really\\'');
"""


@pytest.fixture
def madrid(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_dump_with_comments_blank_lines_and_long_text(spark, tmp_path, ending):
    (tmp_path / "d.sql").write_bytes(DUMP.replace("\n", ending).encode())
    rows = dump.read_dump_rows(spark, str(tmp_path / "d.sql"), "t", struct_of("a INT, b STRING")).orderBy("a").collect()
    assert [tuple(r) for r in rows] == [(1, f"one;{ending}two"), (2, LONG), (3, "it's (fine), 'really'")]


def test_dump_with_unreadable_rest_fails(spark, tmp_path):
    (tmp_path / "d.sql").write_text("INSERT INTO t (a, b) VALUES\n(1, 'x') oops\n(2, 'y');\n")
    with pytest.raises(Exception, match="cannot read this part"):
        dump.read_dump_rows(spark, str(tmp_path / "d.sql"), "t", struct_of("a INT, b STRING")).collect()


def test_naive_times_ignore_the_session_zone(madrid, tmp_path):
    gap = dt.datetime(2024, 3, 31, 2, 30)
    df = madrid.createDataFrame([("2024-03-31 02:30:00", gap)], "s string, t timestamp_ntz")
    got = df.select(parse_timestamp("s", ["dd/MM/yyyy HH:mm:ss", "yyyy-MM-dd HH:mm:ss"]), from_utc(as_utc("t"))).first()
    assert tuple(got) == (gap, gap)
    assert df.select(format_date(F.lit(None).cast("timestamp_ntz"))).first()[0] is None
    (tmp_path / "f.csv").write_text("id,t\n1,2024-03-31 02:30:00\n")
    assert read_csv(madrid, str(tmp_path / "f.csv"), struct_of("id INT, t TIMESTAMP_NTZ")).first()["t"] == gap
    trip = [(1, dt.datetime(2024, 3, 31, 1, 50), dt.datetime(2024, 3, 31, 3, 10), 4800), (2, dt.datetime(2024, 3, 31, 2, 50), dt.datetime(2024, 3, 31, 3, 10), 1200)]
    trips = madrid.createDataFrame(trip, "id long, fecha_hora_inicio timestamp_ntz, fecha_hora_fin timestamp_ntz, duracion_segundos long")
    assert trip_duration_mismatches(trips).count() == 0


@pytest.mark.parametrize("line", ["1,2024", "1", "1,2024-01-01 00:00:00,surplus"])
def test_csv_refuses_partial_dates_and_wrong_field_counts(spark, tmp_path, line):
    (tmp_path / "f.csv").write_text(f"id,t\n{line}\n")
    with pytest.raises(Exception):
        read_csv(spark, str(tmp_path / "f.csv"), struct_of("id INT, t TIMESTAMP_NTZ")).collect()


def test_upsert_moves_the_only_trip_of_a_date(spark, tmp_path):
    table = catalog.create_partitioned_table(spark, "moves", "trips", "id BIGINT, fecha DATE", "fecha", str(tmp_path / "t"))
    rows = lambda *r: spark.createDataFrame([(i, dt.date(2024, 1, d)) for i, d in r], "id long, fecha date")
    rows((1, 1), (2, 2)).write.insertInto(table, overwrite=True)
    for _ in range(2):
        catalog.merge_by_key(rows((1, 3)), table, "id", "fecha")
    assert sorted((r["id"], r["fecha"].day) for r in spark.table(table).collect()) == [(1, 3), (2, 2)]
    with pytest.raises(ValueError):
        catalog.merge_by_key(rows((5, 3), (5, 4)), table, "id", "fecha")


def test_upsert_reads_only_the_partitions_it_rewrites(spark, tmp_path):
    table = catalog.create_partitioned_table(spark, "pruned", "trips", "id BIGINT, fecha DATE", "fecha", str(tmp_path / "t"))
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    spark.createDataFrame([*enumerate(days), (9, None)], "id long, fecha date").write.insertInto(table, overwrite=True)
    kept = catalog.in_partitions(spark.table(table), "fecha", [days[1], None])
    assert sorted(r["id"] for r in kept.collect()) == [1, 9]
    assert all("fecha=2024-01-02" in f or "__HIVE_DEFAULT_PARTITION__" in f for f in kept.inputFiles())


@pytest.mark.parametrize("name", ["with space", "año", "plain"])
def test_overwriting_the_own_input_is_refused(spark, tmp_path, name):
    path = str(tmp_path / name)
    write_dataset(spark.range(3), path)
    for target in (path, "file:" + path, "file://" + path):
        with pytest.raises(ValueError):
            write_dataset(spark.read.parquet(path).where("id > 1"), target)


def test_ranks_with_dangling_nodes_and_without_convergence(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0), (1, 4, 2.0)], "src long, dst long, w double")
    got = {r["node"]: r["rank"] for r in pagerank(edges).collect()}
    want, out = dict.fromkeys(got, 0.25), {1: {2: 1 / 3, 4: 2 / 3}, 2: {3: 1}, 3: {1: 1}, 4: {n: 0.25 for n in got}}
    for _ in range(300):
        want = {v: 0.15 / 4 + 0.85 * sum(want[u] * out[u].get(v, 0) for u in got) for v in got}
    assert all(got[v] == pytest.approx(want[v], abs=1e-9) for v in want)
    with pytest.raises(RuntimeError):
        pagerank(edges, max_iter=2)
