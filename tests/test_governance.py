"""Content audits, the column catalogue, erasure of riders and the occupancy fact as a SQL function, on small tables made up here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mobilake.operators.quality import audit_contents, describe_columns
from mobilake.plans import erasure
from mobilake.plans.analyst import drill_through
from mobilake.plans.parking import occupancy_fact, occupancy_swing_before_after, register_occupancy_function
from mobilake.plans.riders import rider_type_history


def test_contents_are_compared_row_by_row(spark):
    def table(*rows):
        return spark.createDataFrame(rows, "k long, v double, t string")

    nan = float("nan")
    wanted = table((1, 1.0, "a"), (2, 2.0, "b"), (3, nan, None), (3, nan, None), (None, None, ""))
    found = audit_contents({
        "reordered": (wanted, table((None, None, ""), (3, nan, None), (2, 2.0, "b"), (3, nan, None), (1, 1.0, "a"))),
        "swapped": (wanted, table((1, 2.0, "a"), (2, 1.0, "b"), (3, nan, None), (3, nan, None), (None, None, ""))),
        "repeat": (wanted, table((1, 1.0, "a"), (2, 2.0, "b"), (3, nan, None), (None, None, ""), (None, None, ""))),
        "lost": (wanted, table().where("false")),
        "empty": (table(), table()),
    })
    assert {tuple(r) for r in found.collect()} == {("reordered", 5, 5, 0, 0), ("swapped", 5, 5, 2, 2), ("repeat", 5, 5, 1, 1), ("lost", 5, 0, 5, 0), ("empty", 0, 0, 0, 0)}


def test_columns_are_described(spark):
    df = spark.createDataFrame(
        [(1, float("nan"), "", True, dt.date(2024, 1, 2)), (2, 0.5, "ñ", False, None), (2, -3.0, "a ", None, dt.date(2023, 1, 1)), (None, 0.5, None, False, None)],
        "n int, x double, t string, b boolean, d date",
    )
    got = {(r.conjunto, r.columna): tuple(r)[2:] for r in describe_columns({"t": df, "none": df.where("false")}).collect()}
    assert got["t", "n"] == ("INT", 4, 1, 2, "1", "2")
    assert got["t", "x"] == ("DOUBLE", 4, 1, 2, "-3.0", "0.5")
    assert got["t", "t"] == ("STRING", 4, 1, 3, "", "ñ")
    assert got["t", "b"] == ("BOOLEAN", 4, 1, 2, "false", "true")
    assert got["t", "d"] == ("DATE", 4, 2, 2, "2023-01-01", "2024-01-02")
    assert got["none", "x"] == ("DOUBLE", 0, 0, 0, None, None)
    many = describe_columns({"t": spark.range(200_000).select(F.col("id").cast("string").alias("id"))}).first()
    assert abs(many.distintos - 200_000) < 10_000


def _rows(spark, root):
    return {name: sorted(map(str, spark.read.parquet(f"{root}/{name}").collect())) for name in [*erasure.RIDER_DATASETS, erasure.TRACK_DATASET]}


def test_an_erasure_that_stops_midway_is_finished_by_the_next_run(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "lake")
    for name in erasure.RIDER_DATASETS:
        spark.createDataFrame([(1, 7), (2, 8), (3, None), (1, 7), (4, 7)], "id long, usuario_id long").write.parquet(f"{root}/{name}")
    spark.createDataFrame([(1, 5), (2, 5), (4, 6), (9, 6)], "viaje_id long, bicicleta_id long").write.parquet(f"{root}/{erasure.TRACK_DATASET}")
    before, riders, write = _rows(spark, root), spark.createDataFrame([(7,), (7,), (None,)], "usuario_id long"), erasure.write_dataset

    def stop_at(name):
        def failing(df, path):
            if path.endswith(name):
                raise RuntimeError("made to stop")
            return write(df, path)
        monkeypatch.setattr(erasure, "write_dataset", failing)
        with pytest.raises(RuntimeError, match="made to stop"):
            erasure.erase_riders(spark, riders, root, f"{tmp_path}/journal")
        monkeypatch.setattr(erasure, "write_dataset", write)

    stop_at("rows/warehouse/dim_usuario")
    assert _rows(spark, root) == before
    stop_at("lake/recovery/bicimad_usos")
    first = {tuple(r) for r in erasure.erase_riders(spark, riders, root, f"{tmp_path}/journal").collect()}
    assert first == {(name, 5, 3, 2) for name in erasure.RIDER_DATASETS} | {(erasure.TRACK_DATASET, 4, 2, 2)}
    after = _rows(spark, root)
    assert after["recovery/bicimad_usos"] == ["Row(id=2, usuario_id=8)", "Row(id=3, usuario_id=None)"]
    assert after[erasure.TRACK_DATASET] == ["Row(viaje_id=2, bicicleta_id=5)", "Row(viaje_id=9, bicicleta_id=6)"]
    again = erasure.erase_riders(spark, riders, root, f"{tmp_path}/journal").collect()
    assert all(r.filas_borradas == 0 and r.filas_antes == r.filas_despues == 2 for r in again) and _rows(spark, root) == after


def test_occupancy_function_takes_dates_and_reads_only_those(spark, tmp_path):
    day = dt.date(2024, 12, 28)
    rows = [(p, day + dt.timedelta(days=d), float((d * 37 + h * p) % 90)) for p in (1, 2) for d in range(9) for h in range(5)]
    spark.createDataFrame(rows, "aparcamiento_id long, fecha date, porcentaje_ocupacion double").write.parquet(str(tmp_path / "o"))
    readings = spark.read.parquet(str(tmp_path / "o"))
    register_occupancy_function(readings)
    got = spark.sql("SELECT * FROM hecho_ocupacion(DATE'2024-12-29', DATE'2025-01-03')")
    want = occupancy_fact(readings.where("fecha BETWEEN '2024-12-29' AND '2025-01-03'"))
    for found, wanted in zip(sorted(got.collect()), sorted(want.collect()), strict=True):
        assert tuple(found) == pytest.approx(tuple(wanted))
    assert "GreaterThanOrEqual(fecha,2024-12-29)" in got._jdf.queryExecution().executedPlan().toString()
    same = (day, dt.date(2025, 1, 1))
    for r in occupancy_swing_before_after(readings, same, same).collect():
        assert (r.diaria_antes, r.semanal_antes) == (r.diaria_despues, r.semanal_despues)
    half = occupancy_swing_before_after(readings, same, (dt.date(2030, 1, 1), dt.date(2030, 1, 2))).collect()
    assert len(half) == 2 and all(r.diaria_despues is None for r in half)


def test_periods_of_riders_across_months(spark):
    def at(month, day, hour=8):
        return dt.datetime(2024, month, day, hour)

    trips = [(1, 5, "anual ", at(1, 1)), (2, 5, "Anual", at(2, 1)), (3, 5, "OCASIONAL", at(2, 2)), (4, 5, "Anual", at(2, 2)), (5, 5, "Ocasional", at(3, 1)),
             (6, 5, "otro", at(3, 2)), (7, 5, "Ocasional", at(4, 1)), (8, 5, "Anual", at(4, 2)), (9, 6, "otro", at(1, 1))]
    got = rider_type_history(spark.createDataFrame(trips, "id long, usuario_id long, tipo_usuario string, fecha_hora_inicio timestamp_ntz")).orderBy("desde").collect()
    assert [tuple(r) for r in got] == [(5, "Anual", at(1, 1), at(3, 1), 4), (5, "Ocasional", at(3, 1), at(4, 2), 2), (5, "Anual", at(4, 2), None, 1)]


def test_filters_on_several_dimensions_prune_the_fact_and_keep_trips_once(spark, tmp_path):
    trips = [(i, i % 5, f"2024-01-0{1 + i % 4}", i % 3) for i in range(60)]
    spark.createDataFrame(trips, "id long, usuario_id long, fecha string, dock long").write.partitionBy("fecha").parquet(str(tmp_path / "f"))
    # rider 2 is listed twice with the wanted type
    spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "b"), (None, "b")], "usuario_id long, tipo string").write.parquet(str(tmp_path / "r"))
    spark.createDataFrame([(dt.date(2024, 1, d), "impar par".split()[1 - d % 2]) for d in range(1, 5)], "fecha date, clase string").write.parquet(str(tmp_path / "d"))
    fact, riders, days = (spark.read.parquet(str(tmp_path / n)) for n in "frd")
    dims = {"riders": (riders, "usuario_id"), "days": (days, "fecha")}
    found = drill_through(fact, dims, {"riders": {"tipo": "b"}, "days": {"clase": "par"}, "fact": {"dock": [0, 1]}}, [F.col("id")], 7)
    want = [i for i, user, day, dock in trips if user in (2, 3) and int(day[-1]) % 2 == 0 and dock in (0, 1)]
    assert [r["id"] for r in found.collect()] == want[:7] and found.columns == fact.columns
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString()
    assert drill_through(fact, dims, {}, [F.col("id")], 100).count() == 60
    with pytest.raises(ValueError, match="docks"):
        drill_through(fact, dims, {"docks": {"id": 1}}, [F.col("id")])
