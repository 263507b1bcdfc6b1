"""Streaming queries on small arrival files written by the test, stopped and restarted."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from mobilake.plans import bikes, parking
from mobilake.schemas import OCCUPANCY_RAW_DDL, TRAFFIC_RAW_DDL, TRIPS_RAW_DDL, struct_of
from mobilake.streaming import ingest, marts


def _arrive(folder, name, rows, schema, offset):
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
    path = f"{folder}/{name}.parquet"
    pq.write_table(table, path)
    stamp = time.time() - 1000 + offset
    os.utime(path, (stamp, stamp))


T0 = dt.datetime(2024, 6, 1, 8, 0)


def _trip(i, start, user=1, tipo="Anual", o=1, d=2, dist=1.0):
    return (i, user, tipo, o, d, start, start + dt.timedelta(minutes=10), 600, dist, 10, 20)


TRIP_ARROW = pa.schema([
    ("id", pa.int64()), ("usuario_id", pa.int64()), ("tipo_usuario", pa.string()), ("estacion_origen", pa.int64()),
    ("estacion_destino", pa.int64()), ("fecha_hora_inicio", pa.timestamp("us")), ("fecha_hora_fin", pa.timestamp("us")),
    ("duracion_segundos", pa.int64()), ("distancia_km", pa.float64()), ("calorias_estimadas", pa.int64()),
    ("co2_evitado_gramos", pa.int64()),
])


def test_trip_ingest_survives_restart_and_late_repeats(spark, tmp_path):
    arrivals, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = [_trip(1, T0), _trip(2, T0), _trip(2, T0), _trip(3, T0, dist=None)]
    second = [_trip(4, T0 + dt.timedelta(days=1)), _trip(5, T0 + dt.timedelta(days=1))]
    late = [_trip(1, T0), _trip(6, T0 - dt.timedelta(days=90), user=2, tipo="Ocasional ")]
    schema = struct_of(TRIPS_RAW_DDL)
    _arrive(arrivals, "a", first, TRIP_ARROW, 0)
    _arrive(arrivals, "b", second, TRIP_ARROW, 1)
    ingest.trip_ingest(spark, arrivals, schema, out, ckpt, files_per_batch=1).awaitTermination()
    _arrive(arrivals, "c", late, TRIP_ARROW, 2)
    ingest.trip_ingest(spark, arrivals, schema, out, ckpt, files_per_batch=1).awaitTermination()
    ingest.trip_ingest(spark, arrivals, schema, out, ckpt, files_per_batch=1).awaitTermination()
    got = spark.read.parquet(out)
    want = bikes.clean_trips(spark.createDataFrame(first + second + late, schema))
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_state_has_a_part_per_core_and_the_session_keeps_its_settings(spark, tmp_path):
    arrivals, ckpt = str(tmp_path / "in"), tmp_path / "ckpt"
    _arrive(arrivals, "a", [_trip(1, T0)], TRIP_ARROW, 0)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        ingest.trip_ingest(spark, arrivals, struct_of(TRIPS_RAW_DDL), str(tmp_path / "out"), str(ckpt)).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "37"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [p for p in (ckpt / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(parts) == max(4, spark.sparkContext.defaultParallelism)


def test_route_counts_stream_matches_batch(spark, tmp_path):
    arrivals, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    batches = [
        [_trip(1, T0, o=7, d=7), _trip(2, T0, o=7, d=8)],
        [_trip(2, T0, o=7, d=8), _trip(3, T0, o=8, d=7)],
        [_trip(4, T0 - dt.timedelta(days=30), o=7, d=8)],
    ]
    schema = struct_of(TRIPS_RAW_DDL)
    for i, b in enumerate(batches):
        _arrive(arrivals, f"p{i}", b, TRIP_ARROW, i)
        marts.route_count_stream(spark, arrivals, schema, out, ckpt, files_per_batch=1).awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert got == [(7, 7, 1), (7, 8, 2), (8, 7, 1)]


TRAFFIC_ARROW = pa.schema([
    ("sensor_id", pa.int64()), ("fecha_hora", pa.timestamp("us")), ("total_vehiculos", pa.int64()), ("coches", pa.int64()),
    ("motos", pa.int64()), ("camiones", pa.int64()), ("buses", pa.int64()), ("velocidad_media_kmh", pa.int64()),
    ("nivel_congestion", pa.string()),
])


OCC_ARROW = pa.schema([
    ("aparcamiento_id", pa.int64()), ("fecha", pa.date32()), ("hora", pa.int32()), ("plazas_ocupadas", pa.int64()),
    ("plazas_libres", pa.int64()), ("porcentaje_ocupacion", pa.float64()),
])


def test_occupancy_fact_stream_reopens_days(spark, tmp_path):
    arrivals, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    day = dt.date(2024, 1, 1)
    a = [(1, day, 8, 1, 1, 10.0), (1, day, 9, 1, 1, float("nan"))]
    b = [(1, day + dt.timedelta(days=1), 9, 1, 1, 90.0), (1, day, 10, 1, 1, 50.0)]
    schema = struct_of(OCCUPANCY_RAW_DDL)
    _arrive(arrivals, "a", a, OCC_ARROW, 0)
    marts.occupancy_fact_stream(spark, arrivals, schema, out, ckpt, files_per_batch=1).awaitTermination()
    _arrive(arrivals, "b", b, OCC_ARROW, 1)
    marts.occupancy_fact_stream(spark, arrivals, schema, out, ckpt, files_per_batch=1).awaitTermination()
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [(1, 20.0, 80.0)]


def test_sensor_windows_drop_readings_behind_the_watermark(spark, tmp_path):
    arrivals, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = struct_of(TRAFFIC_RAW_DDL)
    on_time = [(1, T0 + dt.timedelta(minutes=m), 10, 4, 3, 2, 1, 40, "Baja") for m in (0, 20)]
    later = [(1, T0 + dt.timedelta(hours=5), 10, 4, 3, 2, 1, 40, "Baja")]
    too_late = [(1, T0 + dt.timedelta(minutes=40), 99, 99, 0, 0, 0, 40, "Baja"), (1, T0 + dt.timedelta(hours=9), 1, 1, 0, 0, 0, 40, "Baja")]
    for i, rows in enumerate([on_time, later, too_late]):
        _arrive(arrivals, f"p{i}", rows, TRAFFIC_ARROW, i)
        marts.sensor_hour_windows(spark, arrivals, schema, out, ckpt, files_per_batch=1, lateness="1 hour").awaitTermination()
    got = {r["ventana_inicio"]: (r["lecturas"], r["total_vehiculos"]) for r in spark.read.parquet(out).collect()}
    assert got[T0] == (2, 20)
    assert got[T0 + dt.timedelta(hours=5)] == (1, 10)


def test_sensor_windows_hold_one_state_entry_for_many_readings(spark, tmp_path):
    arrivals, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = struct_of(TRAFFIC_RAW_DDL)
    first = [(1, T0 + dt.timedelta(minutes=m), 2**53 + 1, 4, None, None, 1, None, None if m % 2 else "Baja") for m in range(50)]
    second = [*first[10:20], (1, T0 + dt.timedelta(minutes=55), 1, 1, 7, None, 1, 40, "Baja"), (1, T0 + dt.timedelta(hours=9), 1, 1, 0, 0, 0, 40, "Baja")]
    updated = 0
    for i, rows in enumerate([first, second]):
        _arrive(arrivals, f"p{i}", rows, TRAFFIC_ARROW, i)
        query = marts.sensor_hour_windows(spark, arrivals, schema, out, ckpt, files_per_batch=1)
        query.awaitTermination()
        updated += sum(s.numRowsUpdated for p in query.recentProgress for s in p.stateOperators)
    got = [tuple(r) for r in spark.read.parquet(out).collect()]
    assert got == [(1, T0, T0 + dt.timedelta(hours=1), 51, 50 * (2**53 + 1) + 1, 201, 7, None, 51)]
    assert updated <= 4
