"""Quality checks on rows with planted defects."""

from __future__ import annotations

import datetime as dt

from mobilake.operators.quality import check_foreign_key, check_primary_key, missing_columns, orphan_counts
from mobilake.plans.quality import municipal_constraints, occupancy_percentage_mismatches, traffic_total_mismatches


def test_primary_key_reports_each_holder_and_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "id long, v string")
    got = sorted((r["id"] or 0, r["v"]) for r in check_primary_key(df, ["id"]).collect())
    assert got == [(0, "d"), (1, "a"), (1, "b")]


def test_missing_columns_one_row_per_gap(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (2, "x", 1.0)], "id long, s string, d double")
    assert sorted((r["id"], r["columna"]) for r in missing_columns(df, df.columns).collect()) == [(1, "d"), (1, "s")]


def test_foreign_keys_skip_nulls(spark):
    child = spark.createDataFrame([(1, 10), (2, 99), (3, None), (4, 99)], "id long, ref long")
    parent = spark.createDataFrame([(10,)], "id long")
    assert sorted(r["id"] for r in check_foreign_key(child, parent, "ref", "id").collect()) == [2, 4]
    assert [tuple(r) for r in orphan_counts(child, parent, "ref", "id").collect()] == [(99, 2)]


def test_municipal_constraints_find_planted_violations(spark):
    districts = spark.createDataFrame(
        [(1, "Centro", 100, 1.0, 100.0, 40.0, -3.0, None), (1, "Otro", 5, 1.0, 5.0, 40.0, -3.0, 28001), (2, None, 5, 1.0, 5.0, 40.0, -3.0, None)],
        "id long, nombre string, poblacion int, superficie_km2 double, densidad_poblacion double, latitud double, longitud double, codigo_postal_principal int",
    )
    lines = spark.createDataFrame([(1, "L1", "Metro"), (2, "L2", "Tranvía")], "id long, nombre string, tipo string")
    stations = spark.createDataFrame(
        [(5, "E", 1, "Parada", 1, 40.0, -3.0, None), (6, "F", 9, "Estación", 7, 40.0, -3.0, "Total")],
        "id long, nombre string, linea_id long, tipo string, distrito_id long, latitud double, longitud double, accesibilidad string",
    )
    got = sorted(
        (r["tabla"], r["regla"], r["columna"], r["id"], r["valor"])
        for r in municipal_constraints({"distritos": districts, "lineas_transporte": lines, "estaciones_transporte": stations}).collect()
    )
    assert got == [
        ("distritos", "clave", "id", 1, "1"),
        ("distritos", "clave", "id", 1, "1"),
        ("distritos", "no_nulo", "nombre", 2, None),
        ("estaciones_transporte", "referencia", "distrito_id", 6, "7"),
        ("estaciones_transporte", "referencia", "linea_id", 6, "9"),
        ("lineas_transporte", "dominio", "tipo", 2, "Tranvía"),
    ]


def test_occupancy_percentages_flag_only_real_contradictions(spark):
    day = dt.date(2024, 5, 6)
    rows = [
        (1, day, 8, 25, 75, 25.0),             # exact: not reported
        (1, day, 9, 1, 2, 33.3),               # rounded to a tenth: not reported
        (1, day, 10, 50, 50, 52.0),            # two points off: reported
        (1, day, 10, 50, 50, 52.0),            # its exact copy: reported once
        (1, day, 11, 10, 90, 11.0),            # exactly one point off: within tolerance
        (2, day, 0, 0, 0, 40.0),               # no spaces at all: cannot be checked
        (2, day, 1, 10, 10, float("nan")),     # NaN percentage: skipped
        (2, day, 2, None, 10, 5.0),            # missing count: skipped
        (2, day, 3, 90, 10, 9.0),              # swapped counts: reported
    ]
    df = spark.createDataFrame(
        rows, "aparcamiento_id long, fecha date, hora int, plazas_ocupadas long, plazas_libres long, porcentaje_ocupacion double"
    )
    got = sorted((r["aparcamiento_id"], r["hora"], r["porcentaje_calculado"]) for r in occupancy_percentage_mismatches(df).collect())
    assert got == [(1, 10, 50.0), (2, 3, 90.0)]


def test_traffic_totals_report_the_difference(spark):
    ts = dt.datetime(2024, 5, 6, 8, 0)
    rows = [
        (1, ts, 10, 4, 3, 2, 1),       # adds up
        (1, ts, 12, 4, 3, 2, 1),       # two unclassified vehicles
        (1, ts, 12, 4, 3, 2, 1),       # exact copy, reported once
        (2, ts, 5, 4, 3, 2, 1),        # fewer than the classes
        (3, ts, None, 4, 3, 2, 1),     # missing total: skipped
        (4, ts, 9, 4, None, 2, 1),     # missing class: skipped
    ]
    df = spark.createDataFrame(
        rows, "sensor_id long, fecha_hora timestamp_ntz, total_vehiculos long, coches long, motos long, camiones long, buses long"
    )
    got = sorted((r["sensor_id"], r["diferencia"]) for r in traffic_total_mismatches(df).collect())
    assert got == [(1, 2), (2, -5)]
