"""Operators and plans on small rows written by the tests, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mobilake.operators import joins
from mobilake.operators.aggregates import correlate, group_mode
from mobilake.operators.cleaning import clean, conform_schema, enrich_if_dated
from mobilake.operators.ranking import sort_desc, top_k, top_per_group
from mobilake.plans import bikes, districts, parking
from mobilake.schemas import WAREHOUSE_DDL
from mobilake.sources.catalog import load_table

TRAFFIC = (
    "sensor_id long, fecha_hora timestamp_ntz, total_vehiculos long, coches long, motos long, camiones long, "
    "buses long, velocidad_media_kmh long, nivel_congestion string"
)
OCCUPANCY = "aparcamiento_id long, fecha date, hora int, plazas_ocupadas long, plazas_libres long, porcentaje_ocupacion double"


def test_clean_drops_copies_nulls_and_nan(spark):
    rows = [(1, 1.0, "a"), (1, 1.0, "a"), (2, None, "b"), (3, float("nan"), "c"), (4, 2.0, None), (5, 3.0, "e")]
    out = clean(spark.createDataFrame(rows, "k long, v double, s string")).orderBy("k").collect()
    assert [tuple(r) for r in out] == [(1, 1.0, "a"), (5, 3.0, "e")]


def test_clean_is_idempotent(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/trafico_horario.parquet")
    once = clean(raw)
    assert once.count() == clean(once).count()


def test_group_mode_ties_on_numbers(spark):
    df = spark.createDataFrame([("A", 10), ("A", 9), ("A", 10), ("A", 9), ("B", 3)], "k string, v long")
    assert sorted(tuple(r) for r in group_mode(df, ["k"], "v").collect()) == [("A", 9), ("B", 3)]


def test_top_k_keeps_smallest_keys_at_the_cut(spark):
    df = spark.createDataFrame([(1, 2, 5), (3, 1, 5), (1, 1, 5), (2, 2, 9)], "o long, d long, n long")
    out = top_k(df, [F.col("n").desc(), F.col("o"), F.col("d")], 3).collect()
    assert [tuple(r) for r in out] == [(2, 2, 9), (1, 1, 5), (1, 2, 5)]


def test_sort_desc_puts_nulls_first(spark):
    df = spark.createDataFrame([(1, 5.0), (2, None), (3, 7.0)], "id long, v double")
    assert [r[0] for r in sort_desc(df, ["v"], ["id"]).collect()] == [2, 3, 1]


@pytest.mark.parametrize("salt", [True, False])
def test_top_per_group_is_exact_with_and_without_salt(spark, salt):
    rows = [("a", o, d, (o * 7 + d * 3) % 11) for o in range(20) for d in range(20)] + [("b", 1, 1, 4)]
    df = spark.createDataFrame(rows, "g string, o long, d long, n long").repartition(7)
    order = [F.col("n").desc(), F.col("o"), F.col("d")]
    got = top_per_group(df, ["g"], order, 5, salt_buckets=4, salt_cols=["o", "d"] if salt else ())
    want = sorted(rows, key=lambda r: (r[0], -r[3], r[1], r[2]))
    expected = [r for r in want if r[0] == "a"][:5] + [r for r in want if r[0] == "b"][:5]
    assert sorted((r["g"], r["rango"], r["o"], r["d"]) for r in got.collect()) == sorted(
        (e[0], i + 1 if e[0] == "a" else 1, e[1], e[2]) for i, e in enumerate(expected)
    )


def test_occupancy_fact_example_week(spark):
    rows = [(1, dt.date(2024, 1, 1), 8, 1, 1, 10.0), (1, dt.date(2024, 1, 1), 9, 1, 1, 50.0), (1, dt.date(2024, 1, 2), 9, 1, 1, 90.0)]
    fact = parking.occupancy_fact(spark.createDataFrame(rows, OCCUPANCY)).first()
    assert (fact["variacion_diaria"], fact["variacion_semanal"]) == (20.0, 80.0)


def test_occupancy_week_key_year_boundary(spark):
    rows = [(1, dt.date(2024, 1, 1), 8, 1, 1, 10.0), (1, dt.date(2024, 12, 30), 8, 1, 1, 90.0)]
    df = spark.createDataFrame(rows, OCCUPANCY)
    assert parking.occupancy_fact(df).first()["variacion_semanal"] == 0.0
    assert parking.occupancy_fact(df, week_key="week").first()["variacion_semanal"] == 80.0


def test_occupancy_uses_percentage_even_if_counts_disagree(spark):
    rows = [(1, dt.date(2024, 1, 1), 8, 390, 10, 5.0), (1, dt.date(2024, 1, 1), 9, 0, 400, 25.0)]
    assert parking.occupancy_fact(spark.createDataFrame(rows, OCCUPANCY)).first()["variacion_diaria"] == 20.0


def test_pearson_edge_cases(spark):
    pairs = {"c": ("x", "y")}
    linear = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (3.0, 7.0)], "x double, y double")
    assert correlate(linear, pairs).first()["c"] == pytest.approx(1.0)
    constant = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0)], "x double, y double")
    assert correlate(constant, pairs).first()["c"] is None
    one = spark.createDataFrame([(1.0, 3.0)], "x double, y double")
    assert correlate(one, pairs).first()["c"] is None


def test_cross_pair_correlation_is_zero_without_building_pairs(spark):
    fact = spark.createDataFrame([(1, 5.0, 7.0), (2, 9.0, 1.0), (3, 2.0, 2.0)], "id_aparcamiento long, variacion_diaria double, variacion_semanal double")
    dim = spark.createDataFrame([(1, 40.1, -3.7), (2, 40.5, -3.6)], "aparcamiento_id long, latitud double, longitud double")
    out = parking.swing_location_correlation_as_written(fact, dim)
    assert all(abs(v) < 1e-9 for v in out.first())
    assert "CartesianProduct" not in out._jdf.queryExecution().executedPlan().toString()
    single = parking.swing_location_correlation_as_written(fact, dim.limit(1)).first()
    assert all(v is None for v in single)


def test_density_fact_keeps_districts_without_stations(spark):
    d = spark.createDataFrame([(1, "Centro", 100.0), (2, "Centro", 50.0), (3, "Vacío", 10.0)], "id long, nombre string, densidad_poblacion double")
    s = spark.createDataFrame([(10, 1, 1), (11, 1, 2), (12, 2, 1), (13, 99, 1)], "id long, distrito_id long, linea_id long")
    fact = districts.density_transport_fact(d, s).collect()
    assert sorted((r["distrito_id"], r["estacion_id"]) for r in fact) == [(1, 10), (1, 11), (2, 12), (3, None)]
    literal = districts.density_transport_fact(d, s, key_from="station").collect()
    assert sorted((r["id_distrito"] or 0, r["nombre_distrito"]) for r in literal) == [(0, "Vacío"), (1, "Centro"), (1, "Centro"), (2, "Centro")]
    cov = {r["distrito_id"]: (r["num_estaciones_transporte"], r["num_lineas_distintas"]) for r in districts.district_transit_coverage(d, s).collect()}
    assert cov == {1: (2, 2), 2: (1, 1), 3: (0, 0)}


def test_user_dimension_distinct_or_per_trip(spark):
    trips = spark.createDataFrame([(7, "Anual"), (7, "Anual"), (7, "anual")], "usuario_id long, tipo_usuario string")
    assert bikes.user_dimension(trips).count() == 2
    assert bikes.user_dimension(trips, distinct=False).count() == 3


TRIPS = (
    "id long, usuario_id long, tipo_usuario string, estacion_origen long, estacion_destino long, "
    "fecha_hora_inicio timestamp_ntz, fecha_hora_fin timestamp_ntz, duracion_segundos long, distancia_km double, "
    "calorias_estimadas long, co2_evitado_gramos long"
)


def test_overnight_trip_keeps_start_date(spark):
    rows = [(1, 1, "Anual", 1, 2, dt.datetime(2024, 1, 1, 23, 50), dt.datetime(2024, 1, 2, 0, 10, 0, 700000), 999, 1.5, 10, 20)]
    out = bikes.clean_trips(spark.createDataFrame(rows, TRIPS)).first()
    assert (out["fecha"], out["hora_inicio"], out["hora_fin"], out["duracion_segundos"]) == (dt.date(2024, 1, 1), "23:50:00", "00:10:00", 999)


def test_enrich_if_dated(spark):
    dated = spark.createDataFrame([(1, dt.date(2024, 1, 1))], "id long, fecha date")
    plain = spark.createDataFrame([(1,)], "id long")
    assert enrich_if_dated(dated).first()["dia_semana"] == "Monday"
    assert enrich_if_dated(plain).columns == ["id"]


def test_conform_schema_matches_by_name(spark):
    df = spark.createDataFrame([("x", 1)], "b string, a int")
    target = spark.createDataFrame([], "a long, b string").schema
    out = conform_schema(df, target)
    assert out.columns == ["a", "b"] and out.dtypes == [("a", "bigint"), ("b", "string")]


def test_over_long_rider_type_fails_the_load(spark, tmp_path):
    fact = spark.createDataFrame(
        [(1, 1, "X" * 21, 1, 2, dt.date(2024, 1, 1), "10:00:00", "10:10:00", 600, 1.0, 1, 1)],
        WAREHOUSE_DDL["fact_bicimad_usos"].replace("VARCHAR(20)", "STRING"),
    )
    with pytest.raises(Exception):
        load_table(fact, "fact_bicimad_usos", WAREHOUSE_DDL["fact_bicimad_usos"], str(tmp_path), "mobilake_varchar")
    ok = fact.withColumn("tipo_usuario", F.lit("Anual"))
    result = load_table(ok, "fact_bicimad_usos", WAREHOUSE_DDL["fact_bicimad_usos"], str(tmp_path), "mobilake_varchar")
    again = load_table(ok, "fact_bicimad_usos", WAREHOUSE_DDL["fact_bicimad_usos"], str(tmp_path), "mobilake_varchar")
    assert (result.rows_written, result.rows_loaded) == (1, 1) == (again.rows_written, again.rows_loaded)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/bicimad_usos.parquet")
    a = bikes.popular_routes(bikes.clean_trip_events(raw.repartition(1))).collect()
    b = bikes.popular_routes(bikes.clean_trip_events(raw.repartition(13))).collect()
    assert a == b
    counts = bikes.route_counts(bikes.clean_trip_events(raw))
    assert counts.agg(F.sum("total_viajes")).first()[0] == bikes.clean_trip_events(raw).count()


def test_stored_keys_reach_every_executor_while_they_are_few(spark):
    keys, table = spark.createDataFrame([(1,), (1,), (3,)], "id long"), spark.range(5)
    few, many = joins.stored_keys(keys), joins.stored_keys(keys, most_sent=1)
    assert sorted(r[0] for r in few.collect()) == sorted(r[0] for r in many.collect()) == [1, 3]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [joins.anti_filter(table, k, "id")._jdf.queryExecution().executedPlan().toString() for k in (few, many)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert ["BroadcastHashJoin" in p for p in plans] == [True, False]
