"""Municipal database: districts, transit stations, buildings, green areas and energy use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilake.operators.aggregates import correlate
from mobilake.operators.cleaning import project_rename
from mobilake.operators.ranking import sort_desc


def station_counts(stations: DataFrame) -> DataFrame:
    """Per district id: distinct stations and distinct non-null lines.

    Stations are folded to distinct (district, station, line) rows first, so
    the distinct counts run on a pre-shrunk input.
    """
    folded = stations.select("distrito_id", "id", "linea_id").distinct()
    return folded.groupBy("distrito_id").agg(
        F.count_distinct("id").alias("num_estaciones_transporte"),
        F.count_distinct("linea_id").alias("num_lineas_distintas"),
    )


def coverage_per_district(districts: DataFrame, stations: DataFrame) -> DataFrame:
    """Every district with its station and line counts; 0 and 0 without stations.

    Stations are aggregated before the join, so the join sees one row per
    district on each side and districts without stations survive the left
    join.
    """
    counts = station_counts(stations)
    return districts.join(counts, districts["id"] == counts["distrito_id"], "left").select(
        districts["id"].alias("distrito_id"),
        districts["nombre"].alias("distrito"),
        districts["densidad_poblacion"],
        F.coalesce(counts["num_estaciones_transporte"], F.lit(0)).cast("bigint").alias("num_estaciones_transporte"),
        F.coalesce(counts["num_lineas_distintas"], F.lit(0)).cast("bigint").alias("num_lineas_distintas"),
    )


def district_transit_coverage(districts: DataFrame, stations: DataFrame) -> DataFrame:
    """Districts densest first (nulls first), then by id, with their transit counts."""
    return sort_desc(coverage_per_district(districts, stations), ["densidad_poblacion"], ["distrito_id"])


def density_coverage_correlation(districts: DataFrame, stations: DataFrame) -> DataFrame:
    """Pearson correlation of density with station count and with distinct-line count."""
    return correlate(
        coverage_per_district(districts, stations),
        {
            "correlacion_densidad_estaciones": ("densidad_poblacion", "num_estaciones_transporte"),
            "correlacion_densidad_lineas": ("densidad_poblacion", "num_lineas_distintas"),
        },
    )


def density_transport_fact(districts: DataFrame, stations: DataFrame, key_from: str = "district") -> DataFrame:
    """One row per district and station in it, plus a null-padded row per district without stations.

    ``key_from="district"`` takes the district id from the district side, so
    every row keeps it; ``"station"`` takes it from the station side, so
    districts without stations lose it and the columns carry the names
    ``id_distrito`` and ``nombre_distrito``.

    Stations are heavily skewed towards a few districts.  Matched pairs come from an
    inner join, which Spark can broadcast or split at run time, unlike an outer one,
    and districts without stations from an anti join against the distinct district ids of
    the stations.
    """
    if key_from not in ("district", "station"):
        raise ValueError("key_from must be 'district' or 'station'")
    d = districts.select(F.col("id").alias("d_id"), F.col("nombre").alias("d_nombre"), "densidad_poblacion")
    st = stations.select(
        F.col("id").alias("estacion_id"), F.col("linea_id"), F.col("distrito_id").alias("st_distrito_id")
    ).where(F.col("st_distrito_id").isNotNull())
    matched = st.join(d, st["st_distrito_id"] == d["d_id"], "inner")
    with_stations = st.select(F.col("st_distrito_id").alias("d_id")).distinct()
    unmatched = d.join(with_stations, "d_id", "left_anti").select(
        "d_id", "d_nombre", "densidad_poblacion",
        F.lit(None).cast("bigint").alias("estacion_id"), F.lit(None).cast("bigint").alias("linea_id"),
        F.lit(None).cast("bigint").alias("st_distrito_id"),
    )
    rows = matched.select(
        "d_id", "d_nombre", "densidad_poblacion", "estacion_id", "linea_id", "st_distrito_id"
    ).unionByName(unmatched)
    key, id_name, name_name = (
        ("d_id", "distrito_id", "distrito_nombre") if key_from == "district" else ("st_distrito_id", "id_distrito", "nombre_distrito")
    )
    return rows.select(
        F.col(key).cast("bigint").alias(id_name),
        F.col("d_nombre").alias(name_name),
        "densidad_poblacion",
        F.col("estacion_id").cast("bigint").alias("estacion_id"),
        F.col("linea_id").cast("bigint").alias("linea_id"),
    )


def station_dimension(stations: DataFrame) -> DataFrame:
    """Stations with id, name, line, district and coordinates."""
    return project_rename(
        stations,
        {"id": "estacion_id", "nombre": "estacion_nombre", "linea_id": "linea_id", "distrito_id": "distrito_id",
         "latitud": "latitud", "longitud": "longitud"},
    )


def district_dimension(districts: DataFrame) -> DataFrame:
    """Districts with id, name and stored density."""
    return project_rename(
        districts, {"id": "distrito_id", "nombre": "distrito_nombre", "densidad_poblacion": "densidad_poblacion"}
    )


def district_infrastructure_summary(
    districts: DataFrame, buildings: DataFrame, green: DataFrame, stations: DataFrame
) -> DataFrame:
    """Per district: buildings, green areas and their surface, surface per inhabitant, stations.

    Each child table is aggregated per district id before the joins, so every
    join is one-to-one and rows naming unknown districts simply find no match.
    """
    b = buildings.groupBy(F.col("distrito_id").alias("b_id")).agg(F.count(F.lit(1)).alias("edificios"))
    g = green.groupBy(F.col("distrito_id").alias("g_id")).agg(
        F.count(F.lit(1)).alias("zonas_verdes"), F.sum("superficie_m2").alias("superficie_verde_m2")
    )
    s = stations.groupBy(F.col("distrito_id").alias("s_id")).agg(F.count(F.lit(1)).alias("estaciones"))
    joined = (
        districts.join(b, districts["id"] == b["b_id"], "left")
        .join(g, districts["id"] == g["g_id"], "left")
        .join(s, districts["id"] == s["s_id"], "left")
    )
    surface = F.coalesce(F.col("superficie_verde_m2").cast("double"), F.lit(0.0))
    return joined.select(
        F.col("id").alias("distrito_id"),
        F.col("nombre").alias("distrito_nombre"),
        F.col("poblacion"),
        F.coalesce("edificios", F.lit(0)).cast("bigint").alias("edificios"),
        F.coalesce("zonas_verdes", F.lit(0)).cast("bigint").alias("zonas_verdes"),
        surface.alias("superficie_verde_m2"),
        F.when(F.col("poblacion") != 0, F.try_divide(surface, F.col("poblacion").cast("double"))).alias(
            "m2_verde_por_habitante"
        ),
        F.coalesce("estaciones", F.lit(0)).cast("bigint").alias("estaciones"),
    )


def building_energy_by_type_month(consumption: DataFrame, buildings: DataFrame) -> DataFrame:
    """Monthly energy, cost and emissions per building type; readings of unknown buildings ignored.

    Readings are first summed per (building, month), so the join sees one
    row per building and month whatever the number of readings, and the
    number of reporting buildings is a plain count of those rows.
    """
    measures = {
        "kwh": "consumo_electrico_kwh", "gas_m3": "consumo_gas_m3", "agua_m3": "consumo_agua_m3",
        "co2_kg": "emisiones_co2_kg", "coste_euros": "coste_total_euros",
    }
    per_building = consumption.where(F.col("edificio_id").isNotNull()).groupBy("edificio_id", "fecha").agg(
        *[F.sum(src).alias(name) for name, src in measures.items()]
    )
    types = buildings.select(F.col("id").alias("edificio_id"), "tipo").where(F.col("edificio_id").isNotNull()).dropDuplicates(["edificio_id", "tipo"])
    joined = per_building.join(types, "edificio_id", "inner")
    return joined.groupBy("tipo", "fecha").agg(
        F.count_distinct("edificio_id").alias("edificios"), *[F.sum(name).alias(name) for name in measures]
    )


_COVERAGE_SQL = """
SELECT d.id AS distrito_id, d.nombre AS distrito, d.densidad_poblacion,
       count(DISTINCT s.id) AS num_estaciones_transporte, count(DISTINCT s.linea_id) AS num_lineas_distintas
FROM distritos d LEFT JOIN estaciones_transporte s ON s.distrito_id = d.id
GROUP BY d.id, d.nombre, d.densidad_poblacion
"""

DISTRICT_TRANSIT_COVERAGE_SQL = f"""
SELECT * FROM ({_COVERAGE_SQL}) c ORDER BY densidad_poblacion DESC NULLS FIRST, distrito_id
"""

DENSITY_COVERAGE_CORRELATION_SQL = f"""
SELECT
  regr_sxy(densidad_poblacion, num_estaciones_transporte) / nullif(sqrt(regr_sxx(densidad_poblacion, num_estaciones_transporte) * regr_syy(densidad_poblacion, num_estaciones_transporte)), 0) AS correlacion_densidad_estaciones,
  regr_sxy(densidad_poblacion, num_lineas_distintas) / nullif(sqrt(regr_sxx(densidad_poblacion, num_lineas_distintas) * regr_syy(densidad_poblacion, num_lineas_distintas)), 0) AS correlacion_densidad_lineas
FROM ({_COVERAGE_SQL}) c
"""

DENSITY_TRANSPORT_FACT_SQL = """
SELECT d.id AS distrito_id, d.nombre AS distrito_nombre, d.densidad_poblacion, s.id AS estacion_id, s.linea_id
FROM distritos d LEFT JOIN estaciones_transporte s ON s.distrito_id = d.id
"""

DENSITY_TRANSPORT_FACT_AS_WRITTEN_SQL = """
SELECT s.distrito_id AS id_distrito, d.nombre AS nombre_distrito, d.densidad_poblacion, s.id AS estacion_id, s.linea_id
FROM distritos d LEFT JOIN estaciones_transporte s ON s.distrito_id = d.id
"""

STATION_DIMENSION_SQL = """
SELECT id AS estacion_id, nombre AS estacion_nombre, linea_id, distrito_id, latitud, longitud FROM estaciones_transporte
"""

DISTRICT_DIMENSION_SQL = "SELECT id AS distrito_id, nombre AS distrito_nombre, densidad_poblacion FROM distritos"

DISTRICT_INFRASTRUCTURE_SUMMARY_SQL = """
WITH b AS (SELECT distrito_id, count(*) AS n FROM edificios_publicos GROUP BY 1),
g AS (SELECT distrito_id, count(*) AS n, sum(superficie_m2) AS s FROM zonas_verdes GROUP BY 1),
s AS (SELECT distrito_id, count(*) AS n FROM estaciones_transporte GROUP BY 1)
SELECT d.id AS distrito_id, d.nombre AS distrito_nombre, d.poblacion, coalesce(b.n, 0) AS edificios,
       coalesce(g.n, 0) AS zonas_verdes, CAST(coalesce(g.s, 0) AS DOUBLE) AS superficie_verde_m2,
       CAST(coalesce(g.s, 0) AS DOUBLE) / nullif(d.poblacion, 0) AS m2_verde_por_habitante,
       coalesce(s.n, 0) AS estaciones
FROM distritos d LEFT JOIN b ON b.distrito_id = d.id LEFT JOIN g ON g.distrito_id = d.id
LEFT JOIN s ON s.distrito_id = d.id
"""

BUILDING_ENERGY_BY_TYPE_MONTH_SQL = """
SELECT e.tipo, c.fecha, count(DISTINCT c.edificio_id) AS edificios, sum(c.consumo_electrico_kwh) AS kwh,
       sum(c.consumo_gas_m3) AS gas_m3, sum(c.consumo_agua_m3) AS agua_m3, sum(c.emisiones_co2_kg) AS co2_kg,
       sum(c.coste_total_euros) AS coste_euros
FROM consumo_energetico c JOIN edificios_publicos e ON e.id = c.edificio_id
GROUP BY ALL
"""


def transit_lines_by_district(lines: DataFrame, stations: DataFrame, districts: DataFrame) -> DataFrame:
    """Districts that each transit line serves and its number of stops there; a line that serves none has one row."""
    served = stations.groupBy("linea_id", "distrito_id").agg(F.count(F.lit(1)).alias("estaciones"))
    served = served.join(districts.select(F.col("id").alias("distrito_id"), F.col("nombre").alias("distrito")), "distrito_id")
    named = lines.select(F.col("id").alias("linea_id"), F.col("nombre").alias("linea"), "tipo")
    return named.join(served, "linea_id", "left").select(
        "linea_id", "linea", "tipo", "distrito_id", "distrito", F.coalesce("estaciones", F.lit(0)).cast("bigint").alias("estaciones")
    )


TRANSIT_LINES_BY_DISTRICT_SQL = """
SELECT l.id AS linea_id, l.nombre AS linea, l.tipo, s.distrito_id, s.distrito, coalesce(s.estaciones, 0) AS estaciones
FROM lineas_transporte l LEFT JOIN (
    SELECT e.linea_id, d.id AS distrito_id, d.nombre AS distrito, count(*) AS estaciones
    FROM estaciones_transporte e JOIN distritos d ON d.id = e.distrito_id GROUP BY ALL
) s ON s.linea_id = l.id
"""
