"""Quality reports over the feeds and the municipal database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilake.functions.time import micros_between
from mobilake.operators.quality import (
    check_domain,
    check_foreign_key,
    check_primary_key,
    domain_violation_counts,
    key_counts,
    missing_columns,
    orphan_counts,
)
from mobilake.schemas import ALLOWED_VALUES, FEED_DOMAINS, MUNICIPAL_TABLES, NOT_NULL, REFERENCES


def trip_nulls(trips_raw: DataFrame) -> DataFrame:
    """(id, columna) for every missing value of every raw trip row."""
    return missing_columns(trips_raw, trips_raw.columns).select("id", "columna")


def trip_keys(trips_raw: DataFrame) -> DataFrame:
    """Trip ids that are null or on more than one row, with their row counts."""
    return key_counts(trips_raw, ["id"])


def label_domains(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Out-of-list labels per feed and column, with row counts."""
    parts = []
    for (table, column), allowed in FEED_DOMAINS.items():
        if table in feeds:
            parts.append(
                domain_violation_counts(feeds[table], column, allowed).select(
                    F.lit(table).alias("tabla"), F.lit(column).alias("columna"), "valor", "filas"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def occupancy_references(occupancy_raw: DataFrame, car_parks_raw: DataFrame) -> DataFrame:
    """Occupancy car-park ids missing from the car-park feed, with row counts."""
    return orphan_counts(occupancy_raw, car_parks_raw, "aparcamiento_id", "aparcamiento_id").select(
        "aparcamiento_id", "filas"
    )


def trip_duration_mismatches(trips_raw: DataFrame) -> DataFrame:
    """Trips whose stated duration differs from the whole seconds between start and end.

    Clock seconds truncate toward zero; repeated rows give one output row.
    """
    clock = (micros_between("fecha_hora_inicio", "fecha_hora_fin").cast("decimal(20,0)") / 1_000_000).cast("bigint")
    return (
        trips_raw.where(
            F.col("fecha_hora_inicio").isNotNull() & F.col("fecha_hora_fin").isNotNull() & F.col("duracion_segundos").isNotNull()
        )
        .select("id", "duracion_segundos", clock.alias("segundos_reloj"))
        .where(F.col("duracion_segundos") != F.col("segundos_reloj"))
        .distinct()
    )


def occupancy_percentage_mismatches(occupancy_raw: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Readings whose percentage lies more than ``tolerance`` points from their space counts.

    The counts give 100 x occupied / (occupied + free).  The published
    percentage is rounded, so differences of a tenth of a point are normal and
    only those above ``tolerance`` are reported.  Readings missing a value, or
    with no spaces at all, cannot be checked and are skipped; repeated rows
    give one output row.  Reporting never changes the data: the percentage
    stays the measure the marts use.  A narrow filter; only the (few)
    violations reach the shuffle that collapses copies.
    """
    occ, free, pct = F.col("plazas_ocupadas"), F.col("plazas_libres"), F.col("porcentaje_ocupacion")
    computed = occ.cast("double") * F.lit(100.0) / (occ + free).cast("double")
    checkable = occ.isNotNull() & free.isNotNull() & pct.isNotNull() & ~F.isnan(pct) & ((occ + free) > 0)
    return (
        occupancy_raw.where(checkable)
        .select("aparcamiento_id", "fecha", "hora", "plazas_ocupadas", "plazas_libres", "porcentaje_ocupacion",
                computed.alias("porcentaje_calculado"))
        .where(F.abs(F.col("porcentaje_ocupacion") - F.col("porcentaje_calculado")) > F.lit(float(tolerance)))
        .distinct()
    )


def traffic_total_mismatches(traffic_raw: DataFrame) -> DataFrame:
    """Readings whose total vehicle count differs from the sum of the four vehicle classes.

    ``diferencia`` is the total minus the sum (positive when the sensor counts
    vehicles it cannot classify).  Readings missing the total or a class are
    skipped; rows equal in every reported column give one output row.
    """
    classes = F.col("coches") + F.col("motos") + F.col("camiones") + F.col("buses")
    checkable = F.col("total_vehiculos").isNotNull()
    for c in ("coches", "motos", "camiones", "buses"):
        checkable = checkable & F.col(c).isNotNull()
    return (
        traffic_raw.where(checkable)
        .select("sensor_id", "fecha_hora", "total_vehiculos", "coches", "motos", "camiones", "buses",
                (F.col("total_vehiculos") - classes).alias("diferencia"))
        .where(F.col("diferencia") != 0)
        .distinct()
    )


def municipal_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every violation of the municipal database's declared constraints.

    One row per violating row and rule: tabla, regla (no_nulo, clave,
    dominio, referencia), columna, the row's id and the offending value as
    text.
    """
    parts: list[DataFrame] = []

    def shape(df: DataFrame, table: str, rule: str, column: str, value) -> DataFrame:
        return df.select(
            F.lit(table).alias("tabla"), F.lit(rule).alias("regla"), F.lit(column).alias("columna"),
            F.col("id").cast("bigint").alias("id"), value.cast("string").alias("valor"),
        )

    for table, cols in NOT_NULL.items():
        if table not in tables:
            continue
        df = tables[table]
        missing = missing_columns(df.select("id", *[c for c in cols if c != "id"]), cols, "_col", nan=False)
        parts.append(missing.select(
            F.lit(table).alias("tabla"), F.lit("no_nulo").alias("regla"), F.col("_col").alias("columna"),
            F.col("id").cast("bigint").alias("id"), F.lit(None).cast("string").alias("valor"),
        ))
        parts.append(shape(check_primary_key(df.select("id"), ["id"]), table, "clave", "id", F.col("id")))
    for (table, column), allowed in ALLOWED_VALUES.items():
        if table in tables:
            bad = check_domain(tables[table].select("id", column), column, allowed)
            parts.append(shape(bad, table, "dominio", column, F.col(column)))
    for child, column, parent, parent_key in REFERENCES:
        if child in tables and parent in tables:
            bad = check_foreign_key(tables[child].select("id", column), tables[parent], column, parent_key)
            parts.append(shape(bad, child, "referencia", column, F.col(column)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHECK_TRIP_KEYS_SQL = """
SELECT id, count(*) AS filas FROM bicimad_usos GROUP BY id HAVING id IS NULL OR count(*) > 1
"""

CHECK_TRIP_NULLS_SQL = """
SELECT id, columna FROM (
  SELECT id, unnest([
    CASE WHEN id IS NULL THEN 'id' END, CASE WHEN usuario_id IS NULL THEN 'usuario_id' END,
    CASE WHEN tipo_usuario IS NULL THEN 'tipo_usuario' END, CASE WHEN estacion_origen IS NULL THEN 'estacion_origen' END,
    CASE WHEN estacion_destino IS NULL THEN 'estacion_destino' END,
    CASE WHEN fecha_hora_inicio IS NULL THEN 'fecha_hora_inicio' END, CASE WHEN fecha_hora_fin IS NULL THEN 'fecha_hora_fin' END,
    CASE WHEN duracion_segundos IS NULL THEN 'duracion_segundos' END,
    CASE WHEN distancia_km IS NULL OR isnan(distancia_km) THEN 'distancia_km' END,
    CASE WHEN calorias_estimadas IS NULL THEN 'calorias_estimadas' END,
    CASE WHEN co2_evitado_gramos IS NULL THEN 'co2_evitado_gramos' END]) AS columna
  FROM bicimad_usos)
WHERE columna IS NOT NULL
"""

CHECK_LABEL_DOMAINS_SQL = """
SELECT 'trafico_horario' AS tabla, 'nivel_congestion' AS columna, nivel_congestion AS valor, count(*) AS filas
FROM trafico_horario WHERE nivel_congestion IS NOT NULL AND nivel_congestion NOT IN ('Baja', 'Moderada', 'Alta', 'Muy Alta')
GROUP BY ALL
UNION ALL
SELECT 'bicimad_usos', 'tipo_usuario', tipo_usuario, count(*)
FROM bicimad_usos WHERE tipo_usuario IS NOT NULL AND tipo_usuario NOT IN ('Anual', 'Ocasional')
GROUP BY ALL
"""

CHECK_OCCUPANCY_REFERENCES_SQL = """
SELECT aparcamiento_id, count(*) AS filas FROM parkings_rotacion
WHERE aparcamiento_id IS NOT NULL AND aparcamiento_id NOT IN (SELECT aparcamiento_id FROM aparcamientos_info WHERE aparcamiento_id IS NOT NULL)
GROUP BY ALL
"""

CHECK_TRIP_DURATION_SQL = """
SELECT DISTINCT id, duracion_segundos, segundos_reloj FROM (
  SELECT id, duracion_segundos,
         CAST(trunc((epoch_us(fecha_hora_fin) - epoch_us(fecha_hora_inicio)) / 1000000) AS BIGINT) AS segundos_reloj
  FROM bicimad_usos
  WHERE fecha_hora_inicio IS NOT NULL AND fecha_hora_fin IS NOT NULL AND duracion_segundos IS NOT NULL)
WHERE duracion_segundos <> segundos_reloj
"""

CHECK_OCCUPANCY_PERCENTAGES_SQL = """
SELECT DISTINCT * FROM (
  SELECT aparcamiento_id, fecha, hora, plazas_ocupadas, plazas_libres, porcentaje_ocupacion,
         CAST(plazas_ocupadas AS DOUBLE) * CAST(100 AS DOUBLE) / CAST(plazas_ocupadas + plazas_libres AS DOUBLE) AS porcentaje_calculado
  FROM parkings_rotacion
  WHERE plazas_ocupadas IS NOT NULL AND plazas_libres IS NOT NULL AND porcentaje_ocupacion IS NOT NULL
    AND NOT isnan(porcentaje_ocupacion) AND plazas_ocupadas + plazas_libres > 0)
WHERE abs(porcentaje_ocupacion - porcentaje_calculado) > CAST(1 AS DOUBLE)
"""

CHECK_TRAFFIC_TOTALS_SQL = """
SELECT DISTINCT sensor_id, fecha_hora, total_vehiculos, coches, motos, camiones, buses,
       total_vehiculos - (coches + motos + camiones + buses) AS diferencia
FROM trafico_horario
WHERE total_vehiculos IS NOT NULL AND coches IS NOT NULL AND motos IS NOT NULL AND camiones IS NOT NULL
  AND buses IS NOT NULL AND total_vehiculos <> coches + motos + camiones + buses
"""

AUDIT_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tabla, count(*) AS filas FROM {t}"
    for t in [
        "trafico_horario", "bicimad_usos", "parkings_rotacion", "aparcamientos_info", "distritos", "lineas_transporte",
        "estaciones_transporte", "edificios_publicos", "zonas_verdes", "consumo_energetico",
    ]
)


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


CHECK_MUNICIPAL_CONSTRAINTS_SQL = " UNION ALL ".join(
    [
        f"SELECT '{t}' AS tabla, 'no_nulo' AS regla, '{c}' AS columna, CAST(id AS BIGINT) AS id, CAST(NULL AS VARCHAR) AS valor "
        f"FROM {t} WHERE {c} IS NULL"
        for t, cols in NOT_NULL.items() for c in cols
    ]
    + [
        f"SELECT '{t}', 'clave', 'id', id, CAST(id AS VARCHAR) FROM {t} "
        f"WHERE id IN (SELECT id FROM {t} GROUP BY id HAVING count(*) > 1) OR id IS NULL"
        for t in MUNICIPAL_TABLES
    ]
    + [
        f"SELECT '{t}', 'dominio', '{c}', id, CAST({c} AS VARCHAR) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({_quoted(v)})"
        for (t, c), v in ALLOWED_VALUES.items()
    ]
    + [
        f"SELECT '{t}', 'referencia', '{c}', id, CAST({c} AS VARCHAR) FROM {t} "
        f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)"
        for t, c, p, pk in REFERENCES
    ]
)
