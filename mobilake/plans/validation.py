"""Validation before a load: sound rows go on, the others to quarantine with what is wrong with them."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobilake.operators.cleaning import dedupe_rows
from mobilake.operators.quality import missing_names
from mobilake.plans.bikes import RIDER_TYPES, TRIP_COPY_KEY
from mobilake.session import work_root
from mobilake.sources.catalog import read_table, replace_tables


def standard_label(column: Column, allowed: Sequence[str]) -> Column:
    """The allowed label that a text stands for whatever its case and the white space around it, else null."""
    plain = F.lower(F.regexp_replace(column, r"(?U)^\s+|\s+$", ""))
    found = F.lit(None).cast("string")
    for label in allowed:
        found = F.when(plain == label.lower(), F.lit(label)).otherwise(found)
    return found


def load_validated(df: DataFrame, name: str, labels: Mapping[str, Sequence[str]], warehouse_dir: str, database: str) -> tuple[DataFrame, DataFrame]:
    """Load the sound rows of ``df`` into table ``name`` and the others into ``{name}_cuarentena``.

    A column is at fault when its value is null or NaN, or not among its ``labels``.  Sound rows are loaded with standard
    labels; the others stay as delivered, with ``fallos``, the columns at fault in the table's order.  The faults of each
    row are found once and stored, so both tables follow from the same decision, and both
    replace their earlier contents together.  Returns both tables.
    """
    standard = df.withColumns({f"_{c}": standard_label(F.col(c), allowed) for c, allowed in labels.items()})
    faults = missing_names(standard, [f"_{c}" if c in labels else c for c in df.columns], df.columns)
    staged = f"{work_root(df.sparkSession, 'validation')}/{uuid.uuid4().hex}"
    standard.withColumn("fallos", faults).write.parquet(staged)
    marked = df.sparkSession.read.parquet(staged)
    sound, wrong = f"{name}", f"{name}_cuarentena"
    replace_tables({
        sound: marked.where("size(fallos) = 0").select([F.col(f"_{c}" if c in labels else c).alias(c) for c in df.columns]),
        wrong: marked.where("size(fallos) > 0").select(*df.columns, "fallos"),
    }, warehouse_dir, database)
    return read_table(df.sparkSession, sound, database), read_table(df.sparkSession, wrong, database)


def load_validated_trips(raw: DataFrame, warehouse_dir: str, database: str) -> DataFrame:
    """Load the sound trips, quarantine the others, and report for every trip where it went and why."""
    sound, wrong = load_validated(dedupe_rows(raw, TRIP_COPY_KEY), "viajes_validados", {"tipo_usuario": RIDER_TYPES}, warehouse_dir, database)
    return sound.select("id", "tipo_usuario", F.lit(True).alias("cargado"), F.array().cast("array<string>").alias("fallos")).union(
        wrong.select("id", standard_label(F.col("tipo_usuario"), RIDER_TYPES), F.lit(False), "fallos"))


_TRIP_COLUMNS = [
    "id", "usuario_id", "tipo_usuario", "estacion_origen", "estacion_destino", "fecha_hora_inicio", "fecha_hora_fin", "duracion_segundos",
    "distancia_km", "calorias_estimadas", "co2_evitado_gramos",
]

VALIDATED_TRIP_LOAD_SQL = f"""
WITH trips AS (
    SELECT DISTINCT * REPLACE (CASE lower(regexp_replace(tipo_usuario, '^\\s+|\\s+$', '', 'g'))
        WHEN 'anual' THEN 'Anual' WHEN 'ocasional' THEN 'Ocasional' END AS tipo_usuario) FROM bicimad_usos
), marked AS (
    SELECT id, tipo_usuario, list_filter([{", ".join(f"CASE WHEN {c} IS NULL OR CAST({c} AS VARCHAR) = 'nan' THEN '{c}' END" for c in _TRIP_COLUMNS)}],
        lambda c: c IS NOT NULL) AS fallos
    FROM trips
)
SELECT id, tipo_usuario, len(fallos) = 0 AS cargado, fallos FROM marked
"""
