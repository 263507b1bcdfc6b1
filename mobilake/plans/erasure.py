"""Erase people's rows from every stored dataset that holds them."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from mobilake.operators.joins import anti_filter, semi_filter, stored_keys
from mobilake.plans.bikes import PROCESSED_TRIPS_SQL, USER_DIMENSION_SQL
from mobilake.session import run_concurrently
from mobilake.sources.lake import path_exists, write_dataset

RIDER_DATASETS = [
    "raw/bicimad_usos", "processed/bicimad_usos", "recovery/bicimad_usos", "warehouse/fact_bicimad_usos", "warehouse/dim_usuario",
]
TRACK_DATASET = "raw/bicimad_gps"


def keep_only(kept: Mapping[str, DataFrame], root: str, journal: str) -> DataFrame:
    """Replace stored datasets under ``root`` by their ``kept`` rows, all or none; one row per dataset with its row counts.

    What each keeps is first written to ``journal``, a folder for this task alone; only when that is complete are the
    datasets overwritten from there.  A run that stops before leaves them untouched, and the next run with
    the same ``journal`` starts again; one that stops later is finished by the next run, from the rows already written.
    Datasets that lose nothing are not rewritten.  Nothing else may write to the datasets meanwhile.
    """
    spark = next(iter(kept.values())).sparkSession
    folder = next(f"{journal.rstrip('/')}/{n}" for n in count() if not path_exists(spark, f"{journal.rstrip('/')}/{n}/done/_SUCCESS"))
    report = f"{folder}/report"

    def stage(name: str, df: DataFrame) -> tuple[str, int, int, int]:
        write_dataset(df, f"{folder}/rows/{name}")
        before, after = spark.read.parquet(f"{root}/{name}").count(), spark.read.parquet(f"{folder}/rows/{name}").count()
        return name, before, before - after, after

    if not path_exists(spark, f"{report}/_SUCCESS"):
        rows = run_concurrently({name: (lambda name=name, df=df: stage(name, df)) for name, df in kept.items()})
        schema = "conjunto string, filas_antes long, filas_borradas long, filas_despues long"
        spark.createDataFrame(list(rows.values()), schema).coalesce(1).write.mode("overwrite").parquet(report)
    found = spark.read.parquet(report)
    changed = [r["conjunto"] for r in found.where("filas_borradas > 0").collect()]
    run_concurrently({name: (lambda name=name: write_dataset(spark.read.parquet(f"{folder}/rows/{name}"), f"{root}/{name}")) for name in changed})
    found.select("conjunto").write.mode("overwrite").parquet(f"{folder}/done")
    return found


def erase_riders(spark: SparkSession, riders: DataFrame, root: str, journal: str) -> DataFrame:
    """Delete all rows about ``riders`` (``usuario_id``) from the lake, its recovery copy and the warehouse under ``root``.

    Recordings of bikes carry no rider, so they go by the trips of these riders in the raw feed.  Rows without a rider
    belong to nobody and stay.  See ``keep_only`` for runs that stop midway.
    """
    stored = {name: spark.read.parquet(f"{root}/{name}") for name in [*RIDER_DATASETS, TRACK_DATASET]}
    riders = stored_keys(riders.where("usuario_id IS NOT NULL").select("usuario_id"))
    trips = stored_keys(semi_filter(stored["raw/bicimad_usos"], riders, "usuario_id").selectExpr("id AS viaje_id").where("viaje_id IS NOT NULL"))
    kept = {name: anti_filter(stored[name], riders, "usuario_id") for name in RIDER_DATASETS}
    return keep_only(kept | {TRACK_DATASET: anti_filter(stored[TRACK_DATASET], trips, "viaje_id")}, root, journal)


ERASE_RIDERS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS conjunto, count(*) AS filas_antes, count_if({gone}) AS filas_borradas,
       count(*) - count_if({gone}) AS filas_despues FROM ({rows}) t"""
    for name, rows, gone in [
        ("raw/bicimad_usos", "SELECT * FROM bicimad_usos", "usuario_id % 50 = 0"),
        ("raw/bicimad_gps", "SELECT g.*, viaje_id IN (SELECT id FROM bicimad_usos WHERE usuario_id % 50 = 0) AS suyo FROM bicimad_gps g", "suyo"),
        ("processed/bicimad_usos", PROCESSED_TRIPS_SQL, "usuario_id % 50 = 0"),
        ("recovery/bicimad_usos", PROCESSED_TRIPS_SQL, "usuario_id % 50 = 0"),
        ("warehouse/fact_bicimad_usos", PROCESSED_TRIPS_SQL, "usuario_id % 50 = 0"),
        ("warehouse/dim_usuario", USER_DIMENSION_SQL, "usuario_id % 50 = 0"),
    ]
)
