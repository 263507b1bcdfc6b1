"""Municipal-database jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mobilake.jobs.common import WAREHOUSE_DATABASE, raw, warehouse_dir
from mobilake.plans import districts as plan
from mobilake.schemas import WAREHOUSE_DDL
from mobilake.sources.catalog import load_table, read_table


def _load(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    load_table(df, table, WAREHOUSE_DDL[table], warehouse_dir(spark), WAREHOUSE_DATABASE)
    return read_table(spark, table, WAREHOUSE_DATABASE)


def district_transit_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.district_transit_coverage(raw(spark, source_dir, "distritos"), raw(spark, source_dir, "estaciones_transporte"))


def density_coverage_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.density_coverage_correlation(raw(spark, source_dir, "distritos"), raw(spark, source_dir, "estaciones_transporte"))


def density_transport_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = plan.density_transport_fact(raw(spark, source_dir, "distritos"), raw(spark, source_dir, "estaciones_transporte"))
    return _load(spark, fact, "fact_densidad_y_transportes")


def density_transport_fact_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.density_transport_fact(
        raw(spark, source_dir, "distritos"), raw(spark, source_dir, "estaciones_transporte"), key_from="station"
    )


def station_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, plan.station_dimension(raw(spark, source_dir, "estaciones_transporte")), "dim_estacion")


def district_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, plan.district_dimension(raw(spark, source_dir, "distritos")), "dim_distrito")


def district_infrastructure_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.district_infrastructure_summary(
        raw(spark, source_dir, "distritos"), raw(spark, source_dir, "edificios_publicos"),
        raw(spark, source_dir, "zonas_verdes"), raw(spark, source_dir, "estaciones_transporte"),
    )


def building_energy_by_type_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.building_energy_by_type_month(raw(spark, source_dir, "consumo_energetico"), raw(spark, source_dir, "edificios_publicos"))


def transit_lines_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which transit lines serve which districts, with the number of stops."""
    return plan.transit_lines_by_district(*(raw(spark, source_dir, t) for t in ("lineas_transporte", "estaciones_transporte", "distritos")))
