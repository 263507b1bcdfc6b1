"""Whole-batch jobs: municipal snapshot and warehouse build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mobilake.jobs.common import WAREHOUSE_DATABASE, lake_root, raw, warehouse_dir
from mobilake.operators.quality import describe_columns
from mobilake.plans.warehouse import build_warehouse as build, register_source_namespace, snapshot_database
from mobilake.schemas import FEED_TABLES, MUNICIPAL_TABLES
from mobilake.sources.lake import write_zone

SOURCE_NAMESPACE = "municipal_source"


def _register_municipal(spark: SparkSession, source_dir: str) -> None:
    register_source_namespace(
        spark, SOURCE_NAMESPACE, {t: f"{source_dir.rstrip('/')}/{t}.parquet" for t in MUNICIPAL_TABLES}
    )


def municipal_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the six municipal tables, cleaned, to the processed zone; one audit row per table."""
    _register_municipal(spark, source_dir)
    return snapshot_database(spark, SOURCE_NAMESPACE, lake_root(spark, "municipal"))


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole batch from the raw tables to the eight warehouse tables, with a row-count audit."""
    _register_municipal(spark, source_dir)
    tables = {t: raw(spark, source_dir, t) for t in FEED_TABLES + MUNICIPAL_TABLES}
    return build(spark, tables, lake_root(spark, "warehouse_build"), warehouse_dir(spark), WAREHOUSE_DATABASE, SOURCE_NAMESPACE)


def governance_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Document every source dataset's columns in the governance zone: types, completeness, distinct values and range."""
    tables = {t: raw(spark, source_dir, t) for t in [*FEED_TABLES, "bicimad_gps", *MUNICIPAL_TABLES]}
    return write_zone(describe_columns(tables), lake_root(spark, "governance"), "governance", "catalogo")
