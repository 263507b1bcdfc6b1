"""Data-quality jobs: each returns the violations it finds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mobilake.jobs.common import raw
from mobilake.operators.quality import audit_row_counts as audit
from mobilake.plans import quality as plan
from mobilake.schemas import FEED_TABLES, MUNICIPAL_TABLES


def check_trip_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.trip_nulls(raw(spark, source_dir, "bicimad_usos"))


def check_trip_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.trip_keys(raw(spark, source_dir, "bicimad_usos"))


def check_label_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = {t: raw(spark, source_dir, t) for t in ("trafico_horario", "bicimad_usos")}
    return plan.label_domains(feeds)


def check_occupancy_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.occupancy_references(raw(spark, source_dir, "parkings_rotacion"), raw(spark, source_dir, "aparcamientos_info"))


def check_trip_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.trip_duration_mismatches(raw(spark, source_dir, "bicimad_usos"))


def check_occupancy_percentages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupancy readings whose percentage contradicts their space counts by more than one point."""
    return plan.occupancy_percentage_mismatches(raw(spark, source_dir, "parkings_rotacion"))


def check_traffic_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traffic readings whose total differs from the sum of the four vehicle classes."""
    return plan.traffic_total_mismatches(raw(spark, source_dir, "trafico_horario"))


def check_municipal_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.municipal_constraints({t: raw(spark, source_dir, t) for t in MUNICIPAL_TABLES})


def audit_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit({t: raw(spark, source_dir, t) for t in FEED_TABLES + MUNICIPAL_TABLES})
