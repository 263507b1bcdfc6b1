"""Traffic jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mobilake.jobs.common import lake_root, raw
from mobilake.plans import traffic as plan
from mobilake.sources.lake import write_zone


def processed_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.clean_traffic(raw(spark, source_dir, "trafico_horario"))


def traffic_raw_to_processed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean readings and replace the processed traffic dataset."""
    return write_zone(processed_traffic(spark, source_dir), lake_root(spark, "traffic"), "processed", "trafico_horario")


def hourly_traffic_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly profile mart, replaced in the access zone and returned as stored."""
    profile = plan.hourly_profile(processed_traffic(spark, source_dir))
    return write_zone(profile, lake_root(spark, "traffic"), "access", "trafico_horario_por_hora").orderBy("hora")


def peak_congestion_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours whose modal label is Muy Alta, with the dominant class and a report sentence."""
    return plan.peak_congestion_hours(plan.hourly_profile(processed_traffic(spark, source_dir)))


def daily_hourly_traffic_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.daily_hourly_profile(processed_traffic(spark, source_dir))


def weekday_hourly_traffic_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.weekday_hourly_profile(processed_traffic(spark, source_dir))


def congestion_label_counts_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.label_counts_by_hour(processed_traffic(spark, source_dir))


def sensor_reporting_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours without a reading inside each sensor's reporting span, to rate feed completeness."""
    return plan.sensor_reporting_gaps(processed_traffic(spark, source_dir))


def congestion_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unbroken spells of very high congestion at each sensor."""
    return plan.congestion_episodes(raw(spark, source_dir, "trafico_horario"))
