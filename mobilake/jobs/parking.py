"""Car-park jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mobilake.jobs.common import WAREHOUSE_DATABASE, lake_root, raw, warehouse_dir
from mobilake.plans import parking as plan
from mobilake.schemas import WAREHOUSE_DDL
from mobilake.sources.catalog import load_table, read_table
from mobilake.sources.lake import dataset_path, promote_dataset as promote, write_zone


def processed_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.clean_occupancy(raw(spark, source_dir, "parkings_rotacion"))


def processed_car_parks(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.clean_car_parks(raw(spark, source_dir, "aparcamientos_info"))


def _load(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    load_table(df, table, WAREHOUSE_DDL[table], warehouse_dir(spark), WAREHOUSE_DATABASE)
    return read_table(spark, table, WAREHOUSE_DATABASE)


def occupancy_raw_to_processed(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_zone(processed_occupancy(spark, source_dir), lake_root(spark, "parking"), "processed", "parkings_rotacion")


def car_parks_raw_to_processed(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_zone(processed_car_parks(spark, source_dir), lake_root(spark, "parking"), "processed", "aparcamientos_info")


def daily_occupancy_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.daily_occupancy_stats(processed_occupancy(spark, source_dir))


def weekly_occupancy_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.weekly_occupancy_extremes(processed_occupancy(spark, source_dir))


def occupancy_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The occupancy fact: stored in the access zone, then loaded as fact_ocupacion."""
    fact = plan.occupancy_fact(processed_occupancy(spark, source_dir))
    stored = write_zone(fact, lake_root(spark, "parking"), "access", "hecho_ocupacion")
    return _load(spark, stored, "fact_ocupacion")


def occupancy_fact_by_week_number(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.occupancy_fact(processed_occupancy(spark, source_dir), week_key="week")


def car_park_hourly_occupancy_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.hourly_occupancy_profile(processed_occupancy(spark, source_dir))


def car_park_weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean occupancy per car park, weekday and hour: the weekly pattern behind the daily swing."""
    return plan.weekday_occupancy_profile(processed_occupancy(spark, source_dir))


def occupancy_swing_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.occupancy_swing_ranking(plan.occupancy_fact(processed_occupancy(spark, source_dir)))


def occupancy_swing_before_after(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each car park's swing changed from the first half of 2024 to the second."""
    first, second = (dt.date(2024, 1, 1), dt.date(2024, 6, 30)), (dt.date(2024, 7, 1), dt.date(2024, 12, 31))
    return plan.occupancy_swing_before_after(processed_occupancy(spark, source_dir), first, second)


def swing_location_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = plan.occupancy_fact(processed_occupancy(spark, source_dir))
    return plan.swing_location_correlation(fact, processed_car_parks(spark, source_dir))


def swing_location_correlation_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = plan.occupancy_fact(processed_occupancy(spark, source_dir))
    return plan.swing_location_correlation_as_written(fact, processed_car_parks(spark, source_dir))


def car_park_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Car-park dimension: stored in the access zone, then loaded as dim_aparcamiento."""
    dim = plan.car_park_dimension(processed_car_parks(spark, source_dir))
    stored = write_zone(dim, lake_root(spark, "parking"), "access", "dim_aparcamiento")
    return _load(spark, stored, "dim_aparcamiento")


def promote_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the processed car-park dataset to the access zone as dim_aparcamiento."""
    root = lake_root(spark, "parking_promote")
    write_zone(processed_car_parks(spark, source_dir), root, "processed", "aparcamientos_info")
    return promote(spark, dataset_path(root, "processed", "aparcamientos_info"), dataset_path(root, "access", "dim_aparcamiento"))
