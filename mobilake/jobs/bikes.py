"""Bike-share jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilake.jobs.common import WAREHOUSE_DATABASE, lake_root, raw, warehouse_dir
from mobilake.plans import bikes as plan
from mobilake.plans.analyst import run_sql
from mobilake.plans.riders import RIDER_HISTORY_DDL, rider_type_history as type_history
from mobilake.plans.validation import load_validated_trips
from mobilake.schemas import WAREHOUSE_DDL
from mobilake.sources.catalog import load_table, read_table, save_result_table as save_table
from mobilake.sources.lake import write_mirrored, write_zone
from mobilake.session import work_root


def processed_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.clean_trips(raw(spark, source_dir, "bicimad_usos"))


def trip_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.clean_trip_events(raw(spark, source_dir, "bicimad_usos"))


def _load(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    load_table(df, table, WAREHOUSE_DDL[table], warehouse_dir(spark), WAREHOUSE_DATABASE)
    return read_table(spark, table, WAREHOUSE_DATABASE)


def trips_raw_to_processed(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_zone(processed_trips(spark, source_dir), lake_root(spark, "bikes"), "processed", "bicimad_usos")


def validated_trip_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load sound trips, quarantine the others, and tell for every trip where it went and which columns are at fault."""
    return load_validated_trips(raw(spark, source_dir, "bicimad_usos"), warehouse_dir(spark), WAREHOUSE_DATABASE)


def rider_type_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load dim_usuario_historia: the type each rider had from when to when."""
    load_table(type_history(trip_events(spark, source_dir)), "dim_usuario_historia", RIDER_HISTORY_DDL, warehouse_dir(spark), WAREHOUSE_DATABASE)
    return read_table(spark, "dim_usuario_historia", WAREHOUSE_DATABASE)


def trip_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load fact_bicimad_usos and expose it as the staging view ``bicimad_usos``."""
    fact = _load(spark, plan.trip_fact(processed_trips(spark, source_dir)), "fact_bicimad_usos")
    fact.createOrReplaceTempView("bicimad_usos")
    return fact


def route_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.route_counts(trip_events(spark, source_dir))


def popular_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.popular_routes(trip_events(spark, source_dir))


def top_routes_per_rider_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.top_routes_per_rider_type(trip_events(spark, source_dir))


def rider_type_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.rider_type_profile(trip_events(spark, source_dir))


def dock_flow_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.dock_flow_balance(trip_events(spark, source_dir))


def dock_hourly_rebalancing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean daily net flow per dock and hour of day, to plan bike rebalancing runs."""
    return plan.dock_hourly_rebalancing(trip_events(spark, source_dir))


def rider_monthly_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention of first-ride cohorts: how many riders come back n months later."""
    return plan.rider_monthly_retention(trip_events(spark, source_dir))


def hourly_trip_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.hourly_trip_demand(trip_events(spark, source_dir))


def rider_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.rider_activity_summary(processed_trips(spark, source_dir))


def rider_type_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.rider_type_conflicts(trip_events(spark, source_dir))


def user_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, plan.user_dimension(trip_events(spark, source_dir)), "dim_usuario")


def user_dimension_per_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.user_dimension(trip_events(spark, source_dir), distinct=False)


def time_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, plan.time_dimension(processed_trips(spark, source_dir)), "dim_tiempo")


def time_dimension_per_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.time_dimension(processed_trips(spark, source_dir), distinct=False)


def drill_to_trip_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-filter on occasional riders leaving dock 7: at most 5,000 detail rows."""
    trips = plan.clean_trips(raw(spark, source_dir, "bicimad_usos"), copy_key=None)
    return plan.drill_to_detail(plan.trip_fact(trips), "Ocasional", 7, 5000)


TEMPLATED_ROUTES_SQL = """
SELECT estacion_origen, estacion_destino, count(*) AS total_viajes
FROM {trips}
WHERE tipo_usuario = :rider_type AND fecha BETWEEN :first_day AND :last_day
GROUP BY estacion_origen, estacion_destino
"""


def templated_route_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routes of occasional riders in December 2024, via parameterised SQL."""
    trips = plan.trip_fact(plan.clean_trips(raw(spark, source_dir, "bicimad_usos"), copy_key=None))
    params = {"rider_type": "Ocasional", "first_day": dt.date(2024, 12, 1), "last_day": dt.date(2024, 12, 31)}
    return run_sql(spark, TEMPLATED_ROUTES_SQL, params, trips=trips)


def save_result_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the ten most used routes as the catalog table ``rutas_populares``."""
    routes = plan.popular_routes(trip_events(spark, source_dir))
    location = f"{warehouse_dir(spark)}/rutas_populares"
    return save_table(routes, "rutas_populares", location, WAREHOUSE_DATABASE)


def write_partitioned_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed trips partitioned by date, read back for the last week only (partition pruning)."""
    stored = write_zone(
        processed_trips(spark, source_dir), lake_root(spark, "bikes_by_date"), "processed", "bicimad_usos", ["fecha"]
    )
    week = stored.where(F.col("fecha").between(F.lit(dt.date(2024, 12, 30)), F.lit(dt.date(2025, 1, 5))))
    return week.select(*plan.PROCESSED_TRIP_COLUMNS)


def mirror_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed trips on the primary root plus a recovery copy on a second root."""
    base = work_root(spark, "bikes_mirror")
    return write_mirrored(processed_trips(spark, source_dir), [f"{base}/primary", f"{base}/recovery"], "processed", "bicimad_usos")


def trip_speed_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips that are faster than 40 km/h or take no time, by the feed or by the on-board unit."""
    return plan.trip_speed_anomalies(raw(spark, source_dir, "bicimad_usos"), raw(spark, source_dir, "bicimad_gps"))


def drill_through_rider_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """All trips of riders whom the rider dimension lists as occasional."""
    trips = processed_trips(spark, source_dir)
    return plan.drill_through_rider_dimension(plan.trip_fact(trips), plan.user_dimension(trips), "Ocasional")
