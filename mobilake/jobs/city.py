"""Jobs that bring several sources of the city together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mobilake.jobs.common import raw
from mobilake.plans import city as plan


def city_mobility_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traffic, bike trips and car-park occupancy side by side for every hour that any feed covers."""
    return plan.mobility_by_hour(*[raw(spark, source_dir, t) for t in ("trafico_horario", "bicimad_usos", "parkings_rotacion")])


def transit_walking_access(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each district's public buildings are from the nearest transit stop."""
    return plan.walking_access(*[raw(spark, source_dir, t) for t in ("distritos", "edificios_publicos", "estaciones_transporte")])
