"""Views of the city that join several sources: all feeds hour by hour, and how far buildings are from transit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilake.functions import date_of, hour_of
from mobilake.operators.cleaning import clean
from mobilake.operators.nearest import nearest_distance
from mobilake.plans.bikes import clean_trip_events


def mobility_by_hour(traffic: DataFrame, trips: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Per date and hour: mean vehicles per traffic reading, bike trips begun and mean car-park occupancy.

    Takes the raw feeds and cleans each on its own.  An hour appears when any feed has it; a mean is null
    if its feed has none there.  Each feed is summed by hour before the feeds meet,
    so nothing but hours is brought together.
    """
    def hours(df: DataFrame, **measures) -> DataFrame:
        names = {"vehiculos": "double", "lecturas": "bigint", "viajes": "bigint", "ocupacion": "double", "plazas": "bigint"}
        return df.groupBy("fecha", "hora").agg(*[measures.get(n, F.lit(None)).cast(kind).alias(n) for n, kind in names.items()])

    readings = clean(traffic).select(date_of("fecha_hora").alias("fecha"), hour_of("fecha_hora").alias("hora"), "total_vehiculos")
    begun = clean_trip_events(trips).select(date_of("fecha_hora_inicio").alias("fecha"), hour_of("fecha_hora_inicio").alias("hora"))
    parked = clean(occupancy).select("fecha", "hora", "porcentaje_ocupacion")
    every = (
        hours(readings, vehiculos=F.sum("total_vehiculos"), lecturas=F.count("*"))
        .union(hours(begun, viajes=F.count("*")))
        .union(hours(parked, ocupacion=F.sum("porcentaje_ocupacion"), plazas=F.count("*")))
    )
    return every.groupBy("fecha", "hora").agg(
        (F.sum("vehiculos") / F.sum("lecturas")).alias("vehiculos_media"),
        F.coalesce(F.sum("viajes"), F.lit(0)).alias("viajes"),
        (F.sum("ocupacion") / F.sum("plazas")).alias("ocupacion_media"),
    )


def walking_access(districts: DataFrame, buildings: DataFrame, stops: DataFrame, walk_m: float = 500.0) -> DataFrame:
    """Per district: its public buildings, those with a transit stop within ``walk_m`` metres, and their mean distance to the nearest stop.

    The nearest stop may lie in another district.  Buildings and stops without coordinates do not count.  A district without
    buildings, and every district when there are no stops, has a null mean.
    """
    nearest = nearest_distance(buildings, stops, first_ring_m=walk_m)
    near = buildings.select("distrito_id", "latitud", "longitud").join(nearest, ["latitud", "longitud"])
    found = near.groupBy("distrito_id").agg(
        F.count("*").alias("edificios"), F.count_if(F.col("distancia_m") <= walk_m).alias("edificios_a_pie"), F.avg("distancia_m").alias("distancia_media_m"))
    return districts.select(F.col("id").alias("distrito_id"), F.col("nombre").alias("distrito")).join(found, "distrito_id", "left").select(
        "distrito_id", "distrito", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("edificios", "edificios_a_pie")], "distancia_media_m")


_HOURLY_FEED = """SELECT CAST({time} AS DATE) AS fecha, CAST(hour({time}) AS INT) AS hora, {value} AS v, '{feed}' AS feed
FROM (SELECT DISTINCT * FROM {feed} WHERE COLUMNS(*) IS NOT NULL)"""

CITY_MOBILITY_BY_HOUR_SQL = f"""
WITH every AS (
    {_HOURLY_FEED.format(time="fecha_hora", value="total_vehiculos", feed="trafico_horario")}
    UNION ALL {_HOURLY_FEED.format(time="fecha_hora_inicio", value="0", feed="bicimad_usos")}
    UNION ALL SELECT fecha, hora, porcentaje_ocupacion, 'parkings_rotacion'
    FROM (SELECT DISTINCT * FROM parkings_rotacion WHERE COLUMNS(*) IS NOT NULL) WHERE NOT isnan(porcentaje_ocupacion)
)
SELECT fecha, hora, avg(v) FILTER (feed = 'trafico_horario') AS vehiculos_media, count(*) FILTER (feed = 'bicimad_usos') AS viajes,
       avg(v) FILTER (feed = 'parkings_rotacion') AS ocupacion_media
FROM every GROUP BY fecha, hora
"""

TRANSIT_WALKING_ACCESS_SQL = """
WITH stops AS (SELECT latitud AS lat, longitud AS lon FROM estaciones_transporte WHERE NOT isnan(latitud) AND NOT isnan(longitud)),
near AS (
    SELECT e.distrito_id, (SELECT min(2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(lat - e.latitud) / 2), 2)
        + cos(radians(lat)) * cos(radians(e.latitud)) * pow(sin(radians(lon - e.longitud) / 2), 2))))) FROM stops) AS d
    FROM edificios_publicos e WHERE NOT isnan(e.latitud) AND NOT isnan(e.longitud)
)
SELECT t.id AS distrito_id, t.nombre AS distrito, count(n.distrito_id) AS edificios, count(*) FILTER (n.d <= 500) AS edificios_a_pie, avg(n.d) AS distancia_media_m
FROM distritos t LEFT JOIN near n ON n.distrito_id = t.id GROUP BY t.id, t.nombre
"""
