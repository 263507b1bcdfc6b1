"""Exact nearest-point distances on the globe between two large sets of points."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobilake.session import shared_dir

EARTH_RADIUS_M = 6_371_000.0


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Distance in metres along the surface of a sphere, from degrees."""
    half = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * radius * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cell(lat: Column, lon: Column, size: float, radius: float) -> list[Column]:
    """The cube of edge ``size`` that holds a point of the sphere; in space no meridian and no pole cuts a neighbourhood."""
    x, y = F.cos(F.radians(lat)) * F.cos(F.radians(lon)), F.cos(F.radians(lat)) * F.sin(F.radians(lon))
    return [F.floor(c * (radius / size)).cast("int") for c in (x, y, F.sin(F.radians(lat)))]


def nearest_distance(
    points: DataFrame, targets: DataFrame, lat: str = "latitud", lon: str = "longitud", first_ring_m: float = 500.0, radius: float = EARTH_RADIUS_M,
) -> DataFrame:
    """The distance from each different place in ``points`` to the nearest place in ``targets``.

    Returns ``lat``, ``lon`` and ``distancia_m``, one row for each different pair of coordinates; null where there are no
    targets.  Places with a null or NaN coordinate are left out on both sides.

    Each place meets only the targets in the cubes around its own.  A nearest target closer than a cube's edge is final,
    since all others lie further off; the places without one go on to cubes of twice the edge.
    """
    shared_dir(points.sparkSession)

    def places(df: DataFrame, names: tuple[str, str]) -> DataFrame:
        known = [F.col(c).isNotNull() & ~F.isnan(c) for c in (lat, lon)]
        return df.where(known[0] & known[1]).select(F.col(lat).cast("double").alias(names[0]), F.col(lon).cast("double").alias(names[1])).distinct()

    left, ends = places(points, ("lat", "lon")).checkpoint(), places(targets, ("to_lat", "to_lon")).checkpoint()
    result = left.limit(0).withColumn("distancia_m", F.lit(None).cast("double"))
    size, some = first_ring_m, bool(ends.head(1))
    around = F.array(*[F.array(*map(F.lit, (a, b, c))) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)])
    while some and left.head(1):
        x, y, z = _cell(F.col("lat"), F.col("lon"), size, radius)
        asked = left.select("lat", "lon", x.alias("x"), y.alias("y"), z.alias("z"), F.explode(around).alias("d"))
        asked = asked.select("lat", "lon", *[(F.col(c) + F.col("d")[k]).alias(c) for k, c in enumerate("xyz")])
        x, y, z = _cell(F.col("to_lat"), F.col("to_lon"), size, radius)
        met = asked.join(ends.select("to_lat", "to_lon", x.alias("x"), y.alias("y"), z.alias("z")), ["x", "y", "z"])
        found = met.groupBy("lat", "lon").agg(F.min(great_circle_m(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"), radius)).alias("distancia_m"))
        final = F.col("distancia_m") <= F.lit(size if size < 2 * radius else math.inf)
        tried = left.join(found.where(final), ["lat", "lon"], "left").checkpoint()
        result = result.union(tried.where("distancia_m IS NOT NULL"))
        left, size = tried.where("distancia_m IS NULL").select("lat", "lon"), size * 2
    if not some:
        result = left.withColumn("distancia_m", F.lit(None).cast("double"))
    return result.select(F.col("lat").alias(lat), F.col("lon").alias(lon), "distancia_m")
