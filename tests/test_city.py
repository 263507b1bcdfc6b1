"""Nearest-stop distances against brute force, wherever the points lie."""

from __future__ import annotations

import math
import random

import pytest

from mobilake.operators.nearest import EARTH_RADIUS_M, nearest_distance
from mobilake.plans.city import walking_access


def _distance(a, b) -> float:
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


@pytest.mark.parametrize("middle, spread", [((40.4, -3.7), 0.05), ((0.0, 179.99), 0.05), ((89.98, 10.0), 0.05), ((0.0, 0.0), 90.0)])
def test_nearest_distance_equals_brute_force(spark, middle, spread):
    rng = random.Random(7)

    def places(n):
        found = [(middle[0] + rng.uniform(-spread, spread), middle[1] + rng.uniform(-spread, spread)) for _ in range(n)]
        return [(max(-90.0, min(90.0, lat)), (lon + 180) % 360 - 180) for lat, lon in found]

    points, stops = places(60), places(25)
    nan = float("nan")
    df = spark.createDataFrame([*points, points[0], (nan, 1.0), (None, 1.0)], "latitud double, longitud double")
    to = spark.createDataFrame([*stops, stops[0], (1.0, nan)], "latitud double, longitud double")
    got = {(r.latitud, r.longitud): r.distancia_m for r in nearest_distance(df, to).collect()}
    assert set(got) == set(points)
    for point, found in got.items():
        assert found == pytest.approx(min(_distance(point, stop) for stop in stops), rel=1e-9, abs=1e-6)


def test_walking_access_without_stops_or_buildings(spark):
    districts = spark.createDataFrame([(1, "Centro"), (2, "Centro")], "id long, nombre string")
    buildings = spark.createDataFrame([(1, 40.0, -3.0), (1, 40.0, -3.0), (9, 40.0, -3.0)], "distrito_id long, latitud double, longitud double")
    stops = spark.createDataFrame([(40.001, -3.0)], "latitud double, longitud double")
    assert sorted(map(tuple, walking_access(districts, buildings, stops.limit(0)).collect())) == [(1, "Centro", 2, 0, None), (2, "Centro", 0, 0, None)]
    first, second = sorted(map(tuple, walking_access(districts, buildings, stops).collect()))
    assert first[:4] == (1, "Centro", 2, 2) and first[4] == pytest.approx(111.19, abs=0.01)
    assert second == (2, "Centro", 0, 0, None)
