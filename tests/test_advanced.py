"""Sketches, dock rank and learned models against brute-force answers and held-out data."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from mobilake.operators.graph import pagerank
from mobilake.plans import bikes


@pytest.fixture(scope="module")
def trips(spark, data_root):
    return bikes.clean_trip_events(spark.read.parquet(f"{data_root}/sf0.01/bicimad_usos.parquet")).cache()


def _brute_rank(edges: list[tuple], damping: float = 0.85) -> dict:
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[idx[u], idx[v]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(5000):
        nxt = (1 - damping) / n + damping * ((r[out > 0] / out[out > 0]) @ m[out > 0] + r[out == 0].sum() / n)
        if np.abs(nxt - r).max() < 1e-15:
            break
        r = nxt
    return {v: nxt[idx[v]] for v in nodes}


def test_pagerank_small_graph_with_dangling_node_and_self_loop(spark):
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 3, 2.0), (1, 4, 1.0)]  # 4 has no way out
    df = spark.createDataFrame(edges, "src long, dst long, w double")
    got = {r["node"]: r["rank"] for r in pagerank(df).collect()}
    want = _brute_rank(edges)
    assert got.keys() == want.keys()
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def _brute_forecast(rows, half_life):
    by_park = {}
    for park, day, hour, pct in rows:
        by_park.setdefault(park, []).append((day, hour, pct))
    out = {}
    for park, readings in by_park.items():
        last = max(d for d, _, _ in readings)
        weighed = [(0.5 ** ((last - d).days / half_life), h, p) for d, h, p in readings]
        overall = sum(w * p for w, _, p in weighed) / sum(w for w, _, _ in weighed)
        for hour in range(24):
            at = [(w, p) for w, h, p in weighed if h == hour]
            out[(park, last + dt.timedelta(days=1), hour)] = sum(w * p for w, p in at) / sum(w for w, _ in at) if at else overall
    return out


def test_dock_hourly_rebalancing_equals_brute_force_on_small_rows(spark):
    t = dt.datetime
    cols = ("id long, usuario_id long, tipo_usuario string, estacion_origen long, estacion_destino long, "
            "fecha_hora_inicio timestamp_ntz, fecha_hora_fin timestamp_ntz, duracion_segundos long, "
            "distancia_km double, calorias_estimadas long, co2_evitado_gramos long")
    rows = [
        (1, 10, "Anual", 1, 2, t(2024, 3, 1, 8, 5), t(2024, 3, 1, 8, 40), 2100, 3.0, 90, 400),
        (1, 10, "Anual", 1, 2, t(2024, 3, 1, 8, 5), t(2024, 3, 1, 8, 40), 2100, 3.0, 90, 400),   # exact copy
        (2, 11, "Ocasional", 2, 2, t(2024, 3, 1, 8, 10), t(2024, 3, 1, 9, 0), 3000, 0.0, 10, 0),  # back to its dock
        (3, 12, "Anual", 2, 1, t(2024, 3, 1, 23, 50), t(2024, 3, 2, 0, 20), 1800, 4.0, 100, 500),  # overnight
        (4, 13, "Anual", 3, 1, t(2024, 3, 4, 7, 0), t(2024, 3, 4, 7, 30), 1800, 2.0, 60, 200),
    ]
    df = spark.createDataFrame(rows, cols)
    got = {(r["estacion"], r["hora"]): (r["salidas"], r["llegadas"], r["dias"], r["flujo_neto_medio"])
           for r in bikes.dock_hourly_rebalancing(bikes.clean_trip_events(df)).collect()}
    trips = {r[0]: r for r in rows}.values()
    days = {r[5].date() for r in trips} | {r[6].date() for r in trips}
    want: dict = {}
    for r in trips:
        out_key, in_key = (r[3], r[5].hour), (r[4], r[6].hour)
        want.setdefault(out_key, [0, 0])[0] += 1
        want.setdefault(in_key, [0, 0])[1] += 1
    assert set(got) == set(want)
    for key, (out, arr) in want.items():
        assert got[key][:3] == (out, arr, len(days))
        assert got[key][3] == pytest.approx((arr - out) / len(days))
