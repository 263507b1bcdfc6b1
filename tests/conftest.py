"""Shared fixtures: one local Spark session and the delivered tables at each scale."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "trafico_horario", "bicimad_usos", "bicimad_gps", "parkings_rotacion", "aparcamientos_info", "distritos", "lineas_transporte",
    "estaciones_transporte", "edificios_publicos", "zonas_verdes", "consumo_energetico",
]


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    shared = tmp_path_factory.mktemp("shared")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("mobilake-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(shared))
        .config("spark.sql.warehouse.dir", str(shared / "catalog"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _split(row: tuple) -> tuple[tuple, tuple]:
    """(non-float values, float values) of a row; NaN and None stay with the exact part."""
    exact, approx = [], []
    for v in row:
        if isinstance(v, float) and not math.isnan(v):
            exact.append("<float>")
            approx.append(v)
        else:
            exact.append("nan" if isinstance(v, float) else tuple(v) if isinstance(v, list) else v)
    return tuple(exact), tuple(approx)


def _close(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))


def assert_same_rows(df, con, sql: str, ordered: bool = False) -> None:
    """The DataFrame equals the SQL result as a multiset (or a sequence), columns and names included.

    Non-float values must be equal; floats may differ by summation order
    (relative or absolute difference up to 1e-9), since parallel sums add in
    an order that depends on partitioning.
    """
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert df.columns == names
    expected = [_split(tuple(r)) for r in res.fetchall()]
    got = [_split(tuple(r)) for r in df.collect()]
    assert len(got) == len(expected)
    if ordered:
        for g, e in zip(got, expected):
            assert g[0] == e[0] and _close(g[1], e[1]), (g, e)
        return
    groups: dict[tuple, list] = {}
    for exact, approx in expected:
        groups.setdefault(exact, []).append(approx)
    for exact, approx in got:
        candidates = groups.get(exact)
        assert candidates, f"row not expected: {exact} {approx}"
        match = next((i for i, c in enumerate(candidates) if _close(approx, c)), None)
        assert match is not None, f"no expected row close to {exact} {approx}; candidates {candidates[:3]}"
        candidates.pop(match)
    assert all(not c for c in groups.values())
