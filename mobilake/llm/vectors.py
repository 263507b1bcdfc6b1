"""Near-duplicate vectors by Euclidean locality-sensitive hashing."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilake.llm.batches import grow_groups, whole_runs
from mobilake.llm.buckets import by_part, deal_buckets
from mobilake.llm.components import connected_components
from mobilake.session import shared_dir


def usable(vector: str):
    """Column that is true for vectors with only finite components and at least one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def to_matrix(column) -> np.ndarray:
    """Rows of a list column with equally long lists, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


class StableHash:
    """Tables of quantised Gaussian projections.

    With cells of width 1, two unit vectors at distance ``c`` share a cell with the
    chance that the formula for Gaussian projections gives.  ``cells`` per table
    grow with the number of vectors, so that buckets stay small, and tables are added
    until a pair exactly at the threshold is missed with at most ``miss``.
    """

    def __init__(self, dimensions: int, rows: int, cosine: float, miss: float = 1e-4, seed: int = 7):
        c = math.sqrt(2 - 2 * cosine)
        share = math.erf(1 / c / math.sqrt(2)) - 2 * c / math.sqrt(2 * math.pi) * (1 - math.exp(-1 / (2 * c * c)))
        self.cells = max(2, round(math.log2(max(2, rows)) / 2 - 2))
        self.tables = math.ceil(math.log(miss) / math.log(1 - share**self.cells))
        rng = np.random.default_rng(seed)
        self._lines = rng.standard_normal((dimensions, self.tables * self.cells))
        self._shift = rng.random(self.tables * self.cells)
        self._factors = rng.integers(1 << 62, size=(self.cells, 1), dtype=np.int64) | 1

    def keys(self, unit: np.ndarray) -> np.ndarray:
        """One bucket key per row and table."""
        cells = np.floor(unit @ self._lines + self._shift).astype(np.int64).reshape(len(unit), self.tables, self.cells)
        return (cells @ self._factors)[:, :, 0] * self.tables + np.arange(self.tables)


def near_duplicate_vectors(
    df: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    bucket_rows: int = 1 << 13,
) -> DataFrame:
    """Link vectors of equal label whose cosine reaches ``cosine``.

    Returns ``id_col``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest id reachable, the row's own included) and ``kept`` (whether it is that
    row).  Null labels and vectors that are null, zero, or hold null or
    non-finite components link with nothing.  Equal vectors are collapsed
    first and count with their number.  Vectors of one label must be equally long.
    Buckets of over ``bucket_rows`` different vectors are dealt to several tasks, and only vectors that share a bucket travel.
    """
    shared_dir(df.sparkSession)
    rows = df.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    able = rows.where(usable("vector") & F.col("label").isNotNull())
    # adding zero makes negative zeros positive, so equal vectors have one spelling
    able = able.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0).cast("float")))
    classes = able.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    classes = classes.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    total = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    hashing = StableHash(total[1] or 1, total[0], cosine)

    def index(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = to_matrix(batch.column("vector"))
            keys = hashing.keys(vectors / np.linalg.norm(vectors, axis=1)[:, None])
            salt = batch.column("salt").to_numpy()
            for table in range(hashing.tables):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[:, table] ^ salt), batch.column("row"), pa.array(np.full(len(salt), table, np.int32))],
                    names=["key", "row", "table"],
                )

    def compare(batches):
        for found, bounds in whole_runs(batches, "part"):
            ids, copies = found.column("id").to_numpy(), found.column("copies").to_numpy()
            labels, tables, sides = (found.column(c).to_numpy() for c in ("label", "table", "side"))
            out = []
            for start, stop in zip(bounds, bounds[1:]):
                if stop - start < 2:
                    continue
                own = slice(start, stop)
                vectors = to_matrix(found.column("vector").slice(start, stop - start))
                unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
                keys, n, label, table, side = hashing.keys(unit), stop - start, labels[own], tables[own], sides[own]

                def linked(x, y):
                    return (unit[x] @ unit[y].T >= cosine) & (label[x][:, None] == label[y][None, :])

                links, everything = np.zeros(n, np.int64), np.arange(n)
                for at in range(0, n, 256):
                    some = everything[at : at + 256]
                    new = linked(some, everything)
                    new[np.arange(len(some)), some] = False
                    if side.any():  # pairs within a block count in the block's own part
                        new &= side[some][:, None] != side[None, :]
                    # a pair counts only in the first table where it shares a bucket
                    for earlier in range(table[0]):
                        new &= keys[some, earlier][:, None] != keys[:, earlier][None, :]
                    links[some] = new @ copies[own]
                out.append((ids[own], ids[own][grow_groups(n, linked)], links))
            if out:
                node, root, links = map(np.concatenate, zip(*out))
                some = (links > 0) | (node != root)
                yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (node, root, links)], names=["node", "root", "links"])

    keyed = classes.select("row", "vector", F.xxhash64("label").alias("salt")).mapInArrow(index, "key long, row long, table int")
    dealt = deal_buckets(keyed, "row", bucket_rows).join(classes, "row").select("part", "side", "table", "id", "copies", "vector", "label")
    found = by_part(dealt).mapInArrow(compare, "node long, root long, links long").checkpoint()
    members = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (
        classes.join(links, F.col("id") == F.col("node"), "left").drop("node")
        .join(members, F.col("id") == F.col("node"), "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
    linked = able.join(classes, ["label", "vector"]).select("id", "n_links", "component")
    alone = rows.where(~usable("vector") | F.col("label").isNull()).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return linked.union(alone).select(
        F.col("id").alias(id_col), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )
