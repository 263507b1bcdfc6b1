"""Approximate nearest neighbours by learned partitions of a neighbour graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobilake.llm.vectors import to_matrix, usable
from mobilake.session import shared_dir


def balanced_parts(neighbours: np.ndarray, parts: int, rounds: int = 30) -> np.ndarray:
    """Cut a graph, given as neighbour lists, into parts of nearly equal size with few edges between them."""
    n, room = len(neighbours), int(np.ceil(1.05 * len(neighbours) / parts))
    part = np.full(n, -1)
    free, order = np.ones(n, bool), np.argsort(np.bincount(neighbours.ravel(), minlength=n))[::-1]
    for p in range(parts):  # grow each part from a well-linked node
        edge, size = list(order[free[order]][:1]), 0
        while size < n // parts + 1 and free.any():
            node = edge.pop(0) if edge else order[free[order]][0]
            if free[node]:
                free[node], part[node] = False, p
                size += 1
                edge += [x for x in neighbours[node] if free[x]]
    part[part < 0] = parts - 1
    for _ in range(rounds):  # move nodes to where most neighbours are, the surest first, while there is room
        pull = np.zeros((n, parts))
        np.add.at(pull, (np.repeat(np.arange(n), neighbours.shape[1]), part[neighbours].ravel()), 1)
        np.add.at(pull, (neighbours.ravel(), np.repeat(part, neighbours.shape[1])), 1)
        best = pull.argmax(axis=1)
        gain = pull[np.arange(n), best] - pull[np.arange(n), part]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for node in np.argsort(-gain):
            if gain[node] <= 0:
                break
            if sizes[best[node]] < room:
                sizes[part[node]] -= 1
                sizes[best[node]] += 1
                part[node] = best[node]
                moved += 1
        if not moved:
            break
    return part


class Router:
    """A softmax classifier that sends vectors to parts, trained on where a sample's neighbours lie."""

    def __init__(self, sample: np.ndarray, parts: int, k: int, recall: float, seed: int = 3):
        self.scale, self.parts, self.probes = 1 / max(1e-12, np.linalg.norm(sample, axis=1).mean()), parts, 1
        self.weights = np.zeros((sample.shape[1] + 1, parts))
        if parts == 1:
            return
        near = np.concatenate([self._nearest(sample, at, k) for at in range(0, len(sample), 128)])
        part = balanced_parts(near, parts)
        wanted = np.zeros((len(sample), parts))
        np.add.at(wanted, (np.repeat(np.arange(len(sample)), k), part[near].ravel()), 1 / k)
        x, mean, spread = self._inputs(sample), 0.0, 0.0
        for step in range(1, 401):  # Adam on the whole sample
            slope = x.T @ (self._softmax(x) - wanted) / len(x)
            mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
            self.weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        ranked, home = self.route(sample, parts), self.route(sample, 1)[:, 0]
        # as many parts as the sample needs to find its own neighbours
        found = np.cumsum([(ranked[:, [p]] == home[near]).mean() for p in range(parts)])
        self.probes = int(min(parts, np.searchsorted(found, recall) + 1))

    @staticmethod
    def _nearest(sample: np.ndarray, at: int, k: int) -> np.ndarray:
        score = sample[at : at + 128] @ sample.T
        score[np.arange(len(score)), np.arange(at, at + len(score))] = -np.inf
        return np.argpartition(-score, k, axis=1)[:, :k]

    def _inputs(self, vectors: np.ndarray) -> np.ndarray:
        return np.concatenate([vectors * self.scale * np.sqrt(vectors.shape[1]), np.ones((len(vectors), 1))], axis=1)

    def _softmax(self, x: np.ndarray) -> np.ndarray:
        logits = x @ self.weights
        logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return logits / logits.sum(axis=1, keepdims=True)

    def route(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` most probable parts of each vector, most probable first."""
        return np.argsort(-(self._inputs(vectors) @ self.weights), axis=1, kind="stable")[:, :n]


def nearest_neighbours(
    queries: DataFrame, rows: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
    sample_rows: int = 8192, part_rows: int = 4096, recall: float = 0.97,
) -> DataFrame:
    """Each query's ``k`` rows with the largest inner product, other than itself.

    At most ``sample_rows`` vectors, chosen by hash, give a neighbour graph that is
    cut into balanced parts; a classifier learns the parts and then places every row.
    A query searches its most probable parts, as many as the sample needed for
    ``recall``; up to ``part_rows`` rows there is one part and the search is exact.
    Large parts are searched in blocks of ``part_rows``.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``, ties to the smaller id.  Vectors that are
    null, zero or hold null or non-finite components take no part.  All vectors must be equally long.
    """
    spark = rows.sparkSession
    shared_dir(spark)

    def able(df):
        return df.where(usable(vector_col) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))

    rows, queries = able(rows), able(queries)
    total = rows.count()
    if not total:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    # only a share by hash is sorted, so that what tasks send on does not grow with their number
    least = int(min(1.0, 1.2 * sample_rows / total) * ((1 << 64) - 1)) - (1 << 63)
    chosen = rows.where(F.xxhash64("id") <= min(least, (1 << 63) - 1)).orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toArrow()
    parts = min(-(-total // part_rows), max(1, chosen.num_rows // 64))
    router = Router(to_matrix(chosen.column("vector")), parts, min(k, 10), recall)

    def place(n):
        def run(batches):
            for batch in batches:
                if batch.num_rows:
                    where = router.route(to_matrix(batch.column("vector")), n)
                    for p in range(where.shape[1]):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(where[:, p].astype(np.int32)), batch.column("id"), batch.column("vector")], names=["part", "id", "vector"])
        return run

    schema = f"part int, id long, vector {rows.schema['vector'].dataType.simpleString()}"
    placed = rows.mapInArrow(place(1), schema).checkpoint()
    asked = queries.mapInArrow(place(router.probes), schema).checkpoint()
    # one row per part: blocks of rows and of queries keep every group small
    cuts = placed.groupBy("part").agg(F.ceil(F.count("*") / part_rows).cast("int").alias("blocks")).join(
        asked.groupBy("part").agg(F.ceil(F.count("*") / part_rows).cast("int").alias("turns")), "part")
    cuts = F.broadcast(cuts)

    def spread(df, own, other, count):
        some = F.pmod(F.xxhash64("id"), F.col(count[0])).cast("int").alias(own)
        return df.join(cuts, "part").select("part", some, F.explode(F.sequence(F.lit(0), F.col(count[1]) - 1)).alias(other), "id", "vector")

    keys = ["part", "block", "turn"]
    left = spread(placed, "block", "turn", ("blocks", "turns")).groupBy(*keys)
    right = spread(asked, "turn", "block", ("turns", "blocks")).groupBy(*keys)

    def search(table: pa.Table, questions: pa.Table) -> pa.Table:
        out = []
        if table.num_rows and questions.num_rows:
            ids, known = table.column("id").to_numpy(), to_matrix(table.column("vector"))
            for at in range(0, questions.num_rows, 256):
                part = questions.slice(at, 256)
                asking, vectors = part.column("id").to_numpy(), to_matrix(part.column("vector"))
                rough = vectors @ known.T
                rough[asking[:, None] == ids[None, :]] = -np.inf
                last = np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                slack = 1e-9 * (1 + np.abs(last))
                for q, (score, least) in enumerate(zip(rough, last - slack)):
                    # summed anew row by row, so that equal vectors get equal scores
                    near = np.flatnonzero((score >= least) & (score > -np.inf))
                    exact = (known[near] * vectors[q]).sum(axis=1)
                    best = np.lexsort((ids[near], -exact))[:k]
                    out.append((np.full(len(best), asking[q]), ids[near][best], exact[best]))
        a, b, c = (np.concatenate(x) for x in zip(*out)) if out else ([], [], [])
        return pa.table({"query_id": pa.array(a, pa.int64()), "id": pa.array(b, pa.int64()), "score": pa.array(c, pa.float64())})

    found = left.cogroup(right).applyInArrow(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
