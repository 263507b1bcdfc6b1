"""Stationary rank of a weighted directed graph (PageRank) as iterated DataFrame joins.

The rank with uniform teleportation, where a node without outgoing weight
spreads its rank uniformly, is the normalised solution of the linear system
x = (1 - d)/N + d * P^T x, in which such nodes simply have no out-edges
(Langville and Meyer, "Deeper inside PageRank", 2004).  Iterating that system
needs no global sum per step: each step is one join of the rank vector to
the transition table (both hash-partitioned by node, so the join does not
shuffle) and one aggregation per destination.  One global sum at the end
normalises the vector.

Every node carries a zero-weight edge to itself, which keeps nodes without
incoming edges in the vector and brings each node's previous value along for
the convergence check.  The vector is cached each step and checkpointed into
the session's checkpoint folder every few steps, so a lost executor
recomputes at most those steps.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


@contextmanager
def _session_conf(spark, settings: dict[str, str]):
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "w",
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 1000,
    checkpoint_every: int = 10,
    rows_per_partition: int = 100_000,
) -> DataFrame:
    """Ranks (``node``, ``rank``) summing to 1, iterated until no rank moves more than ``tol``.

    r(v) = (1 - d)/N + d * (sum over u->v of r(u) * w(u,v)/W(u) + D/N), with D
    the total rank of nodes without outgoing weight.

    The loop's partition count follows the size of the transition table
    (about ``rows_per_partition`` rows each, at most the session's shuffle
    partitions) and is held fixed inside the loop, so the rank vector and the
    transitions stay co-partitioned and each step shuffles once.
    """
    spark = edges.sparkSession
    max_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w")).where(
        F.col("w") > 0
    )
    nodes = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
    out_weight = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    moves = e.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"), F.lit(False).alias("is_self"))
    stays = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"), F.lit(True).alias("is_self"))
    run = uuid.uuid4().hex[:12]
    shape = Observation(f"pagerank_{run}_shape")
    staged = moves.unionByName(stays).observe(
        shape, F.count(F.lit(1)).alias("rows"), F.count_if("is_self").alias("n")
    ).checkpoint()
    sizes = shape.get
    n = sizes["n"]
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    parts = max(1, min(max_parts, -(-sizes["rows"] // rows_per_partition)))
    base = (1.0 - damping) / n
    # Inside the loop the partitioning is fixed (adaptive re-planning off), so
    # a chain of steps runs as one job whose only shuffle per step is the
    # aggregation by destination.
    loop_conf = {"spark.sql.shuffle.partitions": str(parts), "spark.sql.adaptive.enabled": "false"}
    with _session_conf(spark, loop_conf):
        transitions = staged.repartition(parts, "src").checkpoint()
        x = transitions.where("is_self").select(F.col("src").alias("node"), F.lit(1.0 / n).alias("x")).checkpoint()
        for i in range(1, max_iter + 1):
            step = (
                x.join(transitions, x["node"] == transitions["src"])
                .groupBy(F.col("dst").alias("node"))
                .agg(
                    (F.lit(base) + F.lit(damping) * F.sum(F.col("x") * F.col("p"))).alias("x"),
                    F.max(F.when(F.col("is_self"), F.col("x"))).alias("prev"),
                )
            )
            if i % checkpoint_every and i < max_iter:
                x = step.select("node", "x")
                continue
            # Materialise the chain once (cached, so the checkpoint write does
            # not recompute it) and cut the lineage; the convergence figures
            # are observed by that same job, not by a separate aggregation.
            progress = Observation(f"pagerank_{run}_step_{i}")
            cached = step.observe(
                progress, F.max(F.abs(F.col("x") - F.col("prev"))).alias("delta"), F.sum("x").alias("total"), F.sum("prev").alias("before")
            ).cache()
            stored = cached.checkpoint()
            cached.unpersist()
            # A step of delta in x moves rank x/sum(x) by about delta/sum(x).
            delta, total = progress.get["delta"], progress.get["total"]
            x = stored.select("node", "x")
            if delta is not None and delta <= tol * total:
                break
            # The exact solution satisfies (1-d) S + d D = 1-d, with S its sum and D the part of nodes without
            # out-edges, which the last step's sums give; scaling to that removes the slowest error.
            dangling = progress.get["before"] - (total - (1.0 - damping)) / damping
            scale = (1.0 - damping) / ((1.0 - damping) * progress.get["before"] + damping * max(0.0, dangling))
            x = x.withColumn("x", F.col("x") * F.lit(scale))
        else:
            raise RuntimeError(f"ranks still moved by more than {tol} after {max_iter} steps")
    # x always projects a checkpointed step, so the ranks need no checkpoint of their own.
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))
