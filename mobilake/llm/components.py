"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilake.session import shared_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node of an edge table with the smallest node it can reach.

    Each round links a node's larger neighbours to its smallest one, then the
    node and its smaller neighbours to their smallest one, until nothing changes.  Stars form after
    about log(n) rounds, each checkpointed, and no list of neighbours is
    ever gathered: both steps are minima per node joined back.

    Returns ``node`` and ``component`` for nodes with at least one edge to
    another node.  Null ends and loops are ignored; repeated edges do no harm.
    """
    shared_dir(edges.sparkSession)
    both = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").where(
        F.col("u").isNotNull() & F.col("v").isNotNull()
    )
    now, seen = both.distinct().checkpoint(), None
    while True:
        # larger neighbours of each node hang on the smallest node around it
        ways = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = ways.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = ways.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # each node and its smaller neighbours hang on the smallest of these
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(
            F.struct(F.col("u").alias("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))
        )).alias("e")).select("e.u", "e.v").where("u != v").distinct()
        now = small.checkpoint()
        mark = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == seen:
            break
        seen = mark
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
