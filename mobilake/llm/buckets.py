"""Hash buckets of any size, dealt to tasks in parts of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_buckets(keyed: DataFrame, item: str, limit: int) -> DataFrame:
    """Deal rows that share their ``key`` so that every two of them meet in a part, and no part holds much over ``2 * limit`` rows.

    A bucket of up to ``limit`` rows is one part.  A larger one is cut into blocks by a hash of ``item``, and each pair of
    blocks is a part, as is each block with itself.  Rows alone in their bucket are left out.

    Returns the columns of ``keyed`` with ``part`` in place of ``key``, and ``side``: 0 where all rows of the part are to be compared,
    else 1 or 2 for the two blocks, so that pairs within one side can be left to that block's own part.
    """
    sizes = keyed.groupBy("key").agg(F.count("*").alias("_size")).where("_size > 1")
    blocks = F.ceil(F.col("_size") / limit)
    rows = keyed.join(sizes, "key").withColumn("_own", F.pmod(F.xxhash64(item), blocks)).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    part = F.when(F.col("_size") <= limit, F.col("key")).otherwise(F.xxhash64("key", F.least("_own", "_other"), F.greatest("_own", "_other")))
    side = F.when(F.col("_own") == F.col("_other"), 0).when(F.col("_own") < F.col("_other"), 1).otherwise(2)
    return rows.select(part.alias("part"), side.alias("side"), *[c for c in keyed.columns if c != "key"])


def by_part(dealt: DataFrame) -> DataFrame:
    """The same rows with each part whole and in one task."""
    return dealt.repartition("part").sortWithinPartitions("part")
