"""Lake zones on any Hadoop file system.

A lake root holds the zones ``raw``, ``processed`` and ``access``; each dataset
is a Parquet directory that a write replaces whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ZONES = ("raw", "processed", "access", "governance")


def source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One input table delivered as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def dataset_path(root: str, zone: str, name: str) -> str:
    if zone not in ZONES:
        raise ValueError(f"unknown lake zone {zone!r}; expected one of {ZONES}")
    return f"{root.rstrip('/')}/{zone}/{name}"


def _qualified(spark: SparkSession, path: str) -> str:
    """The path as its file system spells it in full: scheme, host and unencoded name."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop).toString().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever file system the path names."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop)


def refuse_self_overwrite(df: DataFrame, target: str) -> None:
    """Fail when ``df`` reads from ``target``: overwriting it would delete the input."""
    spark = df.sparkSession
    own = _qualified(spark, target)
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() != "LogicalRelation" or "HadoopFsRelation" not in leaf.relation().getClass().getSimpleName():
            continue
        roots = leaf.relation().location().rootPaths()
        read = [_qualified(spark, roots.apply(k).toString()) for k in range(roots.size())]
        if any(r == own or r.startswith(own + "/") or own.startswith(r + "/") for r in read):
            raise ValueError(f"refusing to overwrite {target!r}: the plan reads from it")


def cluster_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows range-partitioned on the partition columns, then on a hash of the whole row.

    Used before a partitioned write: each task holds a contiguous run of
    partition values, so the output gets about one file per task plus one
    per partition value, not one per task and value; and a partition value
    holding a large share of the rows is split across several tasks by the
    hash instead of landing in one.
    """
    return df.repartitionByRange(*[F.col(c) for c in partition_by], F.xxhash64(*[F.col(c) for c in df.columns]))


def write_dataset(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet at ``path``, replacing an earlier version.

    A partitioned write clusters the rows first (``cluster_by_partition``).
    """
    refuse_self_overwrite(df, path)
    if partition_by:
        df = cluster_by_partition(df, partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset; a missing dataset fails."""
    return spark.read.parquet(path)


def write_zone(df: DataFrame, root: str, zone: str, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace dataset ``name`` in a zone and return it read back from storage.

    Reading back cuts the lineage: later steps start from the written files,
    not from a recomputation of the plan.
    """
    path = write_dataset(df, dataset_path(root, zone, name), partition_by)
    return df.sparkSession.read.parquet(path)


def write_mirrored(df: DataFrame, roots: Sequence[str], zone: str, name: str) -> DataFrame:
    """Write the primary copy, then copy its files' rows to each further root.

    The plan runs once: the mirrors are written from the primary dataset as
    stored, never recomputed from the source.  Returns the last copy.
    """
    if len(roots) < 2:
        raise ValueError("write_mirrored needs a primary root and at least one mirror")
    stored = write_zone(df, roots[0], zone, name)
    copy = stored
    for root in roots[1:]:
        copy = write_zone(stored, root, zone, name)
    return copy


def promote_dataset(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Copy a dataset to another path (the next zone, a new name); same source and target fail."""
    if _qualified(spark, src) == _qualified(spark, dst):
        raise ValueError(f"refusing to promote {src!r} onto itself")
    df = spark.read.parquet(src)
    write_dataset(df, dst)
    return spark.read.parquet(dst)
