"""Session helpers: where shared output lives and how a session is built."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_SHARED_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide shared folder named by ``spark.checkpoint.dir``.

    Lake zones, warehouse tables and lineage checkpoints all go under it, so
    every executor sees them.  Only a local session that names no folder (a
    test or single-machine run) gets one created for it, which is then
    registered as the checkpoint folder too; a cluster session without the
    setting is refused, because a folder on the driver's disk is invisible
    to the executors and lost with the machine.
    """
    folder = spark.conf.get(_SHARED_DIR_KEY, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_SHARED_DIR_KEY} to a folder on shared storage that every executor can reach")
        folder = tempfile.mkdtemp(prefix="mobilake-")
        spark.conf.set(_SHARED_DIR_KEY, folder)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder.rstrip("/") + "/lineage")
    return folder.rstrip("/")


def work_root(spark: SparkSession, job: str) -> str:
    """Folder owned by one job: its lake zones and warehouse tables.

    Runs of the same job share it, so a rerun replaces earlier outputs.
    """
    return f"{shared_dir(spark)}/mobilake/{job}"


def local_session(app_name: str = "mobilake", cores: int = 8) -> SparkSession:
    """A local session tuned for tests and single-machine runs."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def run_concurrently(tasks: dict, max_workers: int = 8) -> dict:
    """Run independent Spark actions from driver threads so their jobs share the cluster.

    ``tasks`` maps a name to a zero-argument callable; returns name -> result.
    The first failure is raised after every task has finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
    return {name: f.result() for name, f in futures.items()}
