"""Warehouse tables in the Spark catalog.

Tables are external Parquet tables under a warehouse folder, created from
declared DDL.  A load conforms the DataFrame to the table by column name and
inserts, replacing or appending; the row count written is observed during the
write itself, so the data is not scanned twice to count it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mobilake.operators.cleaning import conform_schema
from mobilake.session import run_concurrently, work_root
from mobilake.sources.lake import cluster_by_partition


@dataclass
class LoadResult:
    table: str
    rows_written: int
    rows_loaded: int


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def create_table(spark: SparkSession, database: str, name: str, ddl: str, location: str) -> str:
    """Create a typed Parquet table if absent; returns its qualified name."""
    ensure_database(spark, database)
    qualified = f"`{database}`.`{name}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({ddl}) USING parquet LOCATION '{location}'")
    return qualified


def load_table(
    df: DataFrame,
    name: str,
    ddl: str,
    warehouse_dir: str,
    database: str = "mobilake",
    mode: str = "overwrite",
    count_after: bool = True,
) -> LoadResult:
    """Create the table if absent, conform ``df`` to it by name and insert its rows.

    ``mode="overwrite"`` replaces the contents (a rerun leaves the same
    table); ``"append"`` adds the rows.  A text value longer than a declared
    ``VARCHAR(n)`` fails the load.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    spark = df.sparkSession
    qualified = create_table(spark, database, name, ddl, f"{warehouse_dir.rstrip('/')}/{name}")
    target: StructType = spark.table(qualified).schema
    conformed = conform_schema(df, target)
    observation = Observation(f"load_{name}")
    observed = conformed.observe(observation, F.count(F.lit(1)).alias("rows"))
    observed.write.insertInto(qualified, overwrite=(mode == "overwrite"))
    written = int(observation.get["rows"])
    loaded = spark.table(qualified).count() if count_after else -1
    return LoadResult(name, written, loaded)


def read_table(spark: SparkSession, name: str, database: str = "mobilake") -> DataFrame:
    return spark.table(f"`{database}`.`{name}`")


def save_result_table(df: DataFrame, name: str, location: str, database: str = "mobilake") -> DataFrame:
    """Save a query result as a catalog table, replacing any table of that name."""
    spark = df.sparkSession
    ensure_database(spark, database)
    df.write.mode("overwrite").option("path", location).saveAsTable(f"`{database}`.`{name}`")
    return spark.table(f"`{database}`.`{name}`")


def append_checked(df: DataFrame, name: str, ddl: str, warehouse_dir: str, database: str = "mobilake") -> LoadResult:
    """Append a batch to a table (created if absent) and check the row count grew by exactly the batch.

    The table has no key: appending the same batch twice adds its rows twice.
    """
    spark = df.sparkSession
    qualified = create_table(spark, database, name, ddl, f"{warehouse_dir.rstrip('/')}/{name}")
    before = spark.table(qualified).count()
    result = load_table(df, name, ddl, warehouse_dir, database, mode="append")
    if result.rows_loaded != before + result.rows_written:
        raise RuntimeError(
            f"{name}: expected {before} + {result.rows_written} rows after the append, found {result.rows_loaded}"
        )
    return result


def create_partitioned_table(
    spark: SparkSession, database: str, name: str, ddl: str, partition_column: str, location: str
) -> str:
    """Create a typed Parquet table partitioned by one column if absent."""
    ensure_database(spark, database)
    qualified = f"`{database}`.`{name}`"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified} ({ddl}) USING parquet PARTITIONED BY ({partition_column}) LOCATION '{location}'"
    )
    return qualified


def in_partitions(table: DataFrame, partition_column: str, values: Iterable) -> DataFrame:
    """Rows of the named partitions only; the files of the others are not read."""
    values = set(values)
    wanted = F.col(partition_column).isin(sorted(values - {None}))
    return table.where(wanted | F.col(partition_column).isNull() if None in values else wanted)


def merge_by_key(batch: DataFrame, qualified: str, key: str, partition_column: str) -> DataFrame:
    """Upsert ``batch`` into a partitioned table by ``key``: batch rows replace rows with the same key,
    new keys are inserted, other rows stay.

    Only the partitions the merge touches are rewritten: those the batch
    writes to and those holding a row the batch replaces.  Their new contents
    are staged in the shared folder (the table cannot be overwritten while
    the same plan reads it), then swapped in with a dynamic partition
    overwrite, by a session of its own, so that loads running beside it keep
    their settings.  The staged rows are clustered by partition first, so each
    rewritten partition gets few files.  Applying the same batch again
    rewrites the same partitions with the same rows.
    """
    spark = batch.sparkSession
    table = spark.table(qualified)
    target_cols = table.columns
    # the batch is used several times below, so it is computed once
    batch = conform_schema(batch, table.schema).checkpoint()
    keys = batch.select(key).distinct()
    if keys.count() != batch.count():
        raise ValueError(f"the batch holds a {key} more than once")
    replaced_parts = table.join(keys, key, "left_semi").select(partition_column)
    touched = {value for (value,) in batch.select(partition_column).union(replaced_parts).distinct().collect()}
    kept = in_partitions(table, partition_column, touched).join(keys, key, "left_anti")
    path = f"{work_root(spark, 'merge')}/{uuid.uuid4().hex}"
    cluster_by_partition(kept.unionByName(batch).select(*target_cols), [partition_column]).write.parquet(path)
    own = spark.newSession()
    own.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    own.read.parquet(path).write.insertInto(qualified, overwrite=True)
    spark.catalog.refreshTable(qualified)
    filled = {value for (value,) in spark.read.parquet(path).select(partition_column).distinct().collect()}
    # an overwrite leaves partitions alone that get no rows: those whose last row moved elsewhere
    for value in touched - filled - {None}:
        spark.sql(f"ALTER TABLE {qualified} DROP IF EXISTS PARTITION (`{partition_column}` = '{value}')")
    return spark.table(qualified)


def replace_tables(tables: Mapping[str, DataFrame], warehouse_dir: str, database: str = "mobilake") -> dict[str, int]:
    """Give catalog tables new contents all at once; returns their row counts.

    Each table is written to a new folder first.  Only when all are complete do the names move on to the new folders, so
    readers see an old table whole until then, and a load that dies before leaves every table as it was.  A
    reader that began earlier finishes on the old files, which stay until the caller removes them.
    """
    version = uuid.uuid4().hex
    spark = next(iter(tables.values())).sparkSession
    ensure_database(spark, database)

    def write(name: str, df: DataFrame) -> int:
        observation = Observation(f"replace_{name}")
        df.observe(observation, F.count(F.lit(1)).alias("rows")).write.parquet(f"{warehouse_dir.rstrip('/')}/{name}/{version}")
        return int(observation.get["rows"])

    counts = run_concurrently({name: (lambda name=name, df=df: write(name, df)) for name, df in tables.items()})
    for name, df in tables.items():
        qualified, location = f"`{database}`.`{name}`", f"{warehouse_dir.rstrip('/')}/{name}/{version}"
        if spark.catalog.tableExists(qualified) and spark.table(qualified).dtypes == df.dtypes:
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
        else:
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            spark.sql(f"CREATE TABLE {qualified} ({', '.join(f'`{c}` {kind}' for c, kind in df.dtypes)}) USING parquet LOCATION '{location}'")
        spark.catalog.refreshTable(qualified)
    return counts
