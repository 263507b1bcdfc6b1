"""Continuous cleaning of arriving feed files into the processed zone.

Rows with a missing value are dropped as they arrive; a row equal to one
already accepted is dropped however late it comes, so deduplication state is
kept for the life of the query (RocksDB state store, keyed by the table's
copy key where it promises one).  Late rows are never dropped: there is no
watermark on these streams.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from mobilake.plans.bikes import TRIP_COPY_KEY, clean_trips
from mobilake.plans.traffic import clean_traffic

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # a batch stores its changes only, not the whole state again
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, off the JVM heap, in one part for each core of the cluster.

    Every part is opened and committed in every batch, so their number, not the rows, would set the time of small
    batches.  A restarted query keeps the parts of its checkpoint.  The session gets its own settings back.
    """
    wanted = STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(max(4, spark.sparkContext.defaultParallelism))}
    earlier = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in earlier.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_arrivals(spark: SparkSession, input_dir: str, schema: StructType, files_per_batch: int = 1000) -> DataFrame:
    """Stream of rows from Parquet files landing in ``input_dir``, at most ``files_per_batch`` files per micro-batch.

    The bound keeps a backlog (after downtime) from turning into one huge
    micro-batch while still letting each batch span many files.
    """
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)


def _append_query(df: DataFrame, output: str, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(output)


def trip_ingest(
    spark: SparkSession, input_dir: str, schema: StructType, output: str, checkpoint: str,
    files_per_batch: int = 1000, available_now: bool = True,
) -> StreamingQuery:
    """Append cleaned trips (start date and zero-padded times split out) to ``output``."""
    stream = read_arrivals(spark, input_dir, schema, files_per_batch)
    with rocksdb_state(spark):
        return _append_query(clean_trips(stream), output, checkpoint, "trip_ingest", available_now)


def traffic_ingest(
    spark: SparkSession, input_dir: str, schema: StructType, output: str, checkpoint: str,
    files_per_batch: int = 1000, available_now: bool = True,
) -> StreamingQuery:
    """Append cleaned readings (``fecha_hora`` split into date and hour) to ``output``."""
    stream = read_arrivals(spark, input_dir, schema, files_per_batch)
    with rocksdb_state(spark):
        return _append_query(clean_traffic(stream), output, checkpoint, "traffic_ingest", available_now)


def dedupe_stream(stream: DataFrame, copy_key: Sequence[str] | None = None) -> DataFrame:
    """Drop incomplete rows, then rows already seen (state kept for the query's life)."""
    complete = stream.dropna(how="any")
    return complete.dropDuplicates(list(copy_key)) if copy_key else complete.dropDuplicates()


__all__ = ["TRIP_COPY_KEY", "dedupe_stream", "read_arrivals", "rocksdb_state", "traffic_ingest", "trip_ingest"]
