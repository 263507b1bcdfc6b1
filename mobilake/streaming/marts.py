"""Marts kept current as rows arrive.

The stream keeps only a small mergeable aggregate in state (per-label sums
per hour, per-pair counts, per-day extremes).  Each micro-batch emits that
whole aggregate (complete mode), and ``foreachBatch`` derives the finished
mart from it and overwrites the result dataset, so replaying a batch after a
restart writes the same result again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructType

from mobilake.functions.time import as_utc, from_utc
from mobilake.functions import hour_of
from mobilake.plans.bikes import TRIP_COPY_KEY, route_counts
from mobilake.plans.parking import daily_extremes, occupancy_fact_from_daily
from mobilake.plans.traffic import label_sums, profile_from_label_sums
from mobilake.streaming.ingest import dedupe_stream, read_arrivals, rocksdb_state


def _overwrite_each_batch(state: DataFrame, finish, output: str, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(output)

    writer = state.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with rocksdb_state(state.sparkSession):
        return writer.start()


def hourly_traffic_profile(
    spark: SparkSession, input_dir: str, schema: StructType, output: str, checkpoint: str,
    files_per_batch: int = 1000, available_now: bool = True,
) -> StreamingQuery:
    """Hourly traffic profile (modal label, class sums, dominant class) rewritten after each batch."""
    readings = dedupe_stream(read_arrivals(spark, input_dir, schema, files_per_batch))
    state = label_sums(readings.withColumn("hora", hour_of("fecha_hora")), ["hora"])
    return _overwrite_each_batch(
        state, lambda b: profile_from_label_sums(b, ["hora"]), output, checkpoint, "hourly_traffic_profile", available_now
    )


def route_count_stream(
    spark: SparkSession, input_dir: str, schema: StructType, output: str, checkpoint: str,
    files_per_batch: int = 1000, available_now: bool = True,
) -> StreamingQuery:
    """Running trip counts per directed dock pair, rewritten after each batch."""
    trips = dedupe_stream(read_arrivals(spark, input_dir, schema, files_per_batch), TRIP_COPY_KEY)
    return _overwrite_each_batch(route_counts(trips), lambda b: b, output, checkpoint, "route_counts", available_now)


def occupancy_fact_stream(
    spark: SparkSession, input_dir: str, schema: StructType, output: str, checkpoint: str,
    files_per_batch: int = 1000, available_now: bool = True,
) -> StreamingQuery:
    """Mean daily and weekly occupancy swing per car park; a late reading reopens its day and week."""
    readings = dedupe_stream(read_arrivals(spark, input_dir, schema, files_per_batch))
    return _overwrite_each_batch(
        daily_extremes(readings), occupancy_fact_from_daily, output, checkpoint, "occupancy_fact", available_now
    )


COUNTED = ["total_vehiculos", "coches", "motos", "camiones", "buses"]
WINDOW = ["sensor_id", "start", "lecturas", *COUNTED]
SENSOR_GROUPS = 256
HOUR, PANDAS_MICROS, MISSING = 3_600_000_000, 9_200_000_000_000_000, -(2**63)


def _closed_windows(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Sums of the hours that the watermark has passed; the different readings of later hours stay in state."""
    def column(values: pd.Series) -> pa.Array:
        plain = values.to_numpy()
        return pa.array(plain, mask=plain == MISSING) if plain.dtype == "int64" else pa.array(values, from_pandas=True)

    parts = [pa.ipc.open_stream(state.get[0]).read_all()] if state.exists else []
    parts += [pa.table({name: column(new[name]) for name in new.columns.drop(["sensors", "event_time"])}) for new in arrived if len(new)]
    if not parts:
        return
    readings = pa.concat_tables(parts, promote_options="default")
    readings = readings.group_by(readings.column_names, use_threads=False).aggregate([])
    start = readings["micros"].to_numpy() // HOUR * HOUR
    closed = start + HOUR <= state.getCurrentWatermarkMs() * 1000
    if closed.all():
        if state.exists:
            state.remove()
    else:
        later, sink = readings.filter(pa.array(~closed)), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, later.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as stream:
            stream.write_table(later)
        state.update((sink.getvalue().to_pybytes(),))
        # a timeout fires after its instant has passed, a window closes when its end is reached
        state.setTimeoutTimestamp(int(start[~closed].min() + HOUR) // 1000 - 1)
    if closed.any():
        done = readings.append_column("start", pa.array(start)).filter(pa.array(closed)).group_by(["sensor_id", "start"], use_threads=False)
        sums = done.aggregate([([], "count_all"), *((c, "sum") for c in COUNTED)])
        # many windows to a row, since each row costs time on its way back to Spark
        for part in sums.rename_columns(WINDOW).to_batches(max_chunksize=10_000):
            yield pd.DataFrame({name: [part[name].fill_null(MISSING).to_numpy()] for name in WINDOW})


def sensor_hour_windows(
    spark: SparkSession, input_dir: str, schema: StructType, output: str, checkpoint: str,
    lateness: str = "2 hours", files_per_batch: int = 1000, available_now: bool = True,
) -> StreamingQuery:
    """Per sensor, one-hour event-time windows of vehicle counts.

    A window is emitted once the watermark (latest event time minus
    ``lateness``) passes its end.  Readings older than the watermark are
    dropped, and repeats of a reading count once.  State is one entry for each group of sensors,
    not for each reading.
    """
    # whole numbers stay exact in pandas only without nulls
    numbers = {f.name: F.coalesce(f.name, F.lit(MISSING)) for f in schema if f.dataType == LongType()}
    readings = (
        read_arrivals(spark, input_dir, schema, files_per_batch)
        .dropna(subset=["sensor_id", "fecha_hora"])
        .withColumns(numbers | {"micros": F.unix_micros(as_utc("fecha_hora")), "sensors": F.pmod(F.hash("sensor_id"), F.lit(SENSOR_GROUPS))})
        # pandas holds no instant beyond these
        .withColumn("event_time", F.timestamp_micros(F.greatest(F.least("micros", F.lit(PANDAS_MICROS)), F.lit(-PANDAS_MICROS))))
        .withWatermark("event_time", lateness)
        .drop("fecha_hora")
    )
    windows = readings.groupBy("sensors").applyInPandasWithState(
        _closed_windows, ", ".join(f"{name} array<long>" for name in WINDOW), "readings binary", "append", GroupStateTimeout.EventTimeTimeout)
    out = windows.select(F.inline(F.arrays_zip(*WINDOW))).select(
        "sensor_id", from_utc(F.timestamp_micros("start")).alias("ventana_inicio"), from_utc(F.timestamp_micros(F.col("start") + HOUR)).alias("ventana_fin"),
        "lecturas", *(F.nullif(c, F.lit(MISSING)).alias(c) for c in COUNTED))
    writer = out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).queryName("sensor_hour_windows")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with rocksdb_state(spark):
        return writer.start(output)
