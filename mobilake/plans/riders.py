"""Riders over time: which rider type each one had from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobilake.plans.bikes import CLEAN_TRIPS_SQL, RIDER_TYPES
from mobilake.plans.validation import standard_label

RIDER_HISTORY_DDL = "usuario_id BIGINT, tipo_usuario STRING, desde TIMESTAMP_NTZ, hasta TIMESTAMP_NTZ, viajes BIGINT"


def rider_type_history(trip_events: DataFrame) -> DataFrame:
    """One row per rider and period with one rider type: ``desde`` up to but excluding ``hasta``, and the trips in it.

    Labels count whatever their case and surrounding white space; trips with any other label are ignored.  Of several trips
    that start together the one with the highest id decides.  The last period has no end.

    Trips are folded into periods within each month first and across months then, so the
    sort over a rider's whole history sees periods, not the thousands of trips of a busy rider.
    """
    typed = trip_events.withColumn("tipo_usuario", standard_label(F.col("tipo_usuario"), RIDER_TYPES)).where("tipo_usuario IS NOT NULL")
    starts = typed.groupBy("usuario_id", F.col("fecha_hora_inicio").alias("desde")).agg(
        F.max(F.struct("id", "tipo_usuario"))["tipo_usuario"].alias("tipo_usuario"), F.count(F.lit(1)).alias("viajes")
    )

    def periods(rows: DataFrame, keys: list[str]) -> DataFrame:
        own = Window.partitionBy(*keys).orderBy("desde")
        changes = F.when(F.lag("tipo_usuario").over(own) == F.col("tipo_usuario"), 0).otherwise(1)
        numbered = rows.withColumn("_change", changes).withColumn("_period", F.sum("_change").over(own))
        return numbered.groupBy(*keys, "_period", "tipo_usuario").agg(F.min("desde").alias("desde"), F.sum("viajes").alias("viajes"))

    monthly = periods(starts.withColumn("_month", F.trunc(F.col("desde").cast("date"), "month")), ["usuario_id", "_month"])
    whole = periods(monthly.select("usuario_id", "tipo_usuario", "desde", "viajes"), ["usuario_id"])
    following = F.lead("desde").over(Window.partitionBy("usuario_id").orderBy("desde"))
    return whole.select("usuario_id", "tipo_usuario", "desde", following.alias("hasta"), "viajes")


RIDER_TYPE_HISTORY_SQL = f"""
WITH typed AS (
    SELECT usuario_id, id, fecha_hora_inicio AS t, CASE lower(regexp_replace(tipo_usuario, '^\\s+|\\s+$', '', 'g'))
        WHEN 'anual' THEN 'Anual' WHEN 'ocasional' THEN 'Ocasional' END AS tipo FROM ({CLEAN_TRIPS_SQL}) c
), starts AS (
    SELECT usuario_id, t, arg_max(tipo, id) AS tipo, count(*) AS n FROM typed WHERE tipo IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, tipo IS DISTINCT FROM lag(tipo) OVER (PARTITION BY usuario_id ORDER BY t) AS nuevo FROM starts
), numbered AS (
    SELECT *, count_if(nuevo) OVER (PARTITION BY usuario_id ORDER BY t) AS periodo FROM marked
), periods AS (
    SELECT usuario_id, tipo AS tipo_usuario, periodo, min(t) AS desde, CAST(sum(n) AS BIGINT) AS viajes FROM numbered GROUP BY ALL
)
SELECT usuario_id, tipo_usuario, desde, lead(desde) OVER (PARTITION BY usuario_id ORDER BY desde) AS hasta, viajes FROM periods
"""
