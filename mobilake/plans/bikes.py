"""Bike-share trips: cleaning, the trip fact, dimensions and route analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobilake.operators.joins import semi_filter
from mobilake.functions import date_of, hour_of, time_of_day
from mobilake.operators.aggregates import pair_counts, top_value_by_count
from mobilake.plans import analyst
from mobilake.session import shared_dir
from mobilake.operators.cleaning import clean
from mobilake.operators.ranking import top_k, top_per_group

# bicimad_usos promises that two rows with the same id are exact copies.
TRIP_COPY_KEY = ("id",)

PROCESSED_TRIP_COLUMNS = [
    "id", "usuario_id", "tipo_usuario", "estacion_origen", "estacion_destino", "duracion_segundos",
    "distancia_km", "calorias_estimadas", "co2_evitado_gramos", "fecha", "hora_inicio", "hora_fin",
]
TRIP_FACT_COLUMNS = [
    "id", "usuario_id", "tipo_usuario", "estacion_origen", "estacion_destino", "fecha", "hora_inicio",
    "hora_fin", "duracion_segundos", "distancia_km", "calorias_estimadas", "co2_evitado_gramos",
]
RIDER_TYPES = ["Anual", "Ocasional"]


def clean_trips(raw: DataFrame, copy_key=TRIP_COPY_KEY) -> DataFrame:
    """Processed trips: copies collapsed, incomplete rows dropped, both
    timestamps replaced by the start date and zero-padded start and end times.

    The end date is discarded, so an overnight trip ends "before" it starts;
    the stated duration is kept, never recomputed.

    ``copy_key=None`` collapses copies on every column instead of the trip
    id.  Every column is then a grouping key, so a selective filter placed on
    the result (a drill-down, an analyst query) is pushed below the
    deduplication shuffle.
    """
    c = clean(raw, copy_key)
    return c.select(
        "id", "usuario_id", "tipo_usuario", "estacion_origen", "estacion_destino", "duracion_segundos",
        "distancia_km", "calorias_estimadas", "co2_evitado_gramos",
        date_of("fecha_hora_inicio").alias("fecha"),
        time_of_day("fecha_hora_inicio").alias("hora_inicio"),
        time_of_day("fecha_hora_fin").alias("hora_fin"),
    )


def clean_trip_events(raw: DataFrame) -> DataFrame:
    """Cleaned trips keeping the raw timestamps, for plans that need the start hour."""
    return clean(raw, TRIP_COPY_KEY)


def trip_fact(trips: DataFrame) -> DataFrame:
    """Processed trips with date and times moved ahead of the measures."""
    return trips.select(*TRIP_FACT_COLUMNS)


def user_dimension(trips: DataFrame, distinct: bool = True) -> DataFrame:
    """(usuario_id, tipo_usuario) pairs; one row per trip when ``distinct`` is False."""
    dim = trips.select("usuario_id", "tipo_usuario")
    return dim.distinct() if distinct else dim


def time_dimension(trips: DataFrame, distinct: bool = True) -> DataFrame:
    """(fecha, hora_inicio, hora_fin) combinations; one row per trip when ``distinct`` is False."""
    dim = trips.select("fecha", "hora_inicio", "hora_fin")
    return dim.distinct() if distinct else dim


def route_counts(trips: DataFrame) -> DataFrame:
    """Trips per directed dock pair, returns to the same dock included."""
    return pair_counts(trips, "estacion_origen", "estacion_destino")


def popular_routes(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pairs with most trips; ties to the smaller origin, then destination."""
    order = [F.col("total_viajes").desc(), F.col("estacion_origen").asc(), F.col("estacion_destino").asc()]
    return top_k(route_counts(trips), order, k)


def top_routes_per_rider_type(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used pairs within each rider type, ranked 1..k."""
    counts = trips.groupBy("tipo_usuario", "estacion_origen", "estacion_destino").agg(
        F.count(F.lit(1)).alias("total_viajes")
    )
    order = [F.col("total_viajes").desc(), F.col("estacion_origen").asc(), F.col("estacion_destino").asc()]
    ranked = top_per_group(
        counts, ["tipo_usuario"], order, k, rank_name="rango", salt_cols=["estacion_origen", "estacion_destino"]
    )
    return ranked.select("tipo_usuario", "rango", "estacion_origen", "estacion_destino", "total_viajes")


def rider_type_profile(trips: DataFrame) -> DataFrame:
    """Per rider type: means of emissions, distance, duration and calories, the
    trip count, and the most frequent origin and destination (chosen independently).

    One linear chain, no joins: trips fold into one row per (type, origin,
    destination) with counts and sums; each folded row is unpivoted into an
    origin row, a destination row and a totals row; one aggregation per
    (type, kind, dock) and a last one per type read off the three answers.
    """
    folded = trips.groupBy("tipo_usuario", "estacion_origen", "estacion_destino").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("co2_evitado_gramos").alias("co2"),
        F.sum("distancia_km").alias("km"),
        F.sum("duracion_segundos").alias("dur"),
        F.sum("calorias_estimadas").alias("cal"),
    )
    zero_l, zero_d = F.lit(None).cast("bigint"), F.lit(None).cast("double")

    def part(kind: str, dock, with_sums: bool):
        sums = [F.col(c) if with_sums else (zero_d if c == "km" else zero_l) for c in ("co2", "km", "dur", "cal")]
        return F.struct(F.lit(kind).alias("kind"), dock.alias("dock"), F.col("n").alias("n"),
                        *[v.alias(c) for v, c in zip(sums, ("co2", "km", "dur", "cal"))])

    parts = folded.select(
        "tipo_usuario",
        F.explode(F.array(
            part("o", F.col("estacion_origen"), False),
            part("d", F.col("estacion_destino"), False),
            part("t", zero_l, True),
        )).alias("p"),
    ).select("tipo_usuario", "p.*")
    per_dock = parts.groupBy("tipo_usuario", "kind", "dock").agg(
        F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in ("co2", "km", "dur", "cal")]
    )
    is_total = F.col("kind") == "t"

    def total(c: str):
        return F.sum(F.when(is_total, F.col(c)))

    def favourite(kind: str):
        pick = F.when(F.col("kind") == kind, F.struct((-F.col("n")).alias("neg_count"), F.col("dock").alias("value")))
        return F.min(pick).getField("value")

    return per_dock.groupBy("tipo_usuario").agg(
        (total("co2") / total("n")).alias("media_co2_evitado"),
        (total("km") / total("n")).alias("media_km_recorridos"),
        favourite("o").alias("estacion_origen_mas_popular"),
        favourite("d").alias("estacion_destino_mas_popular"),
        (total("dur") / total("n")).alias("duracion_media_segundos"),
        (total("cal") / total("n")).alias("media_calorias_estimadas"),
        total("n").alias("cantidad_viajes"),
    )


def dock_flow_balance(trips: DataFrame) -> DataFrame:
    """Per dock: departures, arrivals and arrivals minus departures.

    Pair counts are computed first (partial aggregation), then each pair is
    unpivoted into an origin row and a destination row and summed per dock,
    so no join is needed.
    """
    pairs = route_counts(trips)
    flows = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("estacion_origen").alias("estacion"), F.col("total_viajes").alias("salidas"),
                         F.lit(0).cast("bigint").alias("llegadas")),
                F.struct(F.col("estacion_destino").alias("estacion"), F.lit(0).cast("bigint").alias("salidas"),
                         F.col("total_viajes").alias("llegadas")),
            )
        ).alias("f")
    ).select("f.*")
    return (
        flows.groupBy("estacion")
        .agg(F.sum("salidas").alias("salidas"), F.sum("llegadas").alias("llegadas"))
        .withColumn("balance", F.col("llegadas") - F.col("salidas"))
    )


def dock_hourly_rebalancing(trip_events: DataFrame) -> DataFrame:
    """Per dock and hour of day: departures, arrivals and the mean daily net flow.

    A trip leaves its origin in the hour it starts and reaches its destination
    in the hour it ends.  The net flow (arrivals minus departures) is averaged
    over every day the feed covers, a day counting when any trip starts or
    ends on it, so quiet days pull the mean towards zero.  A positive value
    means bikes pile up at that dock in that hour and must be taken away.

    Each trip becomes a departure row and an arrival row in one narrow pass.
    One aggregation over two grouping sets, (dock, hour) and (date), yields
    both the flows and the days the feed covers; it is partial before its
    shuffle, so even a dock with a large share of all trips sends one row per
    task and hour.  Its result (docks x 24 plus one row per day) is small and
    is checkpointed, so the trips are read and deduplicated once although two
    branches use it.
    """
    shared_dir(trip_events.sparkSession)
    start, end = F.col("fecha_hora_inicio"), F.col("fecha_hora_fin")
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    moves = trip_events.select(
        F.explode(
            F.array(
                F.struct(F.col("estacion_origen").alias("estacion"), hour_of(start).alias("hora"),
                         date_of(start).alias("fecha"), one.alias("salida"), zero.alias("llegada")),
                F.struct(F.col("estacion_destino").alias("estacion"), hour_of(end).alias("hora"),
                         date_of(end).alias("fecha"), zero.alias("salida"), one.alias("llegada")),
            )
        ).alias("m")
    ).select("m.*")
    totals = (
        moves.groupingSets([["estacion", "hora"], ["fecha"]], "estacion", "hora", "fecha")
        .agg(
            F.sum("salida").alias("salidas"),
            F.sum("llegada").alias("llegadas"),
            F.grouping("fecha").alias("sin_fecha"),
        )
        .checkpoint()
    )
    days = totals.where(F.col("sin_fecha") == 0).select(F.count(F.lit(1))).scalar()
    return (
        totals.where(F.col("sin_fecha") == 1)
        .select("estacion", "hora", "salidas", "llegadas", days.alias("dias"))
        .withColumn("flujo_neto_medio", (F.col("llegadas") - F.col("salidas")) / F.col("dias"))
    )


def rider_monthly_retention(trip_events: DataFrame) -> DataFrame:
    """Share of each first-ride cohort still riding n months later.

    A rider's cohort is the calendar month of their first cleaned trip; a
    rider is active in a month with at least one trip starting in it.  One
    row per cohort and month offset with any active rider: cohorte (first
    day of the month), meses_desde, usuarios_activos, usuarios_cohorte (the
    riders whose first month it is) and retencion (active / cohort).

    Each rider's months are folded into a set, merged inside every map task
    before the shuffle, so a rider with thousands of trips costs a set of at
    most one entry per calendar month; the sets are unfolded into (cohort,
    offset) pairs and counted with partial aggregation.  The cohort size is
    read off offset 0 by a window over the small result (one row per cohort
    and offset).
    """
    month = F.trunc(F.col("fecha_hora_inicio").cast("date"), "month")
    per_rider = trip_events.groupBy("usuario_id").agg(F.collect_set(month).alias("meses"))
    pairs = per_rider.select(F.array_min("meses").alias("cohorte"), F.explode("meses").alias("mes"))
    offset = (F.year("mes") * 12 + F.month("mes")) - (F.year("cohorte") * 12 + F.month("cohorte"))
    counts = pairs.groupBy("cohorte", offset.cast("int").alias("meses_desde")).agg(
        F.count(F.lit(1)).alias("usuarios_activos")
    )
    size = F.max(F.when(F.col("meses_desde") == 0, F.col("usuarios_activos"))).over(Window.partitionBy("cohorte"))
    return counts.withColumn("usuarios_cohorte", size).withColumn(
        "retencion", F.col("usuarios_activos") / F.col("usuarios_cohorte")
    )


def hourly_trip_demand(trip_events: DataFrame) -> DataFrame:
    """Per start date and hour: trips, distinct riders and kilometres.

    Distinct riders come from a first aggregation per (date, hour, rider), so
    no per-group set of riders is ever held.
    """
    per_rider = trip_events.groupBy(
        date_of("fecha_hora_inicio").alias("fecha"), hour_of("fecha_hora_inicio").alias("hora"), "usuario_id"
    ).agg(F.count(F.lit(1)).alias("viajes"), F.sum("distancia_km").alias("km"))
    return per_rider.groupBy("fecha", "hora").agg(
        F.sum("viajes").alias("viajes"), F.count(F.lit(1)).alias("usuarios"), F.sum("km").alias("km")
    )


def rider_activity_summary(trips: DataFrame) -> DataFrame:
    """Per rider: trips, distinct active days, kilometres, emissions saved and stated seconds."""
    per_day = trips.groupBy("usuario_id", "fecha").agg(
        F.count(F.lit(1)).alias("viajes"),
        F.sum("distancia_km").alias("km"),
        F.sum("co2_evitado_gramos").alias("co2_evitado_gramos"),
        F.sum("duracion_segundos").alias("duracion_segundos"),
    )
    return per_day.groupBy("usuario_id").agg(
        F.sum("viajes").alias("viajes"),
        F.count(F.lit(1)).alias("dias_activos"),
        F.sum("km").alias("km"),
        F.sum("co2_evitado_gramos").alias("co2_evitado_gramos"),
        F.sum("duracion_segundos").alias("duracion_segundos"),
    )


def rider_type_conflicts(trips: DataFrame) -> DataFrame:
    """Riders seen with more than one rider type (compared as written)."""
    per_type = trips.groupBy("usuario_id", "tipo_usuario").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_type.groupBy("usuario_id")
        .agg(F.count(F.lit(1)).alias("tipos"), F.sum("n").alias("viajes"))
        .where(F.col("tipos") > 1)
    )


def drill_to_detail(fact: DataFrame, tipo_usuario: str, estacion_origen: int, limit: int = 5000) -> DataFrame:
    """Fact rows behind a cross-filter, the ``limit`` smallest ids, ordered by id."""
    condition = (F.col("tipo_usuario") == F.lit(tipo_usuario)) & (F.col("estacion_origen") == F.lit(estacion_origen))
    return analyst.drill_to_detail(fact, condition, [F.col("id").asc()], limit)


CLEAN_TRIPS_SQL = """
SELECT DISTINCT * FROM bicimad_usos
WHERE id IS NOT NULL AND usuario_id IS NOT NULL AND tipo_usuario IS NOT NULL AND estacion_origen IS NOT NULL
  AND estacion_destino IS NOT NULL AND fecha_hora_inicio IS NOT NULL AND fecha_hora_fin IS NOT NULL
  AND duracion_segundos IS NOT NULL AND distancia_km IS NOT NULL AND NOT isnan(distancia_km)
  AND calorias_estimadas IS NOT NULL AND co2_evitado_gramos IS NOT NULL
"""

PROCESSED_TRIPS_SQL = f"""
SELECT id, usuario_id, tipo_usuario, estacion_origen, estacion_destino, duracion_segundos, distancia_km,
       calorias_estimadas, co2_evitado_gramos, CAST(fecha_hora_inicio AS DATE) AS fecha,
       strftime(fecha_hora_inicio, '%H:%M:%S') AS hora_inicio, strftime(fecha_hora_fin, '%H:%M:%S') AS hora_fin
FROM ({CLEAN_TRIPS_SQL}) c
"""

TRIP_FACT_SQL = f"""
SELECT id, usuario_id, tipo_usuario, estacion_origen, estacion_destino, fecha, hora_inicio, hora_fin,
       duracion_segundos, distancia_km, calorias_estimadas, co2_evitado_gramos
FROM ({PROCESSED_TRIPS_SQL}) p
"""

ROUTE_COUNTS_SQL = f"""
SELECT estacion_origen, estacion_destino, count(*) AS total_viajes FROM ({CLEAN_TRIPS_SQL}) c GROUP BY ALL
"""

POPULAR_ROUTES_SQL = f"""
{ROUTE_COUNTS_SQL} ORDER BY total_viajes DESC, estacion_origen, estacion_destino LIMIT 10
"""

TOP_ROUTES_PER_RIDER_TYPE_SQL = f"""
SELECT tipo_usuario, CAST(rango AS INTEGER) AS rango, estacion_origen, estacion_destino, total_viajes FROM (
  SELECT *, row_number() OVER (PARTITION BY tipo_usuario ORDER BY total_viajes DESC, estacion_origen, estacion_destino) AS rango
  FROM (SELECT tipo_usuario, estacion_origen, estacion_destino, count(*) AS total_viajes
        FROM ({CLEAN_TRIPS_SQL}) c GROUP BY ALL) g)
WHERE rango <= 10
"""

RIDER_TYPE_PROFILE_SQL = f"""
WITH t AS ({CLEAN_TRIPS_SQL}),
oc AS (SELECT tipo_usuario, estacion_origen, count(*) AS n FROM t GROUP BY tipo_usuario, estacion_origen),
o AS (SELECT tipo_usuario, estacion_origen FROM (
        SELECT *, row_number() OVER (PARTITION BY tipo_usuario ORDER BY n DESC, estacion_origen) AS rn FROM oc) WHERE rn = 1),
dc AS (SELECT tipo_usuario, estacion_destino, count(*) AS n FROM t GROUP BY tipo_usuario, estacion_destino),
d AS (SELECT tipo_usuario, estacion_destino FROM (
        SELECT *, row_number() OVER (PARTITION BY tipo_usuario ORDER BY n DESC, estacion_destino) AS rn FROM dc) WHERE rn = 1),
m AS (SELECT tipo_usuario, avg(co2_evitado_gramos) AS media_co2_evitado, avg(distancia_km) AS media_km_recorridos,
             avg(duracion_segundos) AS duracion_media_segundos, avg(calorias_estimadas) AS media_calorias_estimadas,
             count(*) AS cantidad_viajes
      FROM t GROUP BY tipo_usuario)
SELECT m.tipo_usuario, media_co2_evitado, media_km_recorridos, o.estacion_origen AS estacion_origen_mas_popular,
       d.estacion_destino AS estacion_destino_mas_popular, duracion_media_segundos, media_calorias_estimadas, cantidad_viajes
FROM m JOIN o USING (tipo_usuario) JOIN d USING (tipo_usuario)
"""

DOCK_FLOW_BALANCE_SQL = f"""
WITH t AS ({CLEAN_TRIPS_SQL}),
s AS (SELECT estacion_origen AS estacion, count(*) AS salidas FROM t GROUP BY 1),
l AS (SELECT estacion_destino AS estacion, count(*) AS llegadas FROM t GROUP BY 1)
SELECT estacion, coalesce(salidas, 0) AS salidas, coalesce(llegadas, 0) AS llegadas,
       coalesce(llegadas, 0) - coalesce(salidas, 0) AS balance
FROM s FULL OUTER JOIN l USING (estacion)
"""

HOURLY_TRIP_DEMAND_SQL = f"""
SELECT CAST(fecha_hora_inicio AS DATE) AS fecha, CAST(hour(fecha_hora_inicio) AS INTEGER) AS hora,
       count(*) AS viajes, count(DISTINCT usuario_id) AS usuarios, sum(distancia_km) AS km
FROM ({CLEAN_TRIPS_SQL}) c GROUP BY ALL
"""

RIDER_ACTIVITY_SUMMARY_SQL = f"""
SELECT usuario_id, count(*) AS viajes, count(DISTINCT CAST(fecha_hora_inicio AS DATE)) AS dias_activos,
       sum(distancia_km) AS km, CAST(sum(co2_evitado_gramos) AS BIGINT) AS co2_evitado_gramos,
       CAST(sum(duracion_segundos) AS BIGINT) AS duracion_segundos
FROM ({CLEAN_TRIPS_SQL}) c GROUP BY ALL
"""

RIDER_TYPE_CONFLICTS_SQL = f"""
SELECT usuario_id, count(DISTINCT tipo_usuario) AS tipos, count(*) AS viajes
FROM ({CLEAN_TRIPS_SQL}) c GROUP BY usuario_id HAVING count(DISTINCT tipo_usuario) > 1
"""

USER_DIMENSION_SQL = f"SELECT DISTINCT usuario_id, tipo_usuario FROM ({CLEAN_TRIPS_SQL}) c"
USER_DIMENSION_PER_TRIP_SQL = f"SELECT usuario_id, tipo_usuario FROM ({CLEAN_TRIPS_SQL}) c"
TIME_DIMENSION_SQL = f"SELECT DISTINCT fecha, hora_inicio, hora_fin FROM ({PROCESSED_TRIPS_SQL}) p"
TIME_DIMENSION_PER_TRIP_SQL = f"SELECT fecha, hora_inicio, hora_fin FROM ({PROCESSED_TRIPS_SQL}) p"

DRILL_TO_TRIP_DETAIL_SQL = f"""
SELECT * FROM ({TRIP_FACT_SQL}) f WHERE tipo_usuario = 'Ocasional' AND estacion_origen = 7 ORDER BY id LIMIT 5000
"""

TEMPLATED_ROUTE_QUERY_SQL = f"""
SELECT estacion_origen, estacion_destino, count(*) AS total_viajes FROM ({PROCESSED_TRIPS_SQL}) p
WHERE tipo_usuario = 'Ocasional' AND fecha BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' GROUP BY ALL
"""

WRITE_PARTITIONED_DATASET_SQL = f"""
SELECT * FROM ({PROCESSED_TRIPS_SQL}) p WHERE fecha BETWEEN DATE '2024-12-30' AND DATE '2025-01-05'
"""

DOCK_HOURLY_REBALANCING_SQL = f"""
WITH t AS ({CLEAN_TRIPS_SQL}),
m AS (SELECT estacion_origen AS estacion, CAST(hour(fecha_hora_inicio) AS INTEGER) AS hora, 1 AS salida, 0 AS llegada FROM t
      UNION ALL
      SELECT estacion_destino, CAST(hour(fecha_hora_fin) AS INTEGER), 0, 1 FROM t),
d AS (SELECT count(*) AS dias FROM (SELECT CAST(fecha_hora_inicio AS DATE) FROM t UNION SELECT CAST(fecha_hora_fin AS DATE) FROM t))
SELECT estacion, hora, CAST(sum(salida) AS BIGINT) AS salidas, CAST(sum(llegada) AS BIGINT) AS llegadas, d.dias,
       (sum(llegada) - sum(salida)) / d.dias AS flujo_neto_medio
FROM m CROSS JOIN d GROUP BY estacion, hora, d.dias
"""

RIDER_MONTHLY_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT usuario_id, date_trunc('month', fecha_hora_inicio)::DATE AS mes FROM ({CLEAN_TRIPS_SQL}) c),
f AS (SELECT usuario_id, min(mes) AS cohorte FROM m GROUP BY ALL),
a AS (SELECT f.cohorte, CAST((year(m.mes) * 12 + month(m.mes)) - (year(f.cohorte) * 12 + month(f.cohorte)) AS INTEGER) AS meses_desde,
             count(*) AS usuarios_activos
      FROM m JOIN f USING (usuario_id) GROUP BY ALL)
SELECT cohorte, meses_desde, usuarios_activos,
       max(CASE WHEN meses_desde = 0 THEN usuarios_activos END) OVER (PARTITION BY cohorte) AS usuarios_cohorte,
       usuarios_activos / max(CASE WHEN meses_desde = 0 THEN usuarios_activos END) OVER (PARTITION BY cohorte) AS retencion
FROM a
"""


def trip_speed_anomalies(trips_raw: DataFrame, tracks_raw: DataFrame, max_kmh: float = 40.0) -> DataFrame:
    """Trips whose distance over duration is above ``max_kmh`` or negative, or whose duration is zero or less.

    The trip feed and the on-board units are checked each on its own, as read;
    exact repeats count once.  Trips without a duration or distance are never reported.
    """
    def faults(df: DataFrame, name: str, key: str) -> DataFrame:
        known = F.col("duracion_segundos").isNotNull() & F.col("distancia_km").isNotNull() & ~F.isnan("distancia_km")
        speed = F.when(F.col("duracion_segundos") > 0, F.col("distancia_km") * 3600 / F.col("duracion_segundos"))
        return df.where(known).select(
            F.lit(name).alias("tabla"), F.col(key).alias("id"), "duracion_segundos", "distancia_km", speed.alias("velocidad_kmh")
        ).where((F.col("duracion_segundos") <= 0) | (F.col("velocidad_kmh") > max_kmh) | (F.col("velocidad_kmh") < 0)).distinct()

    return faults(trips_raw, "bicimad_usos", "id").unionByName(faults(tracks_raw, "bicimad_gps", "viaje_id"))


def drill_through_rider_dimension(fact: DataFrame, riders: DataFrame, rider_type: str) -> DataFrame:
    """Every trip of the riders whom the dimension lists with ``rider_type``, whatever type the trip itself carries."""
    return semi_filter(fact, riders.where(F.col("tipo_usuario") == rider_type), "usuario_id").select(fact.columns)


TRIP_SPEED_ANOMALIES_SQL = " UNION ALL ".join(
    f"""SELECT DISTINCT '{table}' AS tabla, {key} AS id, duracion_segundos, distancia_km,
       CASE WHEN duracion_segundos > 0 THEN distancia_km * 3600 / duracion_segundos END AS velocidad_kmh
FROM {table}
WHERE NOT isnan(distancia_km) AND (duracion_segundos <= 0 OR distancia_km * 3600 / duracion_segundos NOT BETWEEN 0 AND 40)"""
    for table, key in [("bicimad_usos", "id"), ("bicimad_gps", "viaje_id")]
)

DRILL_THROUGH_RIDER_DIMENSION_SQL = f"""
SELECT * FROM ({TRIP_FACT_SQL}) f
WHERE usuario_id IN (SELECT usuario_id FROM ({USER_DIMENSION_SQL}) u WHERE tipo_usuario = 'Ocasional')
"""
