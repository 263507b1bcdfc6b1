"""Car parks: occupancy cleaning, daily and weekly swings, the occupancy fact and its questions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilake.functions import iso_week, iso_week_year, weekday_name
from mobilake.operators.aggregates import correlate, daily_stats
from mobilake.operators.cleaning import clean, project_rename
from mobilake.operators.joins import join_dimension
from mobilake.operators.ranking import sort_desc
from mobilake.plans.analyst import run_sql

CAR_PARK_DIM_RENAMES = {
    "aparcamiento_id": "aparcamiento_id",
    "nombre": "aparcamiento_nombre",
    "direccion": "direccion",
    "capacidad_total": "capacidad_total",
    "plazas_movilidad_reducida": "plazas_movilidad_reducida",
    "plazas_vehiculos_electricos": "plazas_vehiculos_electricos",
    "tarifa_hora_euros": "tarifa_hora_euros",
    "horario": "horario",
    "latitud": "latitud",
    "longitud": "longitud",
}
CORRELATION_PAIRS = {
    "correlacion_variacion_diaria_latitud": ("variacion_diaria", "latitud"),
    "correlacion_variacion_diaria_longitud": ("variacion_diaria", "longitud"),
    "correlacion_variacion_semanal_latitud": ("variacion_semanal", "latitud"),
    "correlacion_variacion_semanal_longitud": ("variacion_semanal", "longitud"),
}


def clean_occupancy(raw: DataFrame) -> DataFrame:
    """Processed occupancy: copies collapsed, rows with a null or NaN dropped, date and hour typed.

    The percentage is kept as given even when the space counts disagree.
    """
    return clean(raw).withColumns({"fecha": F.col("fecha").cast("date"), "hora": F.col("hora").cast("double").cast("int")})


def clean_car_parks(raw: DataFrame) -> DataFrame:
    """Processed car-park attributes: copies collapsed, any car park with a missing attribute dropped."""
    return clean(raw)


def car_park_dimension(car_parks: DataFrame) -> DataFrame:
    """Cleaned car-park attributes with ``nombre`` renamed to ``aparcamiento_nombre``."""
    return project_rename(car_parks, CAR_PARK_DIM_RENAMES)


def daily_occupancy_stats(occupancy: DataFrame) -> DataFrame:
    """Mean, maximum, minimum and range of the percentage per car park and day."""
    return daily_stats(occupancy, "aparcamiento_id", "fecha", "porcentaje_ocupacion")


def weekly_occupancy_extremes(occupancy: DataFrame) -> DataFrame:
    """Highest, lowest and range of the percentage per car park and ISO week (year and number)."""
    return (
        occupancy.groupBy("aparcamiento_id", iso_week_year("fecha").alias("anio_iso"), iso_week("fecha").alias("semana_iso"))
        .agg(F.max("porcentaje_ocupacion").alias("maximo"), F.min("porcentaje_ocupacion").alias("minimo"))
        .withColumn("variacion_semanal", F.col("maximo") - F.col("minimo"))
    )


def occupancy_fact(occupancy: DataFrame, week_key: str = "year_week") -> DataFrame:
    """Per car park, the mean daily range and the mean weekly range of the percentage.

    Three shrinking aggregations: per (car park, day) extremes; per
    (car park, week) extremes taken from the daily ones, carrying the sum and
    number of daily ranges; per car park the two unweighted means.  A period
    with one reading adds a range of 0; periods without readings do not count.

    ``week_key="year_week"`` groups by ISO year and week; ``"week"`` groups by
    the ISO week number alone, so week 1 of two years is one week.
    """
    return occupancy_fact_from_daily(daily_extremes(occupancy), week_key)


def daily_extremes(occupancy: DataFrame) -> DataFrame:
    """Highest (``dmax``) and lowest (``dmin``) percentage per car park and day: the mergeable state of the fact."""
    return occupancy.groupBy("aparcamiento_id", "fecha").agg(
        F.max("porcentaje_ocupacion").alias("dmax"), F.min("porcentaje_ocupacion").alias("dmin")
    )


def occupancy_fact_from_daily(daily: DataFrame, week_key: str = "year_week") -> DataFrame:
    """The occupancy fact from per-day extremes: a week's extremes are those of its days."""
    if week_key not in ("year_week", "week"):
        raise ValueError("week_key must be 'year_week' or 'week'")
    week_cols = [iso_week("fecha").alias("semana")]
    if week_key == "year_week":
        week_cols.insert(0, iso_week_year("fecha").alias("anio"))
    weekly = daily.groupBy("aparcamiento_id", *week_cols).agg(
        (F.max("dmax") - F.min("dmin")).alias("wrange"),
        F.sum(F.col("dmax") - F.col("dmin")).alias("drange_sum"),
        F.count(F.lit(1)).alias("days"),
    )
    return weekly.groupBy(F.col("aparcamiento_id").alias("id_aparcamiento")).agg(
        (F.sum("drange_sum") / F.sum("days")).alias("variacion_diaria"),
        F.avg("wrange").alias("variacion_semanal"),
    )


def register_occupancy_function(occupancy: DataFrame, name: str = "hecho_ocupacion") -> None:
    """Let analysts call the occupancy fact of any date range from SQL: ``SELECT * FROM hecho_ocupacion(DATE'2024-01-01', DATE'2024-06-30')``.

    Both dates count.  A week that the range cuts counts with the readings inside.  The function belongs to the session,
    reads ``occupancy`` (cleaned readings) when called, and replaces an earlier one of its name.
    """
    spark = occupancy.sparkSession
    occupancy.createOrReplaceTempView(f"{name}_lecturas")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(desde DATE, hasta DATE)
        RETURNS TABLE (id_aparcamiento BIGINT, variacion_diaria DOUBLE, variacion_semanal DOUBLE)
        RETURN
        WITH dias AS (
            SELECT aparcamiento_id, fecha, max(porcentaje_ocupacion) AS alto, min(porcentaje_ocupacion) AS bajo
            FROM {name}_lecturas WHERE fecha BETWEEN {name}.desde AND {name}.hasta GROUP BY aparcamiento_id, fecha
        ), semanas AS (
            SELECT aparcamiento_id, max(alto) - min(bajo) AS semanal, sum(alto - bajo) AS diaria, count(*) AS dias
            FROM dias GROUP BY aparcamiento_id, extract(YEAROFWEEK FROM fecha), extract(WEEK FROM fecha)
        )
        SELECT aparcamiento_id, sum(diaria) / sum(dias), avg(semanal) FROM semanas GROUP BY aparcamiento_id
    """)


def occupancy_swing_before_after(occupancy: DataFrame, before: tuple[dt.date, dt.date], after: tuple[dt.date, dt.date]) -> DataFrame:
    """Each car park's mean daily and weekly swing in two periods, null where it has no reading in one; both ends count."""
    register_occupancy_function(occupancy)
    return run_sql(occupancy.sparkSession, """
        SELECT coalesce(a.id_aparcamiento, d.id_aparcamiento) AS id_aparcamiento, a.variacion_diaria AS diaria_antes,
               d.variacion_diaria AS diaria_despues, a.variacion_semanal AS semanal_antes, d.variacion_semanal AS semanal_despues
        FROM hecho_ocupacion(:a1, :a2) a FULL JOIN hecho_ocupacion(:d1, :d2) d ON a.id_aparcamiento = d.id_aparcamiento
    """, {"a1": before[0], "a2": before[1], "d1": after[0], "d2": after[1]})


def hourly_occupancy_profile(occupancy: DataFrame) -> DataFrame:
    """Mean, max, min and number of readings per car park and hour of day."""
    return occupancy.groupBy("aparcamiento_id", "hora").agg(
        F.avg("porcentaje_ocupacion").alias("media"),
        F.max("porcentaje_ocupacion").alias("maximo"),
        F.min("porcentaje_ocupacion").alias("minimo"),
        F.count(F.lit(1)).alias("lecturas"),
    )


def weekday_occupancy_profile(occupancy: DataFrame) -> DataFrame:
    """Mean occupancy and number of readings per car park, weekday and hour of day.

    The weekly pattern behind the daily swing: weekdays are numbered 1
    (Monday) to 7 (Sunday) and named in English.  One aggregation, partial
    before its shuffle.
    """
    iso_day = (F.dayofweek("fecha") + F.lit(5)) % F.lit(7) + F.lit(1)
    return occupancy.groupBy(
        "aparcamiento_id", iso_day.cast("int").alias("dia_semana_num"), weekday_name("fecha").alias("dia_semana"), "hora"
    ).agg(
        F.avg("porcentaje_ocupacion").alias("ocupacion_media"),
        F.count(F.lit(1)).alias("lecturas"),
    )


def occupancy_swing_ranking(fact: DataFrame) -> DataFrame:
    """The whole fact by daily, then weekly swing, descending with nulls first, then id."""
    return sort_desc(fact, ["variacion_diaria", "variacion_semanal"], ["id_aparcamiento"])


def swing_location_correlation(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Pearson coefficients of daily and weekly swing against latitude and longitude,
    over fact rows paired with the car park of the same id."""
    joined = join_dimension(fact, dim.select("aparcamiento_id", "latitud", "longitud"), "id_aparcamiento", "aparcamiento_id")
    return correlate(joined, CORRELATION_PAIRS)


def swing_location_correlation_as_written(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """The same coefficients over every (fact row, car park) pair, as an always-true join condition gives.

    The pairs are never built.  Over a full cross product the moments
    factorise into per-side moments: the mean of x*y over all pairs is
    mean(x)*mean(y), and each variance is that of its own side.  One
    aggregation over the union of both sides gives them all, so the work is
    linear in n + m instead of n * m.
    """
    sides = fact.select(
        F.col("variacion_diaria").cast("double").alias("xd"), F.col("variacion_semanal").cast("double").alias("xw"),
        F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon"),
    ).unionByName(
        dim.select(
            F.lit(None).cast("double").alias("xd"), F.lit(None).cast("double").alias("xw"),
            F.col("latitud").cast("double").alias("lat"), F.col("longitud").cast("double").alias("lon"),
        )
    )
    moments = sides.agg(
        F.count("xd").alias("n"),
        F.count("lat").alias("m"),
        *[F.avg(c).alias(f"mean_{c}") for c in ("xd", "xw", "lat", "lon")],
        *[F.var_pop(c).alias(f"var_{c}") for c in ("xd", "xw", "lat", "lon")],
    )

    def coefficient(x: str, y: str):
        mean_xy = F.col(f"mean_{x}") * F.col(f"mean_{y}")
        cov = mean_xy - F.col(f"mean_{x}") * F.col(f"mean_{y}")
        spread = F.sqrt(F.col(f"var_{x}") * F.col(f"var_{y}"))
        defined = (F.col("n") >= 2) & (F.col("m") >= 2) & (spread > 0)
        return F.when(defined, F.try_divide(cov, spread)).cast("double")

    short = {"variacion_diaria": "xd", "variacion_semanal": "xw", "latitud": "lat", "longitud": "lon"}
    return moments.select(*[coefficient(short[x], short[y]).alias(name) for name, (x, y) in CORRELATION_PAIRS.items()])


CLEAN_OCCUPANCY_SQL = """
SELECT DISTINCT * FROM parkings_rotacion
WHERE aparcamiento_id IS NOT NULL AND fecha IS NOT NULL AND hora IS NOT NULL AND plazas_ocupadas IS NOT NULL
  AND plazas_libres IS NOT NULL AND porcentaje_ocupacion IS NOT NULL AND NOT isnan(porcentaje_ocupacion)
"""

CLEAN_CAR_PARKS_SQL = """
SELECT DISTINCT * FROM aparcamientos_info
WHERE aparcamiento_id IS NOT NULL AND nombre IS NOT NULL AND direccion IS NOT NULL AND capacidad_total IS NOT NULL
  AND plazas_movilidad_reducida IS NOT NULL AND plazas_vehiculos_electricos IS NOT NULL
  AND tarifa_hora_euros IS NOT NULL AND NOT isnan(tarifa_hora_euros) AND horario IS NOT NULL
  AND latitud IS NOT NULL AND NOT isnan(latitud) AND longitud IS NOT NULL AND NOT isnan(longitud)
"""

CAR_PARK_DIMENSION_SQL = f"""
SELECT aparcamiento_id, nombre AS aparcamiento_nombre, direccion, capacidad_total, plazas_movilidad_reducida,
       plazas_vehiculos_electricos, tarifa_hora_euros, horario, latitud, longitud
FROM ({CLEAN_CAR_PARKS_SQL}) c
"""

DAILY_OCCUPANCY_STATS_SQL = f"""
SELECT aparcamiento_id, fecha, avg(porcentaje_ocupacion) AS media, max(porcentaje_ocupacion) AS maximo,
       min(porcentaje_ocupacion) AS minimo, max(porcentaje_ocupacion) - min(porcentaje_ocupacion) AS variacion_diaria
FROM ({CLEAN_OCCUPANCY_SQL}) c GROUP BY ALL
"""

WEEKLY_OCCUPANCY_EXTREMES_SQL = f"""
SELECT aparcamiento_id, CAST(isoyear(fecha) AS INTEGER) AS anio_iso, CAST(weekofyear(fecha) AS INTEGER) AS semana_iso,
       max(porcentaje_ocupacion) AS maximo, min(porcentaje_ocupacion) AS minimo,
       max(porcentaje_ocupacion) - min(porcentaje_ocupacion) AS variacion_semanal
FROM ({CLEAN_OCCUPANCY_SQL}) c GROUP BY ALL
"""


def _occupancy_fact_sql(week_expr: str) -> str:
    return f"""
WITH c AS ({CLEAN_OCCUPANCY_SQL}),
d AS (SELECT aparcamiento_id, fecha, max(porcentaje_ocupacion) - min(porcentaje_ocupacion) AS r FROM c GROUP BY ALL),
w AS (SELECT aparcamiento_id, {week_expr}, max(porcentaje_ocupacion) - min(porcentaje_ocupacion) AS r FROM c GROUP BY ALL),
dm AS (SELECT aparcamiento_id, avg(r) AS variacion_diaria FROM d GROUP BY ALL),
wm AS (SELECT aparcamiento_id, avg(r) AS variacion_semanal FROM w GROUP BY ALL)
SELECT aparcamiento_id AS id_aparcamiento, variacion_diaria, variacion_semanal FROM dm JOIN wm USING (aparcamiento_id)
"""


OCCUPANCY_FACT_SQL = _occupancy_fact_sql("isoyear(fecha) AS y, weekofyear(fecha) AS wk")
OCCUPANCY_FACT_BY_WEEK_NUMBER_SQL = _occupancy_fact_sql("weekofyear(fecha) AS wk")

OCCUPANCY_SWING_BEFORE_AFTER_SQL = """
SELECT id_aparcamiento, a.variacion_diaria AS diaria_antes, d.variacion_diaria AS diaria_despues,
       a.variacion_semanal AS semanal_antes, d.variacion_semanal AS semanal_despues
FROM ({}) a FULL JOIN ({}) d USING (id_aparcamiento)
""".format(*[
    OCCUPANCY_FACT_SQL.replace(CLEAN_OCCUPANCY_SQL, f"{CLEAN_OCCUPANCY_SQL} AND fecha BETWEEN {period}")
    for period in ("DATE '2024-01-01' AND DATE '2024-06-30'", "DATE '2024-07-01' AND DATE '2024-12-31'")
])

OCCUPANCY_SWING_RANKING_SQL = f"""
SELECT * FROM ({OCCUPANCY_FACT_SQL}) f
ORDER BY variacion_diaria DESC NULLS FIRST, variacion_semanal DESC NULLS FIRST, id_aparcamiento
"""

SWING_LOCATION_CORRELATION_SQL = f"""
WITH j AS (SELECT f.*, d.latitud, d.longitud FROM ({OCCUPANCY_FACT_SQL}) f
           JOIN ({CLEAN_CAR_PARKS_SQL}) d ON f.id_aparcamiento = d.aparcamiento_id)
SELECT
  regr_sxy(variacion_diaria, latitud) / nullif(sqrt(regr_sxx(variacion_diaria, latitud) * regr_syy(variacion_diaria, latitud)), 0) AS correlacion_variacion_diaria_latitud,
  regr_sxy(variacion_diaria, longitud) / nullif(sqrt(regr_sxx(variacion_diaria, longitud) * regr_syy(variacion_diaria, longitud)), 0) AS correlacion_variacion_diaria_longitud,
  regr_sxy(variacion_semanal, latitud) / nullif(sqrt(regr_sxx(variacion_semanal, latitud) * regr_syy(variacion_semanal, latitud)), 0) AS correlacion_variacion_semanal_latitud,
  regr_sxy(variacion_semanal, longitud) / nullif(sqrt(regr_sxx(variacion_semanal, longitud) * regr_syy(variacion_semanal, longitud)), 0) AS correlacion_variacion_semanal_longitud
FROM j
"""

CAR_PARK_HOURLY_OCCUPANCY_PROFILE_SQL = f"""
SELECT aparcamiento_id, hora, avg(porcentaje_ocupacion) AS media, max(porcentaje_ocupacion) AS maximo,
       min(porcentaje_ocupacion) AS minimo, count(*) AS lecturas
FROM ({CLEAN_OCCUPANCY_SQL}) c GROUP BY ALL
"""

SWING_LOCATION_CORRELATION_AS_WRITTEN_SQL = SWING_LOCATION_CORRELATION_SQL.replace(
    "JOIN ({CLEAN_CAR_PARKS_SQL}) d ON f.id_aparcamiento = d.aparcamiento_id".format(CLEAN_CAR_PARKS_SQL=CLEAN_CAR_PARKS_SQL),
    "CROSS JOIN ({CLEAN_CAR_PARKS_SQL}) d".format(CLEAN_CAR_PARKS_SQL=CLEAN_CAR_PARKS_SQL),
)

CAR_PARK_WEEKDAY_PROFILE_SQL = f"""
SELECT aparcamiento_id, CAST(isodow(fecha) AS INTEGER) AS dia_semana_num, dayname(fecha) AS dia_semana, hora,
       avg(porcentaje_ocupacion) AS ocupacion_media, count(*) AS lecturas
FROM ({CLEAN_OCCUPANCY_SQL}) c GROUP BY ALL
"""
