"""Declared schemas: raw feeds, municipal tables and the warehouse tables.

Warehouse tables are created from this DDL before any load, so their column
names, order and types do not depend on the DataFrame being written, and
``VARCHAR(n)`` lengths are enforced on insert.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TRIPS_RAW_DDL = (
    "id BIGINT, usuario_id BIGINT, tipo_usuario STRING, estacion_origen BIGINT, estacion_destino BIGINT, "
    "fecha_hora_inicio TIMESTAMP_NTZ, fecha_hora_fin TIMESTAMP_NTZ, duracion_segundos BIGINT, "
    "distancia_km DOUBLE, calorias_estimadas BIGINT, co2_evitado_gramos BIGINT"
)
TRAFFIC_RAW_DDL = (
    "sensor_id BIGINT, fecha_hora TIMESTAMP_NTZ, total_vehiculos BIGINT, coches BIGINT, motos BIGINT, "
    "camiones BIGINT, buses BIGINT, velocidad_media_kmh BIGINT, nivel_congestion STRING"
)
OCCUPANCY_RAW_DDL = (
    "aparcamiento_id BIGINT, fecha DATE, hora INT, plazas_ocupadas BIGINT, plazas_libres BIGINT, "
    "porcentaje_ocupacion DOUBLE"
)
CAR_PARKS_RAW_DDL = (
    "aparcamiento_id BIGINT, nombre STRING, direccion STRING, capacidad_total BIGINT, "
    "plazas_movilidad_reducida BIGINT, plazas_vehiculos_electricos BIGINT, tarifa_hora_euros DOUBLE, "
    "horario STRING, latitud DOUBLE, longitud DOUBLE"
)
BUILDINGS_DDL = (
    "id BIGINT, nombre STRING, tipo STRING, distrito_id BIGINT, direccion STRING, latitud DOUBLE, "
    "longitud DOUBLE, superficie_m2 INT, anio_construccion INT, ultimo_renovado INT, accesibilidad STRING, "
    "certificacion_energetica STRING"
)
DISTRICTS_DDL = (
    "id BIGINT, nombre STRING, poblacion INT, superficie_km2 DOUBLE, densidad_poblacion DOUBLE, latitud DOUBLE, "
    "longitud DOUBLE, codigo_postal_principal INT"
)

# The eight warehouse tables, in load order.
WAREHOUSE_DDL = {
    "fact_bicimad_usos": (
        "id BIGINT, usuario_id BIGINT, tipo_usuario VARCHAR(20), estacion_origen BIGINT, estacion_destino BIGINT, "
        "fecha DATE, hora_inicio STRING, hora_fin STRING, duracion_segundos BIGINT, distancia_km DOUBLE, "
        "calorias_estimadas BIGINT, co2_evitado_gramos BIGINT"
    ),
    "fact_ocupacion": "id_aparcamiento BIGINT, variacion_diaria DOUBLE, variacion_semanal DOUBLE",
    "fact_densidad_y_transportes": (
        "distrito_id BIGINT, distrito_nombre STRING, densidad_poblacion DOUBLE, estacion_id BIGINT, linea_id BIGINT"
    ),
    "dim_usuario": "usuario_id BIGINT, tipo_usuario STRING",
    "dim_estacion": (
        "estacion_id BIGINT, estacion_nombre STRING, linea_id BIGINT, distrito_id BIGINT, latitud DOUBLE, longitud DOUBLE"
    ),
    "dim_distrito": "distrito_id BIGINT, distrito_nombre STRING, densidad_poblacion DOUBLE",
    "dim_tiempo": "fecha DATE, hora_inicio STRING, hora_fin STRING",
    "dim_aparcamiento": (
        "aparcamiento_id BIGINT, aparcamiento_nombre STRING, direccion STRING, capacidad_total BIGINT, "
        "plazas_movilidad_reducida BIGINT, plazas_vehiculos_electricos BIGINT, tarifa_hora_euros DOUBLE, "
        "horario STRING, latitud DOUBLE, longitud DOUBLE"
    ),
}

# Declared constraints of the municipal source database.
MUNICIPAL_TABLES = [
    "distritos", "lineas_transporte", "estaciones_transporte", "edificios_publicos", "zonas_verdes",
    "consumo_energetico",
]
NOT_NULL = {
    "distritos": ["id", "nombre", "poblacion", "superficie_km2", "densidad_poblacion", "latitud", "longitud"],
    "lineas_transporte": ["id", "nombre", "tipo"],
    "estaciones_transporte": ["id", "nombre", "linea_id", "tipo", "distrito_id", "latitud", "longitud"],
    "edificios_publicos": ["id", "nombre", "tipo", "distrito_id", "direccion", "latitud", "longitud", "superficie_m2"],
    "zonas_verdes": ["id", "nombre", "tipo", "distrito_id", "superficie_m2", "latitud", "longitud"],
    "consumo_energetico": ["id", "edificio_id", "fecha", "consumo_electrico_kwh"],
}
ALLOWED_VALUES = {
    ("edificios_publicos", "tipo"): ["Administrativo", "Educativo", "Sanitario", "Cultural", "Deportivo", "Social"],
    ("edificios_publicos", "accesibilidad"): ["Alta", "Media", "Baja"],
    ("edificios_publicos", "certificacion_energetica"): ["A", "B", "C", "D", "E", "F", "G"],
    ("lineas_transporte", "tipo"): ["Metro", "EMT", "Cercanías"],
    ("estaciones_transporte", "tipo"): ["Estación", "Parada"],
    ("estaciones_transporte", "accesibilidad"): ["Total", "Parcial", "Ninguna"],
    ("zonas_verdes", "tipo"): ["Parque", "Jardín", "Zona ajardinada", "Área forestal"],
}
REFERENCES = [
    ("estaciones_transporte", "distrito_id", "distritos", "id"),
    ("estaciones_transporte", "linea_id", "lineas_transporte", "id"),
    ("edificios_publicos", "distrito_id", "distritos", "id"),
    ("zonas_verdes", "distrito_id", "distritos", "id"),
    ("consumo_energetico", "edificio_id", "edificios_publicos", "id"),
]

# Allowed labels of the feeds.
FEED_DOMAINS = {
    ("trafico_horario", "nivel_congestion"): ["Baja", "Moderada", "Alta", "Muy Alta"],
    ("bicimad_usos", "tipo_usuario"): ["Anual", "Ocasional"],
}

FEED_TABLES = ["trafico_horario", "bicimad_usos", "parkings_rotacion", "aparcamientos_info"]


def struct_of(ddl: str) -> StructType:
    """StructType from a column DDL string."""
    return StructType.fromDDL(ddl)
