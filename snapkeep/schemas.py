"""Column lists and table schemas of the case data.

Only this module and ``plans.cases`` know the case schema; every operator is
generic in its column names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 fields a case record carries, in the alphabetical order in which JSON
# schema inference lists them.
SOURCE_FIELDS = [
    "ciudad_municipio",
    "ciudad_municipio_nom",
    "departamento",
    "departamento_nom",
    "edad",
    "estado",
    "fecha_de_notificaci_n",
    "fecha_diagnostico",
    "fecha_inicio_sintomas",
    "fecha_muerte",
    "fecha_recuperado",
    "fecha_reporte_web",
    "fuente_tipo_contagio",
    "id_de_caso",
    "nom_grupo_",
    "per_etn_",
    "recuperado",
    "sexo",
    "tipo_recuperacion",
    "ubicacion",
    "unidad_medida",
]

# Name columns the snapshot does not keep.
DROPPED_COLUMNS = ["nom_grupo_", "departamento_nom", "ciudad_municipio_nom"]

# Columns cast from text to 32-bit integers.
INT_COLUMNS = ["id_de_caso", "departamento", "ciudad_municipio", "edad", "per_etn_"]

# Columns cast from text to zone-less timestamps.
TIMESTAMP_COLUMNS = [
    "fecha_reporte_web",
    "fecha_de_notificaci_n",
    "fecha_inicio_sintomas",
    "fecha_diagnostico",
]

# Text columns of the snapshot and their limit in UTF-8 bytes.
TEXT_LIMIT_BYTES = 50
TEXT_COLUMNS = [
    "unidad_medida",
    "sexo",
    "fuente_tipo_contagio",
    "ubicacion",
    "estado",
    "recuperado",
    "fecha_recuperado",
    "tipo_recuperacion",
    "fecha_muerte",
]
PROCESS_DATE = "process_date"
PROCESS_DATE_LIMIT_BYTES = 10

# Landing-table column holding the date an extract was fetched.
EXTRACT_DATE = "extract_date"

# The typed snapshot table, in its declared column order.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("fecha_reporte_web", T.TimestampNTZType()),
        T.StructField("id_de_caso", T.IntegerType()),
        T.StructField("fecha_de_notificaci_n", T.TimestampNTZType()),
        T.StructField("departamento", T.IntegerType()),
        T.StructField("ciudad_municipio", T.IntegerType()),
        T.StructField("edad", T.IntegerType()),
        T.StructField("unidad_medida", T.StringType()),
        T.StructField("sexo", T.StringType()),
        T.StructField("fuente_tipo_contagio", T.StringType()),
        T.StructField("ubicacion", T.StringType()),
        T.StructField("estado", T.StringType()),
        T.StructField("recuperado", T.StringType()),
        T.StructField("fecha_inicio_sintomas", T.TimestampNTZType()),
        T.StructField("fecha_diagnostico", T.TimestampNTZType()),
        T.StructField("fecha_recuperado", T.StringType()),
        T.StructField("tipo_recuperacion", T.StringType()),
        T.StructField("per_etn_", T.IntegerType()),
        T.StructField("fecha_muerte", T.StringType()),
        T.StructField("process_date", T.StringType()),
    ]
)

# Byte limits the snapshot's text columns must respect.
SNAPSHOT_LIMITS = {c: TEXT_LIMIT_BYTES for c in TEXT_COLUMNS}
SNAPSHOT_LIMITS[PROCESS_DATE] = PROCESS_DATE_LIMIT_BYTES

# Source records: every field as text.
SOURCE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SOURCE_FIELDS])

# Landed extracts: the source fields plus the landing date.
LANDED_SCHEMA = T.StructType(
    SOURCE_SCHEMA.fields + [T.StructField(EXTRACT_DATE, T.StringType())]
)

# The scheduler's task state-change log.
TASK_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("task_run_id", T.LongType()),
        T.StructField("dag_run_id", T.LongType()),
        T.StructField("dag_id", T.StringType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("try_number", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("start_date", T.TimestampNTZType()),
        T.StructField("end_date", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

# Raw HTTP page responses of the case API, one row per request.
CASE_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("extract_date", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("page_limit", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]
