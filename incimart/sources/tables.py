"""Readers for the stored Parquet tables the jobs work on.

Every table lives as ``<data_dir>/<name>.parquet``.  Reads are lazy, so the
column pruning and filter pushdown of each query reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATE_CATALOG = "state_catalog"
EMERGENCY_MART = "emergency_mart"
ACCIDENT_RECORDS = "accident_records"
CRIME_REPORTS = "crime_reports"
CASE_FILES = "case_files"

# The 29 text columns of the raw accident feed, in file order.
ACCIDENT_COLUMNS = (
    "ID_ENTIDAD", "ID_MUNICIPIO", "ANIO", "MES", "ID_DIA", "ID_HORA",
    "ID_MINUTO", "DIASEMANA", "URBANA", "SUBURBANA", "TIPACCID", "AUTOMOVIL",
    "CAMIONETA", "MOTOCICLETA", "BICICLETA", "CAUSAACCI", "CAPAROD", "SEXO",
    "ALIENTO", "CINTURON", "ID_EDAD", "CONDMUERTO", "CONDHERIDO",
    "PASAMUERTO", "PASAHERIDO", "PEATMUERTO", "PEATHERIDO", "CLASACC",
    "ESTATUS",
)

CRIME_SCHEMA = (
    "id_reporte BIGINT, fecha STRING, hora STRING, estado STRING, "
    "municipio STRING, delito STRING, modalidad STRING, victimas STRING, "
    "descripcion STRING, estatus STRING, capturado TIMESTAMP_NTZ"
)

CASE_FILE_SCHEMA = (
    "id_carpeta BIGINT, fecha_inicio TIMESTAMP_NTZ, fecha_hecho STRING, "
    "hora_hecho STRING, delito STRING, categoria_delito STRING, "
    "competencia STRING, fiscalia STRING, alcaldia_hecho STRING, "
    "colonia_hecho STRING, latitud DOUBLE, longitud DOUBLE"
)

MART_SCHEMA = (
    "id BIGINT, fecha DATE, estado STRING, total_delitos INT, "
    "total_accidentes INT, total_emergencias INT"
)

ACCIDENT_SCHEMA = ", ".join(f"{c} STRING" for c in ACCIDENT_COLUMNS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATE_CATALOG)


def read_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EMERGENCY_MART)


def read_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACCIDENT_RECORDS)


def read_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CRIME_REPORTS)


def read_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CASE_FILES)
