"""End-to-end batch jobs over raw CSV feeds.

* :func:`run_emergency_mart_job` - the main job: crimes (UTF-8) and accidents
  (Latin-1, untidy headers) are counted per day and state, joined on keys
  present in both, and published as a table and a CSV file.
* :func:`run_source_comparison_job` - the second job: own and external crime
  feeds are counted per date text, the shared days compared, and both raw
  feeds plus the comparison loaded as tables.
* ``ingest_*`` - land one raw feed as a table, typed only where stated.

Row counts come from what a job has already written or aggregated (the
landed table, the per-reason accident counts), so reporting them costs no
extra pass over the raw feed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incimart.plans.accidents import classify_accidents
from incimart.plans.crimes import count_crimes_by_day_state
from incimart.plans.maintenance import export_mart_csv
from incimart.plans.mart import MART_COLUMNS, add_total, compare_daily_sources
from incimart.sources.csv_io import LATIN1, UTF8, cast_columns, read_csv_text
from incimart.session import materialize
from incimart.sources.tables import ACCIDENT_COLUMNS

CRIME_TYPES = {"id_reporte": "bigint", "capturado": "timestamp_ntz"}
CASE_FILE_TYPES = {"id_carpeta": "bigint", "fecha_inicio": "timestamp_ntz",
                   "latitud": "double", "longitud": "double"}


@dataclass
class JobResult:
    """What a job wrote, read back, and the counts it observed."""
    table: DataFrame
    metrics: dict[str, int] = field(default_factory=dict)


# --------------------------------------------------------------------------
# Raw feeds
# --------------------------------------------------------------------------

def read_accident_feed(spark: SparkSession, path: str) -> DataFrame:
    """The accident feed: Latin-1 CSV, header names stripped (case kept),
    every column text, values untouched."""
    return read_csv_text(spark, path, encoding=LATIN1)


def read_crime_feed(spark: SparkSession, path: str, lower_headers: bool = True) -> DataFrame:
    """The own crime feed: UTF-8 CSV whose narratives may hold commas, quotes
    and line breaks; header names stripped and lower-cased; report number
    and capture time typed, all else text."""
    raw = read_csv_text(spark, path, encoding=UTF8, multiline=True, lower_headers=lower_headers)
    return cast_columns(raw, CRIME_TYPES)


def read_case_file_feed(spark: SparkSession, path: str) -> DataFrame:
    """The external case-file export: UTF-8 CSV, headers in any case; ids,
    opening time and coordinates typed, the offence date kept as text."""
    raw = read_csv_text(spark, path, encoding=UTF8, multiline=True, lower_headers=True)
    return cast_columns(raw, CASE_FILE_TYPES)


def _land(df: DataFrame, path: str, metric: str = "filas_leidas") -> JobResult:
    """Write ``df`` as a Parquet table (replacing it) and count what landed."""
    df.write.mode("overwrite").parquet(path)
    landed = df.sparkSession.read.parquet(path)
    return JobResult(landed, {metric: landed.count()})


def ingest_accident_feed(spark: SparkSession, feed_path: str, table_path: str) -> JobResult:
    """Land the raw accident feed as an all-text table, replacing the previous load."""
    feed = read_accident_feed(spark, feed_path)
    missing = [c for c in ACCIDENT_COLUMNS if c not in feed.columns]
    if missing:
        raise ValueError(f"accident feed lacks columns {missing}")
    return _land(feed.select(*ACCIDENT_COLUMNS), table_path)


def ingest_crime_feed(spark: SparkSession, feed_path: str, table_path: str) -> JobResult:
    """Land the own crime feed as a typed raw table, replacing the previous load."""
    return _land(read_crime_feed(spark, feed_path), table_path)


def ingest_case_file_feed(spark: SparkSession, feed_path: str, table_path: str) -> JobResult:
    """Land the external case-file export as a typed raw table."""
    return _land(read_case_file_feed(spark, feed_path), table_path)


# --------------------------------------------------------------------------
# Main job and second job
# --------------------------------------------------------------------------

class DirtyFeed(ValueError):
    """A strict run found feed rows that cannot enter the mart."""


def run_emergency_mart_job(spark: SparkSession, crimes_path: str, accidents_path: str,
                           catalog: DataFrame, mart_path: str, csv_path: str,
                           strict: bool = False) -> JobResult:
    """Count crimes and accidents per day and state, keep keys with both,
    replace the mart table and export it as CSV.

    Metrics: accident rows read and rows left out for a bad code or date.
    Accidents are aggregated once per (fecha, estado, rejection reason); that
    small table is materialised and feeds both the mart and the metrics.  The
    mart is written once and the CSV is exported from the written table, so
    each feed is scanned a single time.  With ``strict`` any rejected
    accident row stops the job (:class:`DirtyFeed`) before anything is
    written.
    """
    crimes = read_csv_text(spark, crimes_path, encoding=UTF8, multiline=True)
    accidents = read_accident_feed(spark, accidents_path)
    per_reason = materialize(classify_accidents(accidents, catalog)
                             .groupBy("fecha", "estado", "motivo").agg(F.count(F.lit(1)).alias("n")),
                             "mart_job/accidents_per_reason")
    metrics = per_reason.agg(
        F.sum("n").alias("accidentes_leidos"),
        F.coalesce(F.sum(F.when(F.col("motivo").startswith("code"), F.col("n"))), F.lit(0)).alias("rechazos_codigo"),
        F.coalesce(F.sum(F.when(F.col("motivo").startswith("date"), F.col("n"))), F.lit(0)).alias("rechazos_fecha"),
    ).first().asDict()
    metrics = {k: int(v or 0) for k, v in metrics.items()}
    if strict and metrics["rechazos_codigo"] + metrics["rechazos_fecha"] > 0:
        raise DirtyFeed(f"accident feed has rows with a bad state code or date: {metrics}")
    accident_side = (per_reason.where(F.col("motivo").isNull())
                     .select("fecha", "estado", F.col("n").alias("total_accidentes")))
    crime_side = count_crimes_by_day_state(crimes)
    mart = add_total(crime_side.join(accident_side, ["fecha", "estado"], "inner")).select(*MART_COLUMNS)
    mart.write.mode("overwrite").parquet(mart_path)
    stored = spark.read.parquet(mart_path)
    export_mart_csv(stored, csv_path)
    return JobResult(stored, metrics)


def run_source_comparison_job(spark: SparkSession, own_path: str, external_path: str,
                              own_table: str, external_table: str, comparison_table: str) -> JobResult:
    """Count own and external crime records per date text, join the shared
    days, and replace the two raw tables and the comparison table.

    Metrics: rows read from each source.
    """
    own = read_csv_text(spark, own_path, encoding=UTF8, multiline=True, lower_headers=True)
    external = read_csv_text(spark, external_path, encoding=UTF8, multiline=True, lower_headers=True)
    landed_own = _land(own, own_table, "filas_propia")
    landed_ext = _land(external, external_table, "filas_externa")
    compare_daily_sources(landed_own.table, landed_ext.table).write.mode("overwrite").parquet(comparison_table)
    return JobResult(spark.read.parquet(comparison_table), {**landed_own.metrics, **landed_ext.metrics})
