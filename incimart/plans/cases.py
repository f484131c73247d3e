"""External prosecutor case files: counts, delays, geography and sketches.

Case files can be exported twice (exact repeats).  Rows sharing an
``id_carpeta`` are identical, so "distinct case files" is computed either as
``count(distinct id_carpeta)`` or, where per-file values are needed, as the
distinct rows of the few columns a report uses (column pruning first keeps
that shuffle narrow).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incimart.functions.cleaning import is_missing, parse_flexible_date
from incimart.operators.relational import distribution_stats, fixed_rows, rank_within
from incimart.sources.tables import read_case_files

LATE_REPORT_DAYS = 30
GRID_DEGREES = 0.01


def borough(col: str = "alcaldia_hecho") -> Column:
    """Borough name with surrounding spaces removed and lower-cased."""
    return F.lower(F.trim(F.col(col)))


def count_case_files_by_day(cases: DataFrame, out: str = "total_delitos_externa") -> DataFrame:
    """Rows per offence-date text (exact text); missing values left out."""
    return (cases.where(~is_missing("fecha_hecho"))
            .groupBy("fecha_hecho").agg(F.count(F.lit(1)).alias(out)))


def case_file_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """External case files per offence-date text: the external side of the
    source comparison."""
    return count_case_files_by_day(read_case_files(spark, data_dir))


def case_files_by_borough_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count of distinct case files per borough (case-insensitive)."""
    cases = read_case_files(spark, data_dir)
    return (cases.groupBy(borough().alias("alcaldia"),
                          F.year("fecha_inicio").alias("anio"), F.month("fecha_inicio").alias("mes"))
            .agg(F.count_distinct("id_carpeta").alias("carpetas")))


def valid_location(lat: Column, lon: Column) -> Column:
    return (lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0))
            & lat.between(-90, 90) & lon.between(-180, 180))


def case_geo_grid_hotspots(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The k map cells of about one kilometre with the most case files."""
    cases = read_case_files(spark, data_dir)
    lat, lon = F.col("latitud"), F.col("longitud")
    cells = (cases.where(valid_location(lat, lon))
             .groupBy(F.floor(lat / GRID_DEGREES).cast("bigint").alias("celda_lat"),
                      F.floor(lon / GRID_DEGREES).cast("bigint").alias("celda_lon"))
             .agg(F.count_distinct("id_carpeta").alias("carpetas")))
    return cells.orderBy(F.desc("carpetas"), "celda_lat", "celda_lon").limit(k)


GEO_CLASSES = ("sin_coordenadas", "cero", "fuera_de_rango", "valida")


def case_geo_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality classes of case-file coordinates, one row per class."""
    cases = read_case_files(spark, data_dir).select("id_carpeta", "latitud", "longitud").distinct()
    lat, lon = F.col("latitud"), F.col("longitud")
    clase = (F.when(lat.isNull() | lon.isNull(), "sin_coordenadas")
             .when((lat == 0) & (lon == 0), "cero")
             .when(~lat.between(-90, 90) | ~lon.between(-180, 180), "fuera_de_rango")
             .otherwise("valida"))
    counts = cases.groupBy(clase.alias("clase")).agg(F.count_distinct("id_carpeta").alias("carpetas"))
    return fixed_rows(counts, "clase", GEO_CLASSES, "carpetas")


def case_delays(cases: DataFrame) -> DataFrame:
    """Distinct case files with a readable offence date and ``demora``, the
    calendar days from the offence to the opening of the file."""
    files = cases.select("id_carpeta", "fecha_inicio", "fecha_hecho", "categoria_delito").distinct()
    hecho = parse_flexible_date("fecha_hecho")
    return (files.select("categoria_delito", hecho.alias("_hecho"), "fecha_inicio")
            .where(F.col("_hecho").isNotNull())
            .select("categoria_delito",
                    F.datediff(F.to_date("fecha_inicio"), F.col("_hecho")).alias("demora")))


def case_reporting_delay_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay between offence and opening of the case file per category:
    mean, exact nearest-rank median and 90th percentile, maximum and the
    number of files opened more than 30 days after the offence."""
    delays = case_delays(read_case_files(spark, data_dir))
    late = {"tardias": lambda v, n: F.coalesce(F.sum(F.when(v > LATE_REPORT_DAYS, n)), F.lit(0))}
    stats = distribution_stats(delays, ["categoria_delito"], "demora", {"p50": 50, "p90": 90}, late)
    return stats.select("categoria_delito", F.col("n").alias("carpetas"), F.col("mean").alias("promedio"),
                        F.col("p50").cast("int").alias("p50"), F.col("p90").cast("int").alias("p90"),
                        F.col("max").cast("int").alias("maximo"), F.col("tardias").cast("bigint").alias("tardias"))


def approx_case_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the reporting delay per
    category, from mergeable quantile sketches (rank error 1/accuracy)."""
    delays = case_delays(read_case_files(spark, data_dir))
    agg = delays.groupBy("categoria_delito").agg(
        F.count(F.lit(1)).alias("carpetas"),
        F.percentile_approx("demora", [0.5, 0.9], accuracy).alias("_q"))
    return agg.select("categoria_delito", "carpetas",
                      F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def approx_distinct_neighbourhoods_by_borough(spark: SparkSession, data_dir: str,
                                              rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct neighbourhoods per borough, with the
    exact number of distinct case files.

    They are counted apart: one aggregation for both would keep a sketch for
    every case file instead of one per borough."""
    cases = read_case_files(spark, data_dir)
    places = cases.groupBy(borough().alias("alcaldia")).agg(
        F.approx_count_distinct("colonia_hecho", rsd).cast("bigint").alias("colonias"))
    files = cases.groupBy(borough().alias("_alcaldia")).agg(F.count_distinct("id_carpeta").alias("carpetas"))
    return (places.join(files, F.col("alcaldia").eqNullSafe(F.col("_alcaldia")))
            .select("alcaldia", "colonias", "carpetas"))


def approx_top_neighbourhoods(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k neighbourhoods with the most case-file rows.

    Counts are exact (a partial-aggregated ``groupBy``, whose state per
    executor is bounded by the number of distinct neighbourhoods), which is
    within any heavy-hitter error bound; a bounded top-k then picks the k.
    """
    cases = read_case_files(spark, data_dir)
    counts = (cases.where(F.col("colonia_hecho").isNotNull())
              .groupBy(F.col("colonia_hecho").alias("colonia"))
              .agg(F.count(F.lit(1)).alias("carpetas")))
    return counts.orderBy(F.desc("carpetas"), "colonia").limit(k)


def external_category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct case files per offence category and opening month."""
    cases = read_case_files(spark, data_dir)
    agg = (cases.groupBy("categoria_delito", F.year("fecha_inicio").alias("anio"),
                         F.month("fecha_inicio").alias("mes"))
           .agg(F.count_distinct("id_carpeta").alias("carpetas")))
    return agg.orderBy("anio", "mes", F.desc("carpetas"), F.asc_nulls_first("categoria_delito"))


def external_top_offences(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k offences with the most case files in each year of opening."""
    cases = read_case_files(spark, data_dir)
    counts = (cases.groupBy(F.year("fecha_inicio").alias("anio"), "delito")
              .agg(F.count_distinct("id_carpeta").alias("carpetas")))
    ranked = rank_within(counts, ["anio"], [F.desc("carpetas"), F.asc_nulls_first("delito")], k)
    return ranked.select("anio", F.col("rango").cast("int").alias("rango"), "delito", "carpetas")
