"""Building the day-by-state emergency mart from the raw feeds, and the
comparisons that check it.

The mart pairs crime counts with accident counts per (fecha, estado) and
keeps only keys present on both sides.  Both sides are aggregated *before*
the join (joining raw rows would multiply counts), so the join works on two
tables bounded by days x states rather than on the feeds themselves.

Two flavours exist:

* the *exact-text* mart: crime dates and state names are used exactly as
  written, so a crime spelled otherwise than the catalog, or dated otherwise
  than ``YYYY-MM-DD``, never reaches the mart;
* the *normalized* mart: crimes are de-duplicated to their current version,
  dates parsed and names resolved to the catalog first, so fewer records
  are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incimart.plans.accidents import count_accidents_by_day_state, usable_accidents
from incimart.plans.cases import count_case_files_by_day
from incimart.plans.crimes import (
    CONFORMED_SOURCE_COLUMNS, conform_reports, count_crimes_by_day, count_crimes_by_day_state, latest_versions,
)
from incimart.sources.tables import read_accidents, read_case_files, read_catalog, read_crimes, read_mart

MART_COLUMNS = ("fecha", "estado", "total_delitos", "total_accidentes", "total_emergencias")


def add_total(df: DataFrame, columns=("total_delitos", "total_accidentes"),
              out: str = "total_emergencias") -> DataFrame:
    """Row-wise sum of the count columns as a new column."""
    total = F.col(columns[0])
    for c in columns[1:]:
        total = total + F.col(c)
    return df.withColumn(out, total)


def build_mart(crimes: DataFrame, accidents: DataFrame, catalog: DataFrame) -> DataFrame:
    """The exact-text mart: (fecha, estado, total_delitos, total_accidentes,
    total_emergencias), one row per key with at least one crime and one
    usable accident."""
    crime_side = count_crimes_by_day_state(crimes)
    accident_side = count_accidents_by_day_state(accidents, catalog)
    joined = crime_side.join(accident_side, ["fecha", "estado"], "inner")
    return add_total(joined).select(*MART_COLUMNS)


def build_normalized_mart(crimes: DataFrame, accidents: DataFrame, catalog: DataFrame) -> DataFrame:
    """The normalized mart (DATE keys): current reports with parsed dates and
    resolved states, joined to usable-accident counts."""
    latest = latest_versions(crimes, columns=CONFORMED_SOURCE_COLUMNS)
    reports = (conform_reports(latest, catalog, spellings=crimes)
               .where(F.col("fecha").isNotNull() & F.col("estado").isNotNull()))
    crime_side = reports.groupBy("fecha", "estado").agg(F.count(F.lit(1)).alias("total_delitos"))
    accident_side = (usable_accidents(accidents, catalog)
                     .groupBy(F.col("fecha_dia").alias("fecha"), "estado")
                     .agg(F.count(F.lit(1)).alias("total_accidentes")))
    joined = crime_side.join(accident_side, ["fecha", "estado"], "inner")
    return add_total(joined).select(*MART_COLUMNS)


def compare_daily_sources(own: DataFrame, external: DataFrame) -> DataFrame:
    """Own vs external crime counts per date text, days both sources share.

    ``own`` needs a ``fecha`` column and ``external`` a ``fecha_hecho``
    column (exact text).  Both key columns are kept.
    """
    own_counts = count_crimes_by_day(own, "total_delitos_propia")
    ext_counts = count_case_files_by_day(external, "total_delitos_externa")
    joined = own_counts.join(ext_counts, own_counts["fecha"] == ext_counts["fecha_hecho"], "inner")
    return joined.select("fecha", "total_delitos_propia", "fecha_hecho", "total_delitos_externa")


def compare_daily_sources_full(own: DataFrame, external: DataFrame) -> DataFrame:
    """Own vs external counts per date text, keeping days only one source
    has (count 0 on the other side), with the difference."""
    own_counts = count_crimes_by_day(own, "propia")
    ext_counts = count_case_files_by_day(external, "externa").withColumnRenamed("fecha_hecho", "fecha")
    joined = own_counts.join(ext_counts, "fecha", "full_outer")
    propia = F.coalesce(F.col("propia"), F.lit(0)).cast("bigint")
    externa = F.coalesce(F.col("externa"), F.lit(0)).cast("bigint")
    return joined.select("fecha", propia.alias("propia"), externa.alias("externa"),
                         (propia - externa).alias("diferencia"))


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows read from each source, one row per source."""
    parts = [df.agg(F.count(F.lit(1)).alias("filas")).select(F.lit(name).alias("fuente"), "filas")
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------
# Published queries
# --------------------------------------------------------------------------

def _feeds(spark: SparkSession, data_dir: str):
    return read_crimes(spark, data_dir), read_accidents(spark, data_dir), read_catalog(spark, data_dir)


def emergency_mart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact-text mart built from the stored feeds."""
    return build_mart(*_feeds(spark, data_dir))


def feeds_top_states(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """End to end: build the mart from the raw feeds and report the states
    with the most emergencies."""
    from incimart.plans.reports import top_states_report
    return top_states_report(emergency_mart_rows(spark, data_dir), k)


def emergency_mart_normalized(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The normalized mart, written as a table (replacing the previous one)
    and read back."""
    from incimart.session import scratch_path
    target = path or scratch_path(spark, "emergency_mart_normalized")
    build_normalized_mart(*_feeds(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def daily_source_comparison_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-day own vs external counts, including one-sided days."""
    return compare_daily_sources_full(read_crimes(spark, data_dir), read_case_files(spark, data_dir))


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows were read from each raw feed."""
    return row_counts({"crime_reports": read_crimes(spark, data_dir),
                       "case_files": read_case_files(spark, data_dir),
                       "accident_records": read_accidents(spark, data_dir)})


def state_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mart's inner join loses, per state: keys on both sides, crime
    only or accident only, and the counts on one-sided keys."""
    crimes, accidents, catalog = _feeds(spark, data_dir)
    c = count_crimes_by_day_state(crimes)
    a = count_accidents_by_day_state(accidents, catalog)
    both = c.join(a, ["fecha", "estado"], "full_outer")
    has_c, has_a = F.col("total_delitos").isNotNull(), F.col("total_accidentes").isNotNull()
    return both.groupBy("estado").agg(
        F.count_if(has_c & has_a).alias("dias_ambos"),
        F.count_if(has_c & ~has_a).alias("dias_solo_delitos"),
        F.count_if(~has_c & has_a).alias("dias_solo_accidentes"),
        F.coalesce(F.sum(F.when(~has_a, F.col("total_delitos"))), F.lit(0)).cast("bigint").alias("delitos_perdidos"),
        F.coalesce(F.sum(F.when(~has_c, F.col("total_accidentes"))), F.lit(0)).cast("bigint").alias("accidentes_perdidos"))


def mart_vs_feeds_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored mart against the mart rebuilt from the raw feeds, key by key."""
    stored = (read_mart(spark, data_dir)
              .groupBy(F.date_format("fecha", "yyyy-MM-dd").alias("fecha"), "estado")
              .agg(F.sum("total_delitos").cast("bigint").alias("delitos_guardado"),
                   F.sum("total_accidentes").cast("bigint").alias("accidentes_guardado")))
    rebuilt = emergency_mart_rows(spark, data_dir).select(
        "fecha", "estado", F.col("total_delitos").alias("delitos_reconstruido"),
        F.col("total_accidentes").alias("accidentes_reconstruido"))
    both = stored.join(rebuilt, ["fecha", "estado"], "full_outer")
    in_s, in_r = F.col("delitos_guardado").isNotNull(), F.col("delitos_reconstruido").isNotNull()
    same = ((F.col("delitos_guardado") == F.col("delitos_reconstruido"))
            & (F.col("accidentes_guardado") == F.col("accidentes_reconstruido")))
    cmp = (F.when(in_s & in_r & same, "igual").when(in_s & in_r, "distinto")
           .when(in_s, "solo_guardado").otherwise("solo_reconstruido"))
    return both.select("fecha", "estado", "delitos_guardado", "accidentes_guardado",
                       "delitos_reconstruido", "accidentes_reconstruido", cmp.alias("estado_cmp"))


def emergency_hour_weekday_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """When emergency services saturate, per state: current crime reports
    (resolved state, parsed date, hour of ``hora``) and usable accidents (hour
    of ``ID_HORA``) per ISO weekday and hour, their total, and ``rango``, the
    rank of that weekday-hour within the state (1 = busiest; ties share a
    rank).  Both sides are aggregated before they are joined."""
    from incimart.functions.cleaning import decimal_int
    from incimart.plans.accidents import usable_accidents
    from incimart.plans.crimes import HOUR_TEXT, conformed_reports
    from pyspark.sql import Window

    reports = conformed_reports(spark, data_dir, keep=("hora",))
    hora = F.trim("hora")
    crime_side = (reports.select("estado", (F.weekday("fecha") + 1).alias("dia_semana"),
                                 F.when(hora.rlike(HOUR_TEXT), F.split(hora, ":")[0].try_cast("int")).alias("hora"))
                  .where(F.col("estado").isNotNull() & F.col("dia_semana").isNotNull() & F.col("hora").between(0, 23))
                  .groupBy("estado", "dia_semana", "hora").agg(F.count(F.lit(1)).alias("delitos")))
    accidents = usable_accidents(read_accidents(spark, data_dir), read_catalog(spark, data_dir), keep=("ID_HORA",))
    accident_side = (accidents.select("estado", (F.weekday("fecha_dia") + 1).alias("dia_semana"),
                                      decimal_int(F.trim("ID_HORA"), "int").alias("hora"))
                     .where(F.col("hora").between(0, 23))
                     .groupBy("estado", "dia_semana", "hora").agg(F.count(F.lit(1)).alias("accidentes")))
    both = crime_side.join(accident_side, ["estado", "dia_semana", "hora"], "full_outer")
    delitos = F.coalesce("delitos", F.lit(0)).cast("bigint")
    accidentes = F.coalesce("accidentes", F.lit(0)).cast("bigint")
    out = both.select("estado", "dia_semana", "hora", delitos.alias("delitos"), accidentes.alias("accidentes"),
                      (delitos + accidentes).alias("total"))
    busiest = Window.partitionBy("estado").orderBy(F.desc("total"))
    return out.withColumn("rango", F.rank().over(busiest).cast("int"))
