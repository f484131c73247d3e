"""Reports over the stored day-by-state emergency mart.

The mart holds at most one row per state and day in intent, but the stored
table does not enforce it: some (fecha, estado) keys appear twice and some
names are spelled differently.  Reports group by the stored text exactly, so
every spelling is its own group and every row counts.

Most reports first aggregate to (estado, fecha) - a table bounded by states x
days, whatever the size of the feeds behind it - and only then apply windows
or rankings, so no window partition ever holds raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incimart.operators.constraints import constraint_report
from incimart.operators.relational import rank_within, sum_by_key
from incimart.sources.tables import read_catalog, read_mart

EMERGENCY_SUMS = {"emergencias_totales": "total_emergencias",
                  "total_delitos": "total_delitos",
                  "total_accidentes": "total_accidentes"}


# --------------------------------------------------------------------------
# Transformations over a mart DataFrame
# --------------------------------------------------------------------------

def top_states_report(mart: DataFrame, k: int = 10) -> DataFrame:
    """The k states with the most emergencies, with crime and accident sums;
    ties broken by state name so the cut is repeatable."""
    sums = sum_by_key(mart, ["estado"], EMERGENCY_SUMS)
    return sums.orderBy(F.desc_nulls_first("emergencias_totales"), F.asc("estado")).limit(k)


def monthly_trend_report(mart: DataFrame) -> DataFrame:
    """Emergencies per state, year and month; ordered by month, then size."""
    d = F.col("fecha").cast("date")
    sums = (mart.groupBy("estado", F.year(d).alias("anio"), F.month(d).alias("mes"))
            .agg(F.sum("total_emergencias").cast("bigint").alias("emergencias_mes")))
    return sums.orderBy(F.asc_nulls_last("anio"), F.asc_nulls_last("mes"),
                        F.desc_nulls_first("emergencias_mes"), F.asc("estado"))


def crimes_vs_accidents_report(mart: DataFrame) -> DataFrame:
    """Per state, crime and accident sums of the mart joined to itself on
    (estado, fecha), and their grand total.

    The self-join pairs every row with every row of its key, so a key stored
    k times contributes k times its summed counts.  That is computed exactly
    from one aggregation per key (rows, crime sum, accident sum) instead of
    materialising the k x k pairs, which would explode on a hot key.
    """
    per_key = (mart.where(F.col("estado").isNotNull() & F.col("fecha").isNotNull())
               .groupBy("estado", "fecha")
               .agg(F.count(F.lit(1)).alias("_k"),
                    F.sum("total_delitos").alias("_d"),
                    F.sum("total_accidentes").alias("_a")))
    per_state = per_key.groupBy("estado").agg(
        F.sum(F.col("_k") * F.col("_d")).cast("bigint").alias("total_delitos_estado"),
        F.sum(F.col("_k") * F.col("_a")).cast("bigint").alias("total_accidentes_estado"))
    out = per_state.withColumn("gran_total_emergencias",
                               F.col("total_delitos_estado") + F.col("total_accidentes_estado"))
    return out.orderBy(F.desc_nulls_first("gran_total_emergencias"), F.asc("estado"))


def record_count(mart: DataFrame) -> DataFrame:
    """Global row count as ``total_registros`` (one row even when empty)."""
    return mart.agg(F.count(F.lit(1)).alias("total_registros"))


def summary_report(mart: DataFrame) -> DataFrame:
    """One-row summary: size, states, period, highest and lowest state and
    national totals.  Ties for highest/lowest go to the lowest name."""
    per_state = (mart.groupBy("estado")
                 .agg(F.sum("total_emergencias").cast("bigint").alias("_t"))
                 .where(F.col("estado").isNotNull()))
    extremes = per_state.agg(
        F.min_by("estado", F.struct(-F.col("_t"), F.col("estado"))).alias("estado_max"),
        F.max("_t").alias("total_max"),
        F.min_by("estado", F.struct(F.col("_t"), F.col("estado"))).alias("estado_min"),
        F.min("_t").alias("total_min"))
    totals = mart.agg(
        F.count(F.lit(1)).alias("total_registros"),
        F.count_distinct("estado").alias("estados"),
        F.min("fecha").cast("date").alias("fecha_inicio"),
        F.max("fecha").cast("date").alias("fecha_fin"),
        F.sum("total_delitos").cast("bigint").alias("total_delitos"),
        F.sum("total_accidentes").cast("bigint").alias("total_accidentes"),
        F.sum("total_emergencias").cast("bigint").alias("total_emergencias"))
    # Both sides are single-row aggregates; joining on a constant keeps one row.
    joined = totals.withColumn("_one", F.lit(1)).join(extremes.withColumn("_one", F.lit(1)), "_one", "left")
    return joined.select("total_registros", "estados", "fecha_inicio", "fecha_fin",
                         "estado_max", "total_max", "estado_min", "total_min",
                         "total_delitos", "total_accidentes", "total_emergencias")


def daily_state_totals(mart: DataFrame, out: str = "total_dia") -> DataFrame:
    """Emergencies per (estado, fecha) over all stored rows of the key."""
    return (mart.groupBy("estado", "fecha")
            .agg(F.sum("total_emergencias").cast("bigint").alias(out)))


def monthly_state_totals(mart: DataFrame, out: str = "emergencias_mes") -> DataFrame:
    return (mart.groupBy("estado", F.year("fecha").alias("anio"), F.month("fecha").alias("mes"))
            .agg(F.sum("total_emergencias").cast("bigint").alias(out)))


# --------------------------------------------------------------------------
# Published queries
# --------------------------------------------------------------------------

def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 1: the ten states with the most emergencies."""
    return top_states_report(read_mart(spark, data_dir), 10)


def monthly_state_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2: emergencies per state, year and month."""
    return monthly_trend_report(read_mart(spark, data_dir))


def crimes_vs_accidents_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 3: crime and accident sums from the self-joined mart."""
    return crimes_vs_accidents_report(read_mart(spark, data_dir))


def load_check_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-load check: the five states with the largest summed total."""
    mart = read_mart(spark, data_dir)
    sums = mart.groupBy("estado").agg(F.sum("total_emergencias").cast("bigint").alias("total"))
    return sums.orderBy(F.desc_nulls_first("total"), F.asc("estado")).limit(5)


def mart_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-load check: number of rows in the stored mart."""
    return record_count(read_mart(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the stored mart."""
    return summary_report(read_mart(spark, data_dir))


def peak_days_national(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k days with the most emergencies nationwide."""
    mart = read_mart(spark, data_dir)
    per_day = mart.groupBy("fecha").agg(
        F.sum("total_emergencias").cast("bigint").alias("total"),
        F.count_distinct("estado").alias("estados"))
    return per_day.orderBy(F.desc("total"), F.asc("fecha")).limit(k)


def peak_days_by_state(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each state's k days with the most emergencies."""
    per_day = daily_state_totals(read_mart(spark, data_dir), "total")
    ranked = rank_within(per_day, ["estado"], [F.desc("total"), F.asc("fecha")], k)
    return ranked.select("estado", F.col("rango").cast("int").alias("rango"), "fecha", "total")


def state_share_of_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's share of all emergencies, crimes and accidents; null where the
    national total is 0."""
    mart = read_mart(spark, data_dir)
    per_state = mart.groupBy("estado").agg(
        F.sum("total_emergencias").cast("bigint").alias("total"),
        F.sum("total_delitos").alias("_d"), F.sum("total_accidentes").alias("_a"))
    # The national totals are three numbers; fetch them once and divide.
    nt, nd, na = mart.agg(F.sum("total_emergencias"), F.sum("total_delitos"),
                          F.sum("total_accidentes")).first()
    return per_state.select(
        "estado", "total",
        F.try_divide("total", F.lit(nt)).alias("participacion"),
        F.try_divide("_d", F.lit(nd)).alias("participacion_delitos"),
        F.try_divide("_a", F.lit(na)).alias("participacion_accidentes"))


def rolling_7day_state_emergencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-calendar-day rolling emergency totals per state."""
    per_day = daily_state_totals(read_mart(spark, data_dir))
    last7 = (Window.partitionBy("estado").orderBy(F.unix_date("fecha")).rangeBetween(-6, 0))
    return per_day.select(
        "estado", "fecha", "total_dia",
        F.sum("total_dia").over(last7).cast("bigint").alias("suma_7d"),
        F.count(F.lit(1)).over(last7).cast("int").alias("dias_7d"))


def month_over_month_state_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and month, emergencies against the previous calendar month."""
    monthly = monthly_state_totals(read_mart(spark, data_dir))
    month_index = F.col("anio") * 12 + F.col("mes")
    previous = Window.partitionBy("estado").orderBy(month_index).rangeBetween(-1, -1)
    with_prev = monthly.withColumn("previo", F.sum("emergencias_mes").over(previous).cast("bigint"))
    cambio = F.col("emergencias_mes") - F.col("previo")
    return with_prev.select(
        "estado", "anio", "mes", "emergencias_mes", "previo",
        cambio.alias("cambio"),
        F.when(F.col("previo") != 0, cambio / F.col("previo")).alias("cambio_pct"))


def year_over_year_state_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, emergencies in 2024 against 2023."""
    mart = read_mart(spark, data_dir)
    y = F.year("fecha")
    agg = mart.groupBy("estado").agg(
        F.coalesce(F.sum(F.when(y == 2023, F.col("total_emergencias"))), F.lit(0)).cast("bigint").alias("total_2023"),
        F.coalesce(F.sum(F.when(y == 2024, F.col("total_emergencias"))), F.lit(0)).cast("bigint").alias("total_2024"))
    pct = F.when(F.col("total_2023") != 0,
                 (F.col("total_2024") - F.col("total_2023")) / F.col("total_2023"))
    return agg.withColumn("cambio_pct", pct)


def state_monthly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """States ranked by emergencies within each month (ties share a rank)."""
    monthly = monthly_state_totals(read_mart(spark, data_dir))
    w = Window.partitionBy("anio", "mes").orderBy(F.desc("emergencias_mes"))
    return monthly.select("anio", "mes", "estado", "emergencias_mes",
                          F.rank().over(w).cast("int").alias("rango"))


def cumulative_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date running emergency totals per state and day."""
    per_day = daily_state_totals(read_mart(spark, data_dir))
    ytd = (Window.partitionBy("estado", F.year("fecha")).orderBy("fecha")
           .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return per_day.withColumn("acumulado_anio", F.sum("total_dia").over(ytd).cast("bigint"))


def weekday_profile_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average emergencies per ISO weekday for each state."""
    mart = read_mart(spark, data_dir)
    agg = (mart.groupBy("estado", (F.weekday("fecha") + 1).alias("dia_semana"))
           .agg(F.count_distinct("fecha").alias("dias"),
                F.sum("total_emergencias").cast("bigint").alias("total")))
    return agg.withColumn("promedio", F.col("total") / F.col("dias"))


def mart_gap_days(spark: SparkSession, data_dir: str,
                  start: dt.date = dt.date(2023, 1, 1), end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Catalog states and calendar days in [start, end] with no mart row.

    The expected (state, day) grid is generated per catalog state with
    ``sequence`` (no join), then anti-joined with the mart's keys.
    """
    catalog = read_catalog(spark, data_dir)
    grid = catalog.select("estado", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("fecha"))
    present = read_mart(spark, data_dir).select("estado", "fecha").distinct()
    return grid.join(present, ["estado", "fecha"], "left_anti")


def daily_anomalies_zscore(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """State-days whose emergency total lies more than ``threshold`` standard
    deviations above the state's mean day."""
    per_day = daily_state_totals(read_mart(spark, data_dir), "total")
    state = Window.partitionBy("estado")
    scored = (per_day.withColumn("media", F.avg("total").over(state))
              .withColumn("desviacion", F.stddev_pop("total").over(state))
              .withColumn("z", F.try_divide(F.col("total") - F.col("media"), F.col("desviacion"))))
    return scored.where((F.col("desviacion") > 0) & (F.col("z") > threshold))


def crime_accident_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, Pearson correlation of daily crimes and daily accidents; null for a
    single day and where one of the two never changes."""
    mart = read_mart(spark, data_dir)
    per_day = mart.groupBy("estado", "fecha").agg(
        F.sum("total_delitos").alias("d"), F.sum("total_accidentes").alias("a"))
    agg = per_day.groupBy("estado").agg(
        F.count(F.lit(1)).alias("dias"),
        # ``F.corr`` itself fails on constant values in ANSI mode.
        F.try_divide(F.covar_pop("d", "a"), F.stddev_pop("d") * F.stddev_pop("a")).alias("_r"),
        F.min("d").alias("_dmin"), F.max("d").alias("_dmax"),
        F.min("a").alias("_amin"), F.max("a").alias("_amax"))
    defined = (F.col("dias") >= 2) & (F.col("_dmin") != F.col("_dmax")) & (F.col("_amin") != F.col("_amax"))
    return agg.select("estado", "dias", F.when(defined, F.col("_r")).alias("correlacion"))


def monthly_rollup(mart: DataFrame) -> DataFrame:
    """Month-by-state version of the mart for dashboards."""
    return (mart.groupBy("estado", F.year("fecha").alias("anio"), F.month("fecha").alias("mes"))
            .agg(F.count_distinct("fecha").alias("dias"),
                 F.sum("total_delitos").cast("bigint").alias("total_delitos"),
                 F.sum("total_accidentes").cast("bigint").alias("total_accidentes"),
                 F.sum("total_emergencias").cast("bigint").alias("total_emergencias")))


def emergency_mart_monthly_rollup(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the month-by-state rollup as a table for BI tools and read it back."""
    from incimart.session import scratch_path
    target = path or scratch_path(spark, "mart_monthly_rollup")
    monthly_rollup(read_mart(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def mart_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-state keys stored more than once, with the ids of their rows.

    Keys are counted first (partial aggregation); ids are gathered only for
    the keys that repeat, so no large key list is ever collected.
    """
    mart = read_mart(spark, data_dir)
    repeated = (mart.groupBy("fecha", "estado").agg(F.count(F.lit(1)).alias("filas"))
                .where(F.col("filas") >= 2))
    ids = (mart.join(repeated, ["fecha", "estado"], "left_semi")
           .groupBy("fecha", "estado").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    return repeated.join(ids, ["fecha", "estado"]).select("fecha", "estado", "filas", "ids")


def mart_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows whose stored total is not crimes + accidents."""
    mart = read_mart(spark, data_dir)
    diff = F.col("total_emergencias") - (F.col("total_delitos") + F.col("total_accidentes"))
    return mart.withColumn("diferencia", diff).where(F.col("diferencia") != 0)


MART_NOT_NULL = ("id", "fecha", "estado", "total_delitos", "total_accidentes", "total_emergencias")
MAX_NAME_LENGTH = 100


def mart_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored mart against its declared constraints."""
    return constraint_report(read_mart(spark, data_dir), MART_NOT_NULL, "id", {"estado": MAX_NAME_LENGTH})


def state_peak_day_alerts(spark: SparkSession, data_dir: str, factor: float = 1.5,
                          window_days: int = 28, min_days: int = 7) -> DataFrame:
    """Days whose emergencies reach ``factor`` times the state's recent
    baseline: the mean daily total over the previous ``window_days``
    calendar days that have rows (at least ``min_days`` of them), for
    dispatch planning.  The ratio to a baseline of 0 is null.  Works on the (estado, fecha) totals, so each window
    partition holds one state's days."""
    per_day = daily_state_totals(read_mart(spark, data_dir))
    before = Window.partitionBy("estado").orderBy(F.unix_date("fecha")).rangeBetween(-window_days, -1)
    scored = (per_day.withColumn("base", F.avg("total_dia").over(before))
              .withColumn("dias_base", F.count(F.lit(1)).over(before).cast("int")))
    return (scored.where((F.col("dias_base") >= min_days) & (F.col("total_dia") >= F.col("base") * factor))
            .select("estado", "fecha", "total_dia", F.col("base").alias("linea_base"), "dias_base",
                    F.try_divide("total_dia", "base").alias("razon")))
