"""Traffic-accident feed: conforming, validation and accident reports.

A raw accident row is *usable* when its state code (``ID_ENTIDAD`` with every
tab and surrounding space removed) is a decimal integer found in the state
catalog, and ``ANIO``/``MES``/``ID_DIA`` (surrounding spaces removed) are
decimal integers forming a real calendar date.  Usable rows carry the code,
date parts, ISO date text and catalog state name; everything else is rejected
with the first reason that applies.

The catalog is a small dimension, so it is joined as a size-checked
broadcast: conforming is a single map-only pass over the feed and every
report below adds exactly one shuffle (its aggregation, with a map-side
partial step that absorbs hot states).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incimart.functions.cleaning import (
    DIGITS, date_from_parts, decimal_int, is_missing, iso_text, strip_spaces,
    strip_tabs_and_spaces, count_text,
)
from incimart.operators.relational import catalog_lookup, duplicate_groups, fixed_rows, rank_within
from incimart.sources.tables import ACCIDENT_COLUMNS, read_accidents, read_catalog

# Rejection reasons, in the order they are tested.
REJECT_REASONS = ("code_missing", "code_invalid", "code_unknown", "date_missing", "date_invalid")

CONFORMED_COLUMNS = ("code", "anio", "mes", "dia", "fecha", "estado")


def classify_accidents(accidents: DataFrame, catalog: DataFrame,
                       keep: Sequence[str] = (), conformed: bool = True) -> DataFrame:
    """Attach the conformed fields and the rejection reason to every row.

    Output columns: ``keep`` (raw columns passed through), then - when
    ``conformed`` - ``code``, ``anio``, ``mes``, ``dia``, ``fecha`` (ISO
    text), ``fecha_dia`` (DATE), ``estado``; and last ``motivo`` (null for
    usable rows).  Pass ``conformed=False`` when keeping raw columns whose
    names clash case-insensitively with the conformed ones (``ANIO``).
    """
    code_txt = strip_tabs_and_spaces("ID_ENTIDAD")
    parts = {name: strip_spaces(src) for name, src in
             (("_y", "ANIO"), ("_m", "MES"), ("_d", "ID_DIA"))}
    staged = accidents.select(
        *keep, code_txt.alias("_code_txt"),
        *[col.alias(name) for name, col in parts.items()])
    staged = (staged
              .withColumn("_code", decimal_int("_code_txt"))
              .withColumn("_yi", decimal_int("_y", "int"))
              .withColumn("_mi", decimal_int("_m", "int"))
              .withColumn("_di", decimal_int("_d", "int"))
              .withColumn("fecha_dia", date_from_parts(F.col("_yi"), F.col("_mi"), F.col("_di"))))
    joined = catalog_lookup(staged, "_code", catalog, out="_cat_estado")
    motivo = (F.when(is_missing("_code_txt"), "code_missing")
              .when(~F.col("_code_txt").rlike(DIGITS), "code_invalid")
              .when(F.col("_cat_estado").isNull(), "code_unknown")
              .when(is_missing("_y") | is_missing("_m") | is_missing("_d"), "date_missing")
              .when(F.col("fecha_dia").isNull(), "date_invalid"))
    fields = [F.col("_code").alias("code"),
              F.col("_yi").alias("anio"), F.col("_mi").alias("mes"), F.col("_di").alias("dia"),
              iso_text("fecha_dia").alias("fecha"),
              F.col("fecha_dia"),
              F.col("_cat_estado").alias("estado")] if conformed else []
    return joined.select(*[F.col(c) for c in keep], *fields, motivo.alias("motivo"))


def usable_accidents(accidents: DataFrame, catalog: DataFrame,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Usable rows only, repeats kept (see module docstring)."""
    return classify_accidents(accidents, catalog, keep).where(F.col("motivo").isNull()).drop("motivo")


def conform_accidents(accidents: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per usable accident: code, anio, mes, dia, fecha, estado."""
    return usable_accidents(accidents, catalog).select(*CONFORMED_COLUMNS)


def count_accidents_by_day_state(accidents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Usable accidents per (ISO date text, catalog state name)."""
    return (usable_accidents(accidents, catalog)
            .groupBy("fecha", "estado")
            .agg(F.count(F.lit(1)).alias("total_accidentes")))


def _usable(spark: SparkSession, data_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    return usable_accidents(read_accidents(spark, data_dir), read_catalog(spark, data_dir), keep)


# --------------------------------------------------------------------------
# Published queries: each takes (spark, data_dir) and returns a DataFrame.
# --------------------------------------------------------------------------

def accident_records_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the accident feed into one row per usable accident with state
    code, ISO date and catalog state name."""
    return conform_accidents(read_accidents(spark, data_dir), read_catalog(spark, data_dir))


def accident_counts_by_day_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable accidents per ISO day and catalog state: the mart's accident side."""
    return count_accidents_by_day_state(read_accidents(spark, data_dir), read_catalog(spark, data_dir))


def quarantine_rejects(classified: DataFrame, path: str) -> None:
    """Write rejected rows with their reason to a quarantine table (Parquet)."""
    classified.where(F.col("motivo").isNotNull()).write.mode("overwrite").parquet(path)


def rejects_by_reason(rejected: DataFrame) -> DataFrame:
    """Exactly one row per rejection reason with its row count."""
    counts = rejected.groupBy("motivo").agg(F.count(F.lit(1)).alias("filas"))
    return fixed_rows(counts, "motivo", REJECT_REASONS, "filas")


def accident_rejects_by_reason(spark: SparkSession, data_dir: str,
                               quarantine_path: str | None = None) -> DataFrame:
    """Validation report: accident rows that cannot enter the mart, counted by
    first failing reason.  Rejected rows are kept in a quarantine table."""
    from incimart.session import scratch_path
    path = quarantine_path or scratch_path(spark, "accident_quarantine")
    classified = classify_accidents(read_accidents(spark, data_dir),
                                    read_catalog(spark, data_dir), keep=ACCIDENT_COLUMNS, conformed=False)
    quarantine_rejects(classified, path)
    return rejects_by_reason(spark.read.parquet(path))


def accident_severity_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable accidents per state and month split by severity class."""
    rows = _usable(spark, data_dir, keep=("CLASACC",))
    cls = F.col("CLASACC")
    return (rows.groupBy("estado", "anio", "mes")
            .agg(F.count_if(cls == "Fatal").alias("fatales"),
                 F.count_if(cls == "No fatal").alias("no_fatales"),
                 F.count_if(cls == "Sólo daños").alias("solo_danos"),
                 F.count(F.lit(1)).alias("total")))


DEAD_COLUMNS = ("CONDMUERTO", "PASAMUERTO", "PEATMUERTO")
INJURED_COLUMNS = ("CONDHERIDO", "PASAHERIDO", "PEATHERIDO")


def accident_casualties_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead and injured people in usable accidents per state and year."""
    rows = _usable(spark, data_dir, keep=DEAD_COLUMNS + INJURED_COLUMNS)
    dead = sum((count_text(c) for c in DEAD_COLUMNS), F.lit(0))
    injured = sum((count_text(c) for c in INJURED_COLUMNS), F.lit(0))
    return (rows.groupBy("estado", "anio")
            .agg(F.count(F.lit(1)).alias("accidentes"),
                 F.sum(dead).cast("bigint").alias("muertos"),
                 F.sum(injured).cast("bigint").alias("heridos")))


def accident_hour_weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """National count of usable accidents by ISO weekday (from the date) and
    hour of day."""
    rows = _usable(spark, data_dir, keep=("ID_HORA",))
    hora = decimal_int(F.trim("ID_HORA"), "int")
    return (rows.select((F.weekday("fecha_dia") + 1).alias("dia_semana"), hora.alias("hora"))
            .where(F.col("hora").between(0, 23))
            .groupBy("dia_semana", "hora")
            .agg(F.count(F.lit(1)).alias("accidentes")))


def accident_types_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix of accident types per state with each type's share."""
    counts = (_usable(spark, data_dir, keep=("TIPACCID",))
              .groupBy("estado", F.col("TIPACCID").alias("tipo"))
              .agg(F.count(F.lit(1)).alias("accidentes")))
    state_total = F.sum("accidentes").over(Window.partitionBy("estado"))
    return counts.withColumn("participacion", F.col("accidentes") / state_total)


def alcohol_involvement_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of usable accidents with alcohol on the driver's breath."""
    rows = _usable(spark, data_dir, keep=("ALIENTO",))
    agg = (rows.groupBy("estado")
           .agg(F.count(F.lit(1)).alias("accidentes"),
                F.count_if(F.col("ALIENTO") == "Sí").alias("con_aliento"),
                F.count_if(F.col("ALIENTO") == "No").alias("sin_aliento")))
    known = F.col("con_aliento") + F.col("sin_aliento")
    return agg.withColumn("tasa", F.when(known > 0, F.col("con_aliento") / known))


def age_band(age: F.Column) -> F.Column:
    """Driver age band; 'desconocida' for 0, under 12, null or non-integers."""
    return (F.when(age.isNull() | (age < 12), "desconocida")
            .when(age <= 17, "12-17").when(age <= 24, "18-24")
            .when(age <= 34, "25-34").when(age <= 44, "35-44")
            .when(age <= 54, "45-54").when(age <= 64, "55-64")
            .otherwise("65+"))


def driver_age_sex_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents and fatality share by driver sex and age band, nationwide."""
    rows = _usable(spark, data_dir, keep=("SEXO", "ID_EDAD", "CLASACC"))
    edad = F.trim("ID_EDAD")
    edad_int = F.when(edad.rlike(r"^[+-]?[0-9]+\z"), edad.try_cast("int"))
    agg = (rows.groupBy(F.col("SEXO").alias("sexo"), age_band(edad_int).alias("banda"))
           .agg(F.count(F.lit(1)).alias("accidentes"),
                F.count_if(F.col("CLASACC") == "Fatal").alias("fatales")))
    return agg.withColumn("tasa_fatal", F.col("fatales") / F.col("accidentes"))


def top_municipalities_by_state(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k municipalities with the most usable accidents in each state."""
    counts = (_usable(spark, data_dir, keep=("ID_MUNICIPIO",))
              .where(F.col("ID_MUNICIPIO").isNotNull())
              .groupBy("estado", F.col("ID_MUNICIPIO").alias("municipio"))
              .agg(F.count(F.lit(1)).alias("accidentes")))
    ranked = rank_within(counts, ["estado"], [F.desc("accidentes"), F.asc("municipio")], k)
    return ranked.select("estado", "rango", "municipio", "accidentes")


def fatality_by_cause_and_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatality rate of usable accidents by probable cause and road surface."""
    rows = _usable(spark, data_dir, keep=("CAUSAACCI", "CAPAROD", "CLASACC"))
    agg = (rows.groupBy(F.col("CAUSAACCI").alias("causa"), F.col("CAPAROD").alias("camino"))
           .agg(F.count(F.lit(1)).alias("accidentes"),
                F.count_if(F.col("CLASACC") == "Fatal").alias("fatales")))
    return agg.withColumn("tasa_fatal", F.col("fatales") / F.col("accidentes"))


def accident_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident rows occurring more than once (all 29 columns equal, nulls
    equal), a sign of file chunks loaded twice."""
    groups = duplicate_groups(read_accidents(spark, data_dir), ACCIDENT_COLUMNS)
    return groups.select("ID_ENTIDAD", "ANIO", "MES", "ID_DIA", "ID_HORA", "ID_MINUTO",
                         "ID_MUNICIPIO", "TIPACCID", "copias")


def approx_distinct_municipalities_by_state(spark: SparkSession, data_dir: str,
                                            rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct municipalities per state (exact row
    count alongside).  The sketch merges map-side, so no state's values are
    ever gathered in one place."""
    rows = _usable(spark, data_dir, keep=("ID_MUNICIPIO",))
    return (rows.groupBy("estado")
            .agg(F.approx_count_distinct("ID_MUNICIPIO", rsd).cast("bigint").alias("municipios"),
                 F.count(F.lit(1)).alias("accidentes")))


def sampled_state_accident_estimates(spark: SparkSession, data_dir: str,
                                     fraction: float = 0.01, seed: int | None = 17) -> DataFrame:
    """Quick estimate of usable accidents per state from a Bernoulli sample.

    Sampling happens right after the scan, so only the sampled rows are
    cleaned and joined; the count is scaled by ``1 / fraction``.
    """
    sample = read_accidents(spark, data_dir).sample(withReplacement=False, fraction=fraction, seed=seed)
    rows = usable_accidents(sample, read_catalog(spark, data_dir))
    return (rows.groupBy("estado")
            .agg((F.count(F.lit(1)) / F.lit(fraction)).cast("double").alias("estimado")))


def store_accidents_partitioned(conformed: DataFrame, path: str) -> None:
    """Write conformed accidents partitioned by year and state code, each file
    sorted by date, replacing earlier output.

    Range partitioning on (anio, code, fecha) splits a hot state across
    several tasks (and files) instead of funnelling it into one, while each
    task still writes only a few partition folders.
    """
    (conformed.repartitionByRange("anio", "code", "fecha")
     .sortWithinPartitions("anio", "code", "fecha")
     .write.mode("overwrite").partitionBy("anio", "code").parquet(path))


def accident_store_partitioned(spark: SparkSession, data_dir: str,
                               path: str | None = None) -> DataFrame:
    """Store conformed accidents laid out by year and state and read them back."""
    from incimart.session import scratch_path
    target = path or scratch_path(spark, "accidents_by_year_state")
    store_accidents_partitioned(accident_records_conformed(spark, data_dir), target)
    back = spark.read.parquet(target)
    return back.select(F.col("code").cast("bigint").alias("code"), F.col("anio").cast("int").alias("anio"),
                       "mes", "dia", "fecha", "estado")


def accident_peak_hours_by_state(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each state's k hours of day with the most usable accidents, to see when
    its emergency services saturate (ties broken by the earlier hour)."""
    rows = _usable(spark, data_dir, keep=("ID_HORA",))
    hora = decimal_int(F.trim("ID_HORA"), "int")
    counts = (rows.select("estado", hora.alias("hora")).where(F.col("hora").between(0, 23))
              .groupBy("estado", "hora").agg(F.count(F.lit(1)).alias("accidentes")))
    ranked = rank_within(counts, ["estado"], [F.desc("accidentes"), F.asc("hora")], k)
    return ranked.select("estado", F.col("rango").cast("int").alias("rango"), "hora", "accidentes")
