"""Own crime-report feed: versions, conforming, validation and reports.

The feed holds one row per *version* of a report: a report can be re-sent
unchanged (exact copy) or come again later with a newer ``capturado``.  The
current table keeps, per ``id_reporte``, the row with the greatest
``capturado``; it is computed with ``max_by`` in a hash aggregate, so a report
with many versions is reduced map-side before the shuffle.

State names are free text.  Conforming folds them (case, accents, spacing,
Unicode form) and matches the catalog; the folding runs only on the distinct
spellings, which are joined back to the rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from incimart.functions.cleaning import is_iso_date_text, is_missing, null_if_missing, parse_flexible_date
from incimart.functions.names import resolve_names
from incimart.operators.relational import (
    distinct_rows, distribution_stats, duplicate_groups, fixed_rows, rank_within,
)
from incimart.session import materialize, scratch_path
from incimart.sources.parts import PART, create_parts, read_parts, replace_parts
from incimart.sources.tables import CRIME_SCHEMA, read_catalog, read_crimes

CRIME_COLUMNS = ("id_reporte", "fecha", "hora", "estado", "municipio", "delito", "modalidad",
                 "victimas", "descripcion", "estatus", "capturado")
# Report numbers in one part of the current-reports table.
REPORTS_PER_PART = 1_000_000


# --------------------------------------------------------------------------
# Reusable transformations
# --------------------------------------------------------------------------

def latest_versions(crimes: DataFrame, first_capture: str | None = None,
                    columns: tuple[str, ...] | None = None, singles_pass_through: bool = False) -> DataFrame:
    """One row per ``id_reporte``: the version with the greatest ``capturado``.

    Rows sharing id and capture time are identical, so the choice is unique.
    With ``first_capture`` set, the earliest ``capturado`` of the report is
    added under that name in the same aggregation.  ``columns`` limits the
    carried columns (``capturado`` is always kept), so long narratives are
    not shuffled by callers that never read them.

    ``singles_pass_through`` is for callers that carry the narratives: the
    ids with more than one row are found first (a shuffle of ids only), and
    reports with a single row - most of them - skip the aggregation through an
    anti-join against those stored ids, whose size tells Spark how to join them.
    """
    cols = [c for c in crimes.columns if c != "id_reporte"]
    if columns is not None:
        cols = [c for c in cols if c in columns or c == "capturado"]
    aggs = [F.max_by(F.struct(*cols), "capturado").alias("_v")]
    extra = []
    if first_capture:
        aggs.append(F.min("capturado").alias(first_capture))
        extra.append(first_capture)

    def aggregate(rows: DataFrame) -> DataFrame:
        latest = rows.groupBy("id_reporte").agg(*aggs)
        return latest.select("id_reporte", *[F.col(f"_v.{c}").alias(c) for c in cols], *extra)

    if not singles_pass_through:
        return aggregate(crimes)
    multi = materialize(crimes.groupBy("id_reporte").agg(F.count(F.lit(1)).alias("_n"))
                        .where(F.col("_n") >= 2).select("id_reporte"), "latest/multi_row_ids")
    singles = crimes.join(multi, "id_reporte", "left_anti").select(
        "id_reporte", *cols, *[F.col("capturado").alias(e) for e in extra])
    return singles.unionByName(aggregate(crimes.join(multi, "id_reporte", "left_semi")))


def merge_current(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of report versions into a current-reports table keyed
    by ``id_reporte``: a newer ``capturado`` replaces the stored row, an older
    or equal one changes nothing.  Merging the same batch twice is a no-op."""
    return latest_versions(current.unionByName(batch), singles_pass_through=True)


def _id_range(reports: DataFrame) -> DataFrame:
    return reports.withColumn(PART, F.floor(F.col("id_reporte") / REPORTS_PER_PART).cast("string"))


def merge_current_reports(batch: DataFrame, path: str) -> None:
    """Merge report versions into the current-reports table at ``path``, keyed by
    ``id_reporte`` and stored by ranges of it.  Numbers rise over time, so a batch
    mostly touches the last ranges, and only those are read and written again.  Readers see
    the whole batch at once, and merging it again changes nothing."""
    spark = batch.sparkSession
    create_parts(spark, path)
    newest = materialize(_id_range(latest_versions(batch, singles_pass_through=True)), "current_reports/batch")
    touched = [r[0] for r in newest.select(PART).distinct().collect()]
    if touched:
        replace_parts(_id_range(merge_current(current_reports(spark, path, touched), newest.drop(PART))), path, touched)


def current_reports(spark: SparkSession, path: str, parts: list[str] | None = None) -> DataFrame:
    """The current-reports table after the last merged batch."""
    return read_parts(spark, path, CRIME_SCHEMA, parts).drop(PART)


def count_crimes_by_day_state(crimes: DataFrame) -> DataFrame:
    """Rows per (fecha, estado) as exact text; missing values left out."""
    return (crimes.where(~is_missing("fecha") & ~is_missing("estado"))
            .groupBy("fecha", "estado").agg(F.count(F.lit(1)).alias("total_delitos")))


def count_crimes_by_day(crimes: DataFrame, out: str = "total_delitos_propia") -> DataFrame:
    """Rows per fecha as exact text; missing values left out."""
    return (crimes.where(~is_missing("fecha"))
            .groupBy("fecha").agg(F.count(F.lit(1)).alias(out)))


def state_resolution(crimes: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(estado, estado_catalogo)`` for every distinct spelling in the feed."""
    return resolve_names(crimes, "estado", catalog)


CONFORMED_SOURCE_COLUMNS = ("fecha", "estado", "delito", "estatus", "capturado")


def conform_reports(latest: DataFrame, catalog: DataFrame, keep: tuple[str, ...] = (),
                    spellings: DataFrame | None = None) -> DataFrame:
    """Current reports with parsed dates and catalog state names.

    ``latest`` holds one row per report (see :func:`latest_versions`).  The
    spelling lookup has one row per distinct spelling, taken from
    ``spellings`` (any frame with an ``estado`` column covering the reports,
    typically the raw feed: a one-column scan) or else from ``latest``.  It is
    stored first, so Spark knows its size and need not shuffle the reports.
    """
    lookup = materialize(state_resolution(spellings if spellings is not None else latest, catalog), "crimes/spellings")
    return (latest.join(lookup, "estado", "left")
            .select("id_reporte",
                    parse_flexible_date("fecha").alias("fecha"),
                    F.col("estado_catalogo").alias("estado"),
                    "delito", "estatus", "capturado", *keep))


def conformed_reports(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = (),
                      first_capture: str | None = None) -> DataFrame:
    """Conformed current reports read from ``data_dir`` (see :func:`conform_reports`)."""
    crimes = read_crimes(spark, data_dir)
    latest = latest_versions(crimes, first_capture=first_capture,
                             columns=CONFORMED_SOURCE_COLUMNS + tuple(keep))
    extra = tuple(keep) + ((first_capture,) if first_capture else ())
    return conform_reports(latest, read_catalog(spark, data_dir), keep=extra, spellings=crimes)


# --------------------------------------------------------------------------
# Published queries
# --------------------------------------------------------------------------

def crime_counts_by_day_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own crime records per date text and state text: the mart's crime side."""
    return count_crimes_by_day_state(read_crimes(spark, data_dir))


def own_crime_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own crime records per date text: the own side of the source comparison."""
    return count_crimes_by_day(read_crimes(spark, data_dir))


def crime_report_latest_version(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The current version of every report, kept in a table at ``path``.  The feed comes in
    order of capture, so a later run merges only what was captured since."""
    target = path or scratch_path(spark, "current_reports")
    feed = read_crimes(spark, data_dir)
    create_parts(spark, target)
    last = current_reports(spark, target).agg(F.max("capturado")).first()[0]
    merge_current_reports(feed if last is None else feed.where(F.col("capturado") >= F.lit(last).cast("timestamp_ntz")), target)
    return current_reports(spark, target)


def crime_report_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed without exact re-sent rows; every distinct version kept.
    Only rows that may have a copy are shuffled (see ``distinct_rows``)."""
    return distinct_rows(read_crimes(spark, data_dir))


def crime_reports_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports with parsed dates and state names resolved to the
    catalog, so spelling variants stop being lost."""
    return conformed_reports(spark, data_dir)


def crime_status_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, investigating and closed reports per state (current versions)."""
    return (conformed_reports(spark, data_dir)
            .groupBy("estado", "estatus").agg(F.count(F.lit(1)).alias("reportes")))


def crime_types_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports per resolved state and crime type, with the type's
    share of the state's reports."""
    counts = (conformed_reports(spark, data_dir)
              .groupBy("estado", F.lower(F.trim("delito")).alias("tipo"))
              .agg(F.count(F.lit(1)).alias("reportes")))
    share = F.col("reportes") / F.sum("reportes").over(Window.partitionBy("estado"))
    return counts.withColumn("participacion", share)


def capture_lag_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from incident to first capture of each report, per state."""
    reports = (conformed_reports(spark, data_dir, first_capture="primera")
               .where(F.col("fecha").isNotNull())
               .select("estado", F.datediff(F.to_date("primera"), F.col("fecha")).alias("lag")))
    stats = distribution_stats(reports, ["estado"], "lag", {"p50": 50, "p90": 90})
    return stats.select("estado", F.col("n").alias("reportes"), F.col("mean").alias("promedio"),
                        F.col("p50").cast("int").alias("p50"), F.col("p90").cast("int").alias("p90"),
                        F.col("max").cast("int").alias("maximo"))


# Regular expressions for the raw-load typing pass.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def infer_text_types(df: DataFrame) -> DataFrame:
    """Raw-load typing: missing-value tokens become null; a text column whose
    non-null values are all 64-bit integers becomes BIGINT, else if all are
    decimal numbers DOUBLE; other columns (dates included) stay text.

    One aggregation pass decides the types of all columns together.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    nulled = df.select(*[null_if_missing(c).alias(c) if c in text_cols else F.col(c)
                         for c in df.columns])
    checks = []
    for c in text_cols:
        col = F.col(c)
        checks += [
            F.count(col).alias(f"{c}__n"),
            F.bool_and(col.isNull() | (col.rlike(INTEGER_TEXT) & col.try_cast("bigint").isNotNull()))
            .alias(f"{c}__int"),
            F.bool_and(col.isNull() | col.rlike(DECIMAL_TEXT)).alias(f"{c}__dec"),
        ]
    verdict = nulled.agg(*checks).first() if checks else None
    out = []
    for c in nulled.columns:
        if c in text_cols and verdict[f"{c}__n"] > 0 and verdict[f"{c}__int"]:
            out.append(F.col(c).try_cast("bigint").alias(c))
        elif c in text_cols and verdict[f"{c}__n"] > 0 and verdict[f"{c}__dec"]:
            out.append(F.col(c).try_cast("double").alias(c))
        else:
            out.append(F.col(c))
    return nulled.select(*out)


def crime_feed_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-load typing of the own crime feed (dates stay text)."""
    return infer_text_types(read_crimes(spark, data_dir))


VALIDATION_RULES = ("fecha_missing", "fecha_not_iso", "estado_missing", "estado_not_catalog",
                    "repeated_row", "superseded_version")


def crime_validation_summary(crimes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows breaking each data-quality rule that decides whether a crime row
    can join the mart; a row may break several rules.

    No step shuffles whole rows (narratives included): the row rules are one
    aggregation over the date and state columns, repeated rows come from
    :func:`duplicate_groups` (row hashes first, exact grouping of candidates
    only) and superseded versions from counts per (report, capture time).
    """
    names = catalog.select(F.col("estado").alias("_cat")).distinct()
    flagged = crimes.select("fecha", "estado").join(names, F.col("estado") == names["_cat"], "left")
    per_row = flagged.agg(
        F.count_if(is_missing("fecha")).alias("fecha_missing"),
        F.count_if(~is_missing("fecha") & ~is_iso_date_text("fecha")).alias("fecha_not_iso"),
        F.count_if(is_missing("estado")).alias("estado_missing"),
        F.count_if(~is_missing("estado") & F.col("_cat").isNull()).alias("estado_not_catalog"))
    repeated = (duplicate_groups(crimes, crimes.columns, "_n")
                .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("filas"))
                .select(F.lit("repeated_row").alias("regla"), "filas"))
    versions = crimes.groupBy("id_reporte", "capturado").agg(F.count(F.lit(1)).alias("_n"))
    newest = F.max("capturado").over(Window.partitionBy("id_reporte"))
    superseded = (versions.withColumn("_newest", newest)
                  .agg(F.coalesce(F.sum(F.when(F.col("capturado") < F.col("_newest"), F.col("_n"))), F.lit(0))
                       .alias("filas"))
                  .select(F.lit("superseded_version").alias("regla"), "filas"))
    row_rules = VALIDATION_RULES[:4]
    stack = ", ".join(f"'{r}', `{r}`" for r in row_rules)
    long = (per_row.selectExpr(f"stack({len(row_rules)}, {stack}) as (regla, filas)")
            .unionByName(repeated).unionByName(superseded))
    return fixed_rows(long, "regla", VALIDATION_RULES, "filas")


def crime_feed_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation report for the own crime feed, one row per rule."""
    return crime_validation_summary(read_crimes(spark, data_dir), read_catalog(spark, data_dir))


def unmatched_state_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime-feed state spellings that miss the catalog, with their frequency
    and the catalog state they evidently mean."""
    crimes = read_crimes(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    names = catalog.select("estado").distinct()
    misses = (crimes.where(~is_missing("estado"))
              .join(names, "estado", "left_anti")
              .groupBy("estado").agg(F.count(F.lit(1)).alias("filas")))
    lookup = resolve_names(misses, "estado", catalog)
    return misses.join(lookup, "estado", "left").select("estado", "filas", "estado_catalogo")


# --------------------------------------------------------------------------
# Words in narratives
# --------------------------------------------------------------------------

def _make_nfc_words():
    # A closure, so it ships to executors by value (see functions.names).
    import unicodedata

    import regex
    letters = regex.compile(r"\p{L}+")

    def words(token: str | None) -> list[str]:
        if token is None:
            return []
        return [w.lower() for w in letters.findall(unicodedata.normalize("NFC", token))]

    def nfc_words(tokens: pd.Series) -> pd.Series:
        return tokens.map(words)

    return words, F.pandas_udf(nfc_words, ArrayType(StringType()))


# Letter runs of a token after NFC normalisation, lower-cased (plain Python
# and as a vectorised UDF).
nfc_word_list, nfc_words = _make_nfc_words()


def word_counts_by_type(reports: DataFrame) -> DataFrame:
    """Occurrences of every word per crime type in the narratives.

    Spark splits the text into runs of letters and combining marks and counts
    them per (type, run) - a table bounded by types x vocabulary.  Only those
    aggregated rows pass through Python, where each run is NFC-normalised,
    re-split into letter runs and lower-cased; a second aggregation merges
    runs that normalise to the same word.
    """
    runs = (reports.where(F.col("descripcion").isNotNull())
            .select(F.lower(F.trim("delito")).alias("tipo"),
                    F.explode(F.split("descripcion", r"[^\p{L}\p{M}]+")).alias("_run"))
            .where(F.col("_run") != "")
            .groupBy("tipo", "_run").agg(F.count(F.lit(1)).alias("_n")))
    return (runs.select("tipo", F.explode(nfc_words("_run")).alias("palabra"), "_n")
            .groupBy("tipo", "palabra").agg(F.sum("_n").cast("bigint").alias("veces")))


def crime_description_top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent words in current narratives for each crime type."""
    counts = word_counts_by_type(latest_versions(read_crimes(spark, data_dir), columns=("delito", "descripcion"),
                                                 singles_pass_through=True))
    ranked = rank_within(counts, ["tipo"], [F.desc("veces"), F.asc("palabra")], k)
    return ranked.select("tipo", F.col("rango").cast("int").alias("rango"), "palabra", "veces")


HOUR_TEXT = r"^[0-9]{1,2}:[0-9]{2}\z"


def crime_hour_weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current crime reports by ISO weekday of the incident date and hour of
    day (from ``hora``, ``HH:MM``), the crime side of when emergency services
    saturate.  Reports without a readable date or hour are left out."""
    latest = latest_versions(read_crimes(spark, data_dir), columns=("fecha", "hora"))
    hora = F.trim("hora")
    hour = F.when(hora.rlike(HOUR_TEXT), F.split(hora, ":")[0].try_cast("int"))
    fecha = parse_flexible_date("fecha")
    return (latest.select((F.weekday(fecha) + 1).alias("dia_semana"), hour.alias("hora"))
            .where(F.col("dia_semana").isNotNull() & F.col("hora").between(0, 23))
            .groupBy("dia_semana", "hora").agg(F.count(F.lit(1)).alias("reportes")))


def crime_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How reports move between statuses across their versions: per
    (estatus_desde, estatus_hacia), the number of consecutive version pairs
    of a report (ordered by capture time) whose status changes, and the
    number of reports with such a change.  Exact copies are collapsed first,
    so each report's window holds only its distinct versions."""
    versions = read_crimes(spark, data_dir).select("id_reporte", "capturado", "estatus").distinct()
    prev = F.lag("estatus").over(Window.partitionBy("id_reporte").orderBy("capturado"))
    first = F.row_number().over(Window.partitionBy("id_reporte").orderBy("capturado"))
    pairs = (versions.select("id_reporte", prev.alias("estatus_desde"), F.col("estatus").alias("estatus_hacia"),
                             first.alias("_pos"))
             .where((F.col("_pos") > 1) & ~F.col("estatus_desde").eqNullSafe(F.col("estatus_hacia"))))
    return (pairs.groupBy("estatus_desde", "estatus_hacia")
            .agg(F.count(F.lit(1)).alias("transiciones"), F.count_distinct("id_reporte").alias("reportes")))
