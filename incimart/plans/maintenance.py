"""Loading, publishing and maintaining the stored mart table.

* :func:`load_mart_table` - recreate the typed table: generated ids,
  defaults for omitted counts, NOT NULL / unique id / 100-character names
  checked *before* anything is written.
* :func:`export_mart_csv` - CSV for BI tools.
* :func:`write_clustered` - file layout by year, sorted by state and date.
* :func:`merge_mart` / :func:`overwrite_range` - incremental upsert by
  (fecha, estado) and backfill of a date range, both writing the new table
  in a single job.

Writes go to the path the caller gives; the ``(spark, data_dir)`` query
functions pick a fresh folder under the shared checkpoint root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incimart.functions.names import resolve_names
from incimart.operators.constraints import LoadRejected, apply_defaults, assert_constraints, constraint_report, stored_keys
from incimart.operators.keys import surrogate_key
from incimart.session import materialize, scratch_path
from incimart.sources.csv_io import read_csv_typed, write_csv
from incimart.sources.parts import PART, create_parts, current_parts, read_parts, replace_parts
from incimart.sources.tables import MART_SCHEMA, read_catalog, read_mart

MART_TYPES = {"fecha": "date", "estado": "string", "total_delitos": "int",
              "total_accidentes": "int", "total_emergencias": "int"}
COUNT_DEFAULTS = {"total_delitos": 0, "total_accidentes": 0, "total_emergencias": 0}
MART_ORDER = ("fecha", "estado", "total_delitos", "total_accidentes", "total_emergencias")
MART_OUTPUT = ("id", "fecha", "estado", "total_delitos", "total_accidentes", "total_emergencias")


# --------------------------------------------------------------------------
# Typed load
# --------------------------------------------------------------------------

def prepare_mart_load(rows: DataFrame, start_id: int = 1) -> DataFrame:
    """Defaults, types and generated ids for mart rows given without ids."""
    with_defaults = apply_defaults(rows, COUNT_DEFAULTS)
    typed = with_defaults.select(*[F.col(c).cast(t).alias(c) for c, t in MART_TYPES.items()])
    return surrogate_key(typed, list(MART_ORDER), start=start_id).select(*MART_OUTPUT)


def load_mart_table(rows: DataFrame, path: str) -> DataFrame:
    """Recreate the typed mart table at ``path`` from ``rows`` (no ids).

    The prepared rows are materialised once, checked against the declared
    constraints and written only when every check passes; otherwise
    :class:`~incimart.operators.constraints.LoadRejected` is raised and the
    previous table stays as it was.
    """
    prepared = materialize(prepare_mart_load(rows), "mart_load/prepared")
    report = constraint_report(prepared, MART_OUTPUT, "id", {"estado": 100})
    assert_constraints(report)
    prepared.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


MART_TABLE = "emergencias_nacionales_consolidado"
MART_DDL = ("id BIGINT NOT NULL, fecha DATE NOT NULL, estado VARCHAR(100) NOT NULL, "
            "total_delitos INT NOT NULL, total_accidentes INT NOT NULL, total_emergencias INT NOT NULL")


def register_mart_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Drop and recreate the catalog table ``name`` over the Parquet data at
    ``path`` with the mart's declared column types, so reports can read it
    with ``spark.table(name)`` and SQL users see the typed schema.  Dropping
    the table definition leaves the data in place."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({MART_DDL}) USING parquet LOCATION '{path}'")
    return spark.table(name)


def insert_rows(rows: DataFrame, path: str) -> DataFrame:
    """Append rows (no ids; date text is coerced to DATE) to the typed mart
    table at ``path``: ids continue above the largest stored id and omitted
    counts default to 0.  Rows that break a declared constraint are refused as a
    whole.  Stored rows are neither read, but for their largest id, nor written again."""
    spark = rows.sparkSession
    new = materialize(prepare_mart_load(rows, start_id=_max_id(spark.read.parquet(path)) + 1), "mart_load/new")
    assert_constraints(constraint_report(new, MART_OUTPUT, "id", {"estado": 100}))
    new.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def append_numbered_rows(rows: DataFrame, path: str) -> DataFrame:
    """Append rows that bring their ids to the typed mart table at ``path``.  An id that is
    stored already, or comes twice, refuses the whole load."""
    spark = rows.sparkSession
    new = materialize(apply_defaults(rows, COUNT_DEFAULTS).select(F.col("id").cast("bigint").alias("id"), *[F.col(c).cast(t).alias(c) for c, t in MART_TYPES.items()]),
                      "mart_load/numbered")
    assert_constraints(constraint_report(new, MART_OUTPUT, "id", {"estado": 100}))
    if taken := stored_keys(new, spark.read.parquet(path), "id").count():
        raise LoadRejected({"primary_key_id": taken})
    new.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def mart_table_load(spark: SparkSession, data_dir: str, path: str | None = None,
                    table: str = MART_TABLE) -> DataFrame:
    """Reload the stored mart's rows (ids regenerated) and recreate the typed
    catalog table ``table`` over them.  A refused load leaves both the files
    and the table definition as they were."""
    target = path or scratch_path(spark, "mart_table")
    load_mart_table(read_mart(spark, data_dir).drop("id"), target)
    return register_mart_table(spark, table, target)


# --------------------------------------------------------------------------
# Publishing and layout
# --------------------------------------------------------------------------

def export_mart_csv(mart: DataFrame, path: str, single_file: bool = False) -> None:
    """Publish the mart as UTF-8 CSV with a header (one sorted file on request)."""
    write_csv(mart, path, single_file=single_file, sort_by=["fecha", "estado"] if single_file else None)


def mart_csv_export(spark: SparkSession, data_dir: str, path: str | None = None,
                    single_file: bool = False) -> DataFrame:
    """Publish the stored mart as CSV and read the files back with the mart's types."""
    target = path or scratch_path(spark, "mart_csv")
    export_mart_csv(read_mart(spark, data_dir), target, single_file)
    return read_csv_typed(spark, target, MART_SCHEMA)


def _clustered(mart: DataFrame) -> DataFrame:
    """Rows with ``anio`` added, range-partitioned on (anio, estado, fecha)
    so a big year or state spreads over several tasks and files, and sorted
    by state and date within each file."""
    return (mart.withColumn("anio", F.year("fecha"))
            .repartitionByRange("anio", "estado", "fecha")
            .sortWithinPartitions("anio", "estado", "fecha"))


def write_clustered(mart: DataFrame, path: str) -> None:
    """Rewrite the mart partitioned by year, each file sorted by state and date."""
    _clustered(mart).write.mode("overwrite").partitionBy("anio").parquet(path)


def mart_clustered_layout(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rewrite the stored mart by year, sorted by state and date, and read it back."""
    target = path or scratch_path(spark, "mart_by_year")
    write_clustered(read_mart(spark, data_dir), target)
    back = spark.read.parquet(target)
    return back.select(*MART_OUTPUT, F.col("anio").cast("int").alias("anio"))


# --------------------------------------------------------------------------
# Incremental maintenance
# --------------------------------------------------------------------------

def _max_id(stored: DataFrame) -> int:
    return stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def _typed_batch(batch: DataFrame) -> DataFrame:
    return batch.select(F.col("fecha").try_cast("date").alias("fecha"), "estado",
                        *[F.col(c).cast("int").alias(c) for c in
                          ("total_delitos", "total_accidentes", "total_emergencias")])


def merge_mart(stored: DataFrame, batch: DataFrame, start_id: int | None = None) -> DataFrame:
    """Upsert ``batch`` (fecha, estado and the three counts) into ``stored``.

    A key already stored keeps one row, with its smallest id and the batch's
    counts; its other rows go.  A new key gets an id above the table's
    largest, numbered in ascending (fecha, estado) order.  Keys absent from
    the batch are untouched.  Merging the same batch again changes nothing.
    ``start_id`` overrides the first new id (when ``stored`` is only part of
    the table).
    """
    keys = ["fecha", "estado"]
    b = _typed_batch(batch)
    stored_keys = stored.select(*keys).distinct()
    unchanged = stored.join(b.select(*keys), keys, "left_anti")
    updated = (stored.join(b.select(*keys), keys, "left_semi")
               .groupBy(*keys).agg(F.min("id").alias("id"))
               .join(b, keys))
    new_keys = b.join(stored_keys, keys, "left_anti")
    first = start_id if start_id is not None else _max_id(stored) + 1
    numbered = surrogate_key(new_keys, keys, start=first)
    cols = list(MART_OUTPUT)
    return unchanged.select(*cols).unionByName(updated.select(*cols)).unionByName(numbered.select(*cols))


def overwrite_range(stored: DataFrame, rebuilt: DataFrame, start: dt.date, end: dt.date,
                    start_id: int | None = None) -> DataFrame:
    """Replace every stored row dated within [start, end] by the rebuilt rows
    of that range; rows outside it are untouched.  New rows get ids above
    the stored maximum (or from ``start_id``) in ascending (fecha, estado)
    order."""
    in_range = F.col("fecha").between(F.lit(start), F.lit(end))
    kept = stored.where(~in_range | F.col("fecha").isNull())
    fresh = _typed_batch(rebuilt).where(in_range)
    first = start_id if start_id is not None else _max_id(stored) + 1
    numbered = surrogate_key(fresh, ["fecha", "estado"], start=first)
    cols = list(MART_OUTPUT)
    return kept.select(*cols).unionByName(numbered.select(*cols))


def _year_part(fecha: str = "fecha"):
    return F.coalesce(F.year(fecha).cast("string"), F.lit("sin fecha"))


def _replace_years(rows: DataFrame, path: str, years: list[str]) -> None:
    """Make ``rows`` the only ones of these ``years``, all in one step.  A big year or state
    spreads over several tasks and files."""
    placed = rows.select(*MART_OUTPUT, _year_part().alias(PART))
    replace_parts(placed.repartitionByRange(PART, "estado", "fecha").sortWithinPartitions(PART, "estado", "fecha"), path, years)


def _years(rows: DataFrame) -> list[str]:
    return [r[0] for r in rows.select(_year_part()).distinct().collect()]


def store_by_year(mart: DataFrame, path: str) -> None:
    """Store the mart at ``path`` by years, so that later changes rewrite only some of them."""
    create_parts(mart.sparkSession, path)
    _replace_years(mart, path, sorted({*_years(mart), *current_parts(mart.sparkSession, path)}))


def read_by_year(spark: SparkSession, path: str, years: list[str] | None = None) -> DataFrame:
    """The mart stored by :func:`store_by_year`, or some of its years."""
    return read_parts(spark, path, MART_SCHEMA, years).drop(PART)


def upsert_by_year(path: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the mart that :func:`store_by_year` stored at ``path``, rewriting
    only the years the batch touches.  Readers see the whole batch at once.
    Semantics as :func:`merge_mart`; ids stay unique across all years."""
    spark = batch.sparkSession
    batch = materialize(_typed_batch(batch).where("fecha IS NOT NULL"), "mart_merge/batch")
    years = _years(batch)
    if years:
        first = _max_id(read_by_year(spark, path)) + 1
        # Stored first, because the merge reads new rows twice to number them.
        _replace_years(materialize(merge_mart(read_by_year(spark, path, years), batch, start_id=first), "mart_merge/merged"), path, years)
    return read_by_year(spark, path)


def overwrite_range_by_year(path: str, rebuilt: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Backfill [start, end] in the mart that :func:`store_by_year` stored at ``path``,
    rewriting only the years the range covers, in one step (semantics as
    :func:`overwrite_range`)."""
    spark = rebuilt.sparkSession
    rebuilt = materialize(_typed_batch(rebuilt).where(F.col("fecha").between(start, end)), "mart_backfill/rebuilt")
    years = [str(y) for y in range(start.year, end.year + 1)]
    first = _max_id(read_by_year(spark, path)) + 1
    replaced = overwrite_range(read_by_year(spark, path, years), rebuilt, start, end, start_id=first)
    _replace_years(materialize(replaced, "mart_backfill/replaced"), path, years)
    return read_by_year(spark, path)


def _rebuilt_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    from incimart.plans.mart import emergency_mart_rows
    return emergency_mart_rows(spark, data_dir)


def append_missing_days(stored: DataFrame, batch: DataFrame, path: str) -> None:
    """Add the rows of ``batch`` whose (fecha, estado) ``stored`` lacks to the files
    at ``path``, with ids above the largest stored one.  Stored rows are not written
    again.  A batch that breaks a declared constraint is refused as a whole."""
    keys = ["fecha", "estado"]
    new = _typed_batch(batch).join(stored.select(*keys), keys, "left_anti")
    numbered = materialize(surrogate_key(new, keys, start=_max_id(stored) + 1).select(*MART_OUTPUT), "mart_append/new")
    assert_constraints(constraint_report(numbered, MART_OUTPUT, "id", {"estado": 100}))
    numbered.write.mode("append").parquet(path)


def mart_missing_days_append(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Append the day-state rows that the stored mart lacks, rebuilt from the feeds.
    The mart is then the stored files and those at ``path``, which a later run continues."""
    target = path or scratch_path(spark, "mart_additions")
    spark.createDataFrame([], MART_SCHEMA).write.mode("append").parquet(target)  # readable from the start
    whole = lambda: read_mart(spark, data_dir).select(*MART_OUTPUT).unionByName(spark.read.parquet(target))
    append_missing_days(whole(), _rebuilt_mart(spark, data_dir), target)
    return whole()


def mart_incremental_merge(spark: SparkSession, data_dir: str, path: str | None = None,
                           since: str = "2024-07-01") -> DataFrame:
    """Upsert the mart rows rebuilt from the feeds for dates from ``since``
    into the stored mart.  The mart is stored by years and only those that
    the batch touches are rewritten.  ``path`` holds a mart stored that way; without
    it, the stored mart is copied to a new folder first."""
    batch = _rebuilt_mart(spark, data_dir).where(F.col("fecha") >= since)
    target = path or scratch_path(spark, "mart_merged")
    if path is None:
        store_by_year(read_mart(spark, data_dir), target)
    return upsert_by_year(target, batch)


def mart_range_overwrite(spark: SparkSession, data_dir: str, path: str | None = None,
                         start: dt.date = dt.date(2024, 1, 1), end: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Backfill: recompute the mart for [start, end] and overwrite exactly
    that range of the mart stored by years at ``path``, rewriting only the years the
    range covers.  Without ``path``, the stored mart is copied to a new folder first."""
    target = path or scratch_path(spark, "mart_backfill")
    if path is None:
        store_by_year(read_mart(spark, data_dir), target)
    return overwrite_range_by_year(target, _rebuilt_mart(spark, data_dir), start, end)


# --------------------------------------------------------------------------
# Repair
# --------------------------------------------------------------------------

def repair_mart(mart: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every row of ``mart`` with its right values and its fate.

    ``destino`` is ``queda``, ``duplicada`` (a later load has the day and state) or
    ``cuarentena`` (no catalog state has the name).  The columns ``antes`` hold the row as it
    was.  Names differ from the catalog's only in case, accents and spaces; counts of
    repeated keys are not added up, as they are loads of the same day."""
    names = resolve_names(mart, "estado", catalog)
    known = mart.select(F.struct(*MART_OUTPUT).alias("antes"), *MART_OUTPUT).join(names, "estado", "left")
    latest = Window.partitionBy("fecha", "estado_catalogo").orderBy(F.desc("id"))
    fate = (F.when(F.col("estado_catalogo").isNull(), "cuarentena").when(F.row_number().over(latest) > 1, "duplicada").otherwise("queda"))
    return known.select("id", "fecha", F.col("estado_catalogo").alias("estado"), "total_delitos", "total_accidentes",
                        (F.col("total_delitos").cast("bigint") + F.col("total_accidentes")).alias("total_emergencias"), "antes", fate.alias("destino"))


def emergency_mart_repair(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One row for each day and catalog state, with true totals.  ``path`` gets the repaired
    mart (``mart``), the rows without a state (``cuarentena``) and every row that was
    changed or removed as it was before (``cambios``)."""
    target = path or scratch_path(spark, "mart_repaired")
    rows = materialize(repair_mart(read_mart(spark, data_dir), read_catalog(spark, data_dir)), "mart_repair/rows")
    now = F.struct(*[F.col(c).cast("int").alias(c) if c == "total_emergencias" else F.col(c) for c in MART_OUTPUT])
    rows.where("destino = 'cuarentena'").select("antes.*").write.mode("overwrite").parquet(f"{target}/cuarentena")
    (rows.where((F.col("destino") == "duplicada") | (F.col("destino") == "queda") & ~now.eqNullSafe(F.col("antes")))
     .select("destino", "antes.*").write.mode("overwrite").parquet(f"{target}/cambios"))
    rows.where("destino = 'queda'").drop("antes", "destino").write.mode("overwrite").parquet(f"{target}/mart")
    return spark.read.parquet(f"{target}/mart")
