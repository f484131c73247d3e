"""Profiles of the raw feeds' text columns, kept for each source file.

A feed's column gets a number type only if all its values are numbers, so a new file can
change the type.  The profile of a file says all that the decision needs.  Profiles add
up: a new file is profiled alone, and those of earlier files are only read as rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from incimart.functions.cleaning import MISSING_TOKENS
from incimart.plans.crimes import DECIMAL_TEXT, INTEGER_TEXT
from incimart.session import scratch_path
from incimart.sources.parts import PART, create_parts, current_parts, read_parts, replace_parts
from incimart.sources.tables import ACCIDENT_RECORDS, CASE_FILES, CRIME_REPORTS, read_table

PROFILE = ("tabla string, columna string, filas bigint, faltantes bigint, no_enteros bigint, no_decimales bigint, "
           "largo_maximo int, minimo string, maximo string")
FIELDS = tuple(c.split()[0] for c in PROFILE.split(", "))
_PROFILE = pa.schema([(c.split()[0], {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}[c.split()[1]]) for c in PROFILE.split(", ")])
FEEDS = (ACCIDENT_RECORDS, CRIME_REPORTS, CASE_FILES)
# Files that one job profiles.
FILES_AT_ONCE = 20


def _fits_bigint(text: str) -> bool:
    digits = text.lstrip("+-").lstrip("0")
    return len(digits) < 20 and int(digits or "0") < 2**63 + text.startswith("-")


def _profile_values(column: pa.Array) -> dict:
    """What a batch adds to its column's profile.  Each distinct value is looked at once."""
    values, times = pc.value_counts(column).flatten()
    missing = pc.or_(pc.is_null(values), pc.is_in(values, value_set=pa.array(MISSING_TOKENS, values.type)))
    values, times = values.filter(pc.invert(missing)), times.filter(pc.invert(missing))
    rows_with = lambda wanted: pc.sum(times.filter(wanted), min_count=0).as_py()
    length = pc.utf8_length(values)
    whole = pc.match_substring_regex(values, INTEGER_TEXT)
    long = values.filter(pc.and_(whole, pc.greater(length, 18)))
    too_long = pa.array([v for v in long.to_pylist() if not _fits_bigint(v)], values.type)
    whole = pc.and_(whole, pc.invert(pc.is_in(values, value_set=too_long)))
    ends = pc.min_max(values).as_py()
    return {"filas": len(column), "faltantes": len(column) - pc.sum(times, min_count=0).as_py(), "no_enteros": rows_with(pc.invert(whole)),
            "no_decimales": rows_with(pc.invert(pc.match_substring_regex(values, DECIMAL_TEXT))),
            "largo_maximo": pc.max(length).as_py(), "minimo": ends["min"], "maximo": ends["max"]}


def _profiler(table: str, names: list[str]):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"tabla": table, "columna": n, **_profile_values(c)} for n, c in zip(names, batch.columns)]
            yield pa.RecordBatch.from_pylist(rows, schema=_PROFILE)

    return profile


def _text_columns(rows: DataFrame) -> list[str]:
    return [f.name for f in rows.schema.fields if isinstance(f.dataType, StringType)]


def profile_batches(rows: DataFrame, table: str) -> DataFrame:
    """Profiles of the text columns of ``rows``, one for each batch that a task reads."""
    names = _text_columns(rows)
    return rows.select(*[F.col(f"`{name}`") for name in names]).mapInArrow(_profiler(table, names), PROFILE)


def _add_up(profiles: DataFrame, *keys: str) -> DataFrame:
    return profiles.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("filas", "faltantes", "no_enteros", "no_decimales")],
        F.max("largo_maximo").alias("largo_maximo"), F.min("minimo").alias("minimo"), F.max("maximo").alias("maximo"))


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """The profile of whole feeds from those of their files, with each column's type."""
    total = _add_up(profiles, "tabla", "columna")
    kind = (F.when(F.col("filas") == F.col("faltantes"), "STRING").when(F.col("no_enteros") == 0, "BIGINT")
            .when(F.col("no_decimales") == 0, "DOUBLE").otherwise("STRING"))
    return total.select("tabla", "columna", "filas", "faltantes", kind.alias("tipo"), "largo_maximo", "minimo", "maximo")


def add_profiles(spark: SparkSession, store: str, table: str, files: Iterable[str]) -> None:
    """Profile those Parquet ``files`` of a feed that ``store`` has no profile of."""
    create_parts(spark, store)
    known = current_parts(spark, store)
    new = [f for f in files if f"{table} {f}" not in known]
    for a in range(0, len(new), FILES_AT_ONCE):
        some = new[a:a + FILES_AT_ONCE]
        rows = {f"{table} {f}": spark.read.parquet(f) for f in some}
        # All files share one aggregation.  A file without rows still has a profile.
        none = spark.createDataFrame([(table, c, 0, 0, 0, 0, None, None, None, part) for part, r in rows.items() for c in _text_columns(r)],
                                     f"{PROFILE}, {PART} string").coalesce(1)
        found = [profile_batches(r, table).withColumn(PART, F.lit(part)) for part, r in rows.items()]
        replace_parts(_add_up(reduce(DataFrame.union, found, none), "tabla", "columna", PART), store, rows)


def raw_feed_column_profiles(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Missing values, type, length and range of every text column of the raw feeds.  With a
    ``store`` of earlier profiles, only files that came since are read."""
    store = store or scratch_path(spark, "column_profiles")
    for table in FEEDS:
        add_profiles(spark, store, table, read_table(spark, data_dir, table).inputFiles())
    return merge_profiles(read_parts(spark, store, PROFILE))
