"""Reading raw CSV feeds and publishing CSV files.

Feeds are read as text first - every column a string, names taken from the
header, no type inference - because inference silently changes values (a
tab-prefixed code becomes a double, ``07`` loses its zero).  Typing is then
an explicit, checked step (:func:`cast_columns`).

Whitespace is preserved on read and write (Spark's CSV writer trims values
unless told not to), quotes inside values are doubled, and empty fields come
back as null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from incimart.sources.csv_records import read_csv_records

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"


class HeaderCollision(ValueError):
    """Two header names became equal after normalisation."""


def normalize_headers(df: DataFrame, lower: bool = False) -> DataFrame:
    """Strip surrounding white space (tabs included) from column names and
    optionally lower-case them; raise :class:`HeaderCollision` when two names
    become equal."""
    names = [c.strip() for c in df.columns]
    if lower:
        names = [n.lower() for n in names]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise HeaderCollision(f"columns {seen[new]!r} and {original!r} both become {new!r}")
        seen[new] = original
    return df.toDF(*names)


def empty_to_null(df: DataFrame) -> DataFrame:
    """Turn empty-string values of text columns into null."""
    return df.select(*[
        F.when(F.col(f"`{f.name}`") != "", F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields])


def read_csv_text(spark: SparkSession, path: str | Sequence[str], encoding: str = UTF8,
                  multiline: bool = False, lower_headers: bool = False) -> DataFrame:
    """Read a CSV feed with a header line as all-text columns.

    ``multiline`` allows quoted fields with line breaks.  Such files are read by many
    tasks if they are UTF-8, otherwise by one task each.  All files need the same
    header: one with other columns, or in another order, fails the read.
    """
    options = {"escape": '"', "multiLine": str(multiline).lower(), "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}
    reader = spark.read.options(**options).option("encoding", encoding)
    header = reader.csv(path).first() if multiline and encoding == UTF8 else None
    df = reader.option("header", True).option("enforceSchema", False).csv(path)
    if header is not None:
        schema = StructType([StructField(c, StringType()) for c in df.columns])
        records = read_csv_records(spark, path, [c or "" for c in header])
        df = records.select(F.from_csv("text", schema.toDDL(), options).alias("row")).select("row.*")
    return empty_to_null(normalize_headers(df, lower=lower_headers))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast named text columns to SQL types; the other columns are kept.

    Casts are ``try_cast``: a value that does not parse becomes null rather
    than failing the whole load.
    """
    missing = [c for c in types if c not in df.columns]
    if missing:
        raise ValueError(f"feed lacks columns {missing}")
    return df.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c)
                       for c in df.columns])


def write_csv(df: DataFrame, path: str, encoding: str = UTF8, single_file: bool = False,
              sort_by: Sequence[str] | None = None) -> None:
    """Publish ``df`` as CSV with a header line, replacing earlier output.

    Values are written unchanged: no trimming, quotes doubled, dates as
    ``YYYY-MM-DD``.  ``single_file`` writes one file, sorted by ``sort_by``
    when given (one task writes it, so use it for small outputs only).
    """
    out = df
    if single_file:
        if sort_by:
            out = out.orderBy(*sort_by)
        out = out.coalesce(1)
    (out.write.mode("overwrite")
     .option("header", True)
     .option("encoding", encoding)
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
     .csv(path))


def read_csv_typed(spark: SparkSession, path: str, schema: str, encoding: str = UTF8,
                   multiline: bool = False) -> DataFrame:
    """Read CSV files written by :func:`write_csv` back with a known schema."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("encoding", encoding)
            .option("multiLine", multiline)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .option("mode", "FAILFAST")
            .csv(path))
