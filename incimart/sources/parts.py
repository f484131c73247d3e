"""Stored tables made of parts that are replaced without touching the others.

New parts are written to a folder of their own.  Then a single small file notes where
every part now lies, and only this file makes them current.  So readers see all changes
of a write or none, and a write that is cut short changes nothing.  Earlier files stay, so
running reads can end; who owns the table decides when to delete them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "part"
_NOTES = "version bigint, part string, folder string"


def _notes(spark: SparkSession, path: str) -> DataFrame:
    # Appending no rows makes the folder readable from the start.
    return spark.read.schema(_NOTES).parquet(f"{path}/notes")


def current_parts(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of each current part: one entry for each part, however large it is."""
    latest = _notes(spark, path).groupBy("part").agg(F.max(F.struct("version", "folder")).alias("last"))
    return {r.part: r.folder for r in latest.select("part", "last.folder").collect() if r.folder}


def create_parts(spark: SparkSession, path: str) -> None:
    """Make an empty table at ``path``, or leave the one there as it is."""
    spark.createDataFrame([], _NOTES).write.mode("append").parquet(f"{path}/notes")


def replace_parts(rows: DataFrame, path: str, parts: Iterable[str]) -> None:
    """Replace the named ``parts`` by ``rows``, whose text column ``part`` says where each
    belongs.  A named part without rows becomes empty."""
    spark = rows.sparkSession
    version = (_notes(spark, path).agg(F.max("version")).first()[0] or 0) + 1
    folder = uuid.uuid4().hex
    rows.write.partitionBy(PART).parquet(f"{path}/files/folder={folder}")
    noted = spark.createDataFrame([(version, part, folder) for part in parts], _NOTES)
    noted.coalesce(1).write.mode("append").parquet(f"{path}/notes")


def read_parts(spark: SparkSession, path: str, schema: str, parts: Iterable[str] | None = None) -> DataFrame:
    """The current rows of all parts, or of the named ones, with the column ``part``.
    Only files of these parts are listed and read."""
    current = current_parts(spark, path)
    wanted = [f"{folder}/{part}" for part, folder in current.items() if parts is None or part in set(parts)]
    if not wanted:
        return spark.createDataFrame([], f"{schema}, {PART} string")
    folders = sorted({f"{path}/files/folder={w.split('/')[0]}" for w in wanted})
    table = spark.read.schema(f"{schema}, folder string, {PART} string").option("basePath", f"{path}/files").parquet(*folders)
    return table.where(F.concat_ws("/", "folder", PART).isin(wanted)).drop("folder")
