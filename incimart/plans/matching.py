"""Pairing own crime reports with the external case files of the same offences.

Pairs are kept from the closest in time on, each report and file at most once.  A
report and a file that are each other's closest can be kept at once, whatever else is
paired, so every round keeps all such pairs and goes on with the rest.  The closest
partner comes from the neighbours in order of time; no list of possible pairs is made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incimart.functions.cleaning import parse_flexible_date
from incimart.functions.names import fold_name
from incimart.plans.cases import borough
from incimart.plans.crimes import conformed_reports
from incimart.plans.incidents import CLOCK
from incimart.session import materialize
from incimart.sources.tables import read_case_files, read_catalog, read_table

FULL_CLOCK = r"^([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
PLACE = ("alcaldia", "fecha", "tipo")


def seconds_of_day(column: str, pattern: str, parts: int) -> Column:
    """Time of day in seconds; null if it can't be read or is out of range."""
    part = [F.regexp_extract(F.trim(column), pattern, k + 1).try_cast("int") if k < parts else F.lit(0) for k in range(3)]
    return F.when(part[0].between(0, 23) & part[1].between(0, 59) & part[2].between(0, 59), part[0] * 3600 + part[1] * 60 + part[2])


def _closest(rows: DataFrame) -> DataFrame:
    """Each report's and file's closest partner: ``propio, id, best (segundos, id)``."""
    seen = lambda own: F.when(F.col("propio") == own, F.struct("t", "id"))
    sides = []
    # Looking back, files of the same second come before reports; looking ahead, after them.
    for time, first in ((F.col("t").asc(), F.col("propio").asc()), (F.col("t").desc(), F.col("propio").desc())):
        past = Window.partitionBy(*PLACE).orderBy(time, first, F.col("id").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        sides.append(F.when(F.col("propio"), F.last(seen(False), ignorenulls=True).over(past))
                     .otherwise(F.last(seen(True), ignorenulls=True).over(past)))
    near = rows.select("propio", "id", "t", *[s.alias(f"s{k}") for k, s in enumerate(sides)])
    option = lambda s: F.when(F.col(s).isNotNull(), F.struct(F.abs(F.col("t") - F.col(f"{s}.t")).alias("segundos"), F.col(f"{s}.id").alias("id")))
    return (near.select("propio", "id", F.array_min(F.array(option("s0"), option("s1"))).alias("best"))
            .where(F.col("best").isNotNull()).groupBy("propio", "id").agg(F.min("best").alias("best")))


def closest_pairs(reports: DataFrame, files: DataFrame) -> DataFrame:
    """Pairs ``id_reporte, id_carpeta, segundos`` in order of ``segundos``, then ids, each id at most once.

    Both sides have ``alcaldia, fecha, tipo`` (all must be equal), ``t`` and their id.  A
    file that fits several kinds has a row for each."""
    rows = materialize(reports.select(F.lit(True).alias("propio"), F.col("id_reporte").alias("id"), *PLACE, "t")
                       .unionByName(files.select(F.lit(False).alias("propio"), F.col("id_carpeta").alias("id"), *PLACE, "t")).distinct(),
                       "matching/rows")
    found = []
    while True:
        closest = materialize(_closest(rows), "matching/closest")
        own = closest.where("propio").select(F.col("id").alias("id_reporte"), F.col("best.id").alias("id_carpeta"), "best.segundos")
        other = closest.where("NOT propio").select(F.col("best.id").alias("id_reporte"), F.col("id").alias("id_carpeta"))
        pairs = materialize(own.join(other, ["id_reporte", "id_carpeta"]), "matching/pairs")
        found.append(pairs)
        if pairs.isEmpty():
            break
        paired = pairs.select(F.lit(True).alias("propio"), F.col("id_reporte").alias("id")).unionByName(
            pairs.select(F.lit(False).alias("propio"), F.col("id_carpeta").alias("id")))
        # Whoever has no partner left now will not get one later.
        left = closest.select("propio", "id").join(paired, ["propio", "id"], "left_anti")
        rows = materialize(rows.join(left, ["propio", "id"], "left_semi"), "matching/rows")
    out = found[0]
    for pairs in found[1:]:
        out = out.unionByName(pairs)
    return out


def _folded(rows: DataFrame) -> DataFrame:
    """The different offence names with their folded form."""
    return rows.select("delito").distinct().withColumn("tipo", fold_name("delito")).where(F.length("tipo") > 0)


def own_case_file_matches(spark: SparkSession, data_dir: str, city_code: int = 9) -> DataFrame:
    """Own reports of the city with code ``city_code`` paired with its case files of the same
    borough, day and kind of offence.  A report's kind is the beginning of the file's."""
    city = read_catalog(spark, data_dir).where(F.col("code") == city_code).select("estado")
    own = (conformed_reports(spark, data_dir, keep=("municipio", "hora")).join(city, "estado", "left_semi")
           .join(read_table(spark, data_dir, "capital_boroughs"), "municipio")
           .select("id_reporte", borough("alcaldia").alias("alcaldia"), "fecha", "delito", seconds_of_day("hora", CLOCK, 2).alias("t")))
    own = materialize(own.dropna(), "matching/own")
    files = read_case_files(spark, data_dir).select(
        "id_carpeta", borough().alias("alcaldia"), parse_flexible_date("fecha_hecho").alias("fecha"), "delito",
        seconds_of_day("hora_hecho", FULL_CLOCK, 3).alias("t")).dropna()
    kinds = _folded(own)
    beginnings = F.transform(F.sequence(F.lit(1), F.length("tipo")), lambda n: F.substring(F.col("tipo"), F.lit(1), n))
    fits = _folded(files).select("delito", F.explode(beginnings).alias("tipo")).join(kinds.select("tipo").distinct(), "tipo", "left_semi")
    reports = own.join(kinds, "delito")
    pairs = closest_pairs(reports, files.join(fits, "delito"))
    return pairs.join(reports, "id_reporte").select("id_reporte", "id_carpeta", "alcaldia", "fecha", F.col("segundos").cast("bigint").alias("segundos"))
