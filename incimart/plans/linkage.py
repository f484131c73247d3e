"""Linking crime reports that describe the same incident.

Two current reports match when they share a non-null (date, resolved state,
hour) or the same non-null narrative of at least twenty words.  Matches are
closed transitively: groups are the connected components of the match
graph, computed without materialising pairs (see
:mod:`incimart.operators.graph`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incimart.operators.graph import components_from_memberships
from incimart.plans.crimes import CONFORMED_SOURCE_COLUMNS, conform_reports, latest_versions
from incimart.session import materialize
from incimart.sources.tables import read_catalog, read_crimes

MIN_NARRATIVE_WORDS = 20


def _groups(reports: DataFrame, key_cols: list[str], tag: int) -> DataFrame:
    """Membership rows (node, group) for every key shared by two or more
    reports; a group is named by its smallest member id (times two, plus a
    tag telling the kinds of key apart)."""
    keyed = reports.select("id_reporte", *key_cols).dropna(subset=key_cols)
    sizes = keyed.groupBy(*key_cols).agg(F.min("id_reporte").alias("_gid"), F.count(F.lit(1)).alias("_n"))
    shared = sizes.where(F.col("_n") >= 2).select(*key_cols, (F.col("_gid") * 2 + tag).alias("group"),
                                                  F.col("_gid").alias("group_min"))
    return keyed.join(shared, key_cols).select(F.col("id_reporte").alias("node"), "group", "group_min")


def link_reports(crimes: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(id_reporte, grupo, tamano)`` for every report in a group of two or
    more linked reports; ``grupo`` is the smallest id of the group."""
    keep = ("hora", "descripcion")
    latest = latest_versions(crimes, columns=CONFORMED_SOURCE_COLUMNS + keep, singles_pass_through=True)
    conformed = conform_reports(latest, catalog, keep=keep, spellings=crimes)
    words = F.regexp_count("descripcion", F.lit(r"\S+"))
    # Materialised once: both kinds of key read these rows twice each.
    reports = materialize(conformed.select(
        "id_reporte", "fecha", "estado", "hora",
        # The hash stands for the long text wherever rows are grouped and joined.
        F.when(F.col("descripcion").isNotNull() & (words >= MIN_NARRATIVE_WORDS), F.unhex(F.sha2("descripcion", 256)))
        .alias("narrativa")), "linkage/reports")
    memberships = _groups(reports, ["fecha", "estado", "hora"], 0).unionByName(
        _groups(reports, ["narrativa"], 1))
    comps = components_from_memberships(memberships, group_min="group_min")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("tamano"))
    return (comps.join(sizes, "component")
            .select(F.col("node").alias("id_reporte"), F.col("component").alias("grupo"), "tamano"))


def crime_report_linkage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link crime reports describing the same incident into groups."""
    return link_reports(read_crimes(spark, data_dir), read_catalog(spark, data_dir))
