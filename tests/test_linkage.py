"""Report linkage equals a brute-force union-find over all matching pairs."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from incimart.functions.names import fold_text
from incimart.operators.graph import components_from_memberships
from incimart.plans import crimes, linkage


def _brute_force(spark, data_dir):
    latest = crimes.latest_versions(spark.read.parquet(f"{data_dir}/crime_reports.parquet"))
    catalog = {fold_text(r.estado): r.estado
               for r in spark.read.parquet(f"{data_dir}/state_catalog.parquet").collect()}
    conformed = {r.id_reporte: r for r in crimes.conform_reports(
        latest, spark.read.parquet(f"{data_dir}/state_catalog.parquet"),
        keep=("hora", "descripcion")).collect()}
    parent = {i: i for i in conformed}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key: dict = {}
    for i, r in conformed.items():
        if r.fecha is not None and r.estado is not None and r.hora is not None:
            by_key.setdefault(("k", r.fecha, r.estado, r.hora), []).append(i)
        if r.descripcion is not None and len(r.descripcion.split()) >= 20:
            by_key.setdefault(("d", r.descripcion), []).append(i)
    for members in by_key.values():
        for a, b in itertools.combinations(members, 2):
            union(a, b)
    comps: dict = {}
    for i in conformed:
        comps.setdefault(find(i), []).append(i)
    assert catalog
    return {(i, min(m), len(m)) for m in comps.values() if len(m) >= 2 for i in m}


def test_linkage_matches_union_find(spark, sf001):
    got = {tuple(r) for r in linkage.crime_report_linkage_components(spark, sf001).collect()}
    assert got == _brute_force(spark, sf001)
    assert got, "the feed has linked reports"


def test_components_follow_chains(spark):
    # a-b share group 1, b-c share group 2, d-e share group 3, f alone in 4
    rows = [(1, 10), (2, 10), (2, 20), (3, 20), (7, 30), (5, 30), (9, 40)]
    m = spark.createDataFrame(rows, "node long, group long")
    got = {tuple(r) for r in components_from_memberships(m).collect()}
    assert got == {(1, 1), (2, 1), (3, 1), (7, 5), (5, 5), (9, 9)}


def test_long_chain_converges(spark):
    # a path 0-1-2-...-300 written as consecutive shared groups
    rows = [(i, g) for g in range(300) for i in (g, g + 1)]
    m = spark.createDataFrame(rows, "node long, group long")
    labels = components_from_memberships(m).agg(F.max("component"), F.count("*")).first()
    assert tuple(labels) == (0, 301)
