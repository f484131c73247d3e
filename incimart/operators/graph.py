"""Connected components of records linked through shared keys.

Records match when they share a key (for example the same date, state and
hour, or the same long narrative).  Every member of a key's group is linked to
the group's smallest member, so a group costs one link per member, however large
it is.

Components follow by alternating two steps until nothing changes: each record
links its larger neighbours to its smallest one ("large star"), then its smaller
neighbours and itself ("small star").  The distance to the smallest record of a
component about halves each time, so a chain of n links takes some log2(n)
rounds.  Each round's links are written to the shared checkpoint folder, which
cuts the lineage: a lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incimart.session import materialize


def _with_smallest(links: DataFrame) -> DataFrame:
    """Links (u, v) with ``m``, the smallest v of each u."""
    return links.join(links.groupBy("u").agg(F.min("v").alias("m")), "u")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; the
    component is named by its smallest node.  A link of a node to itself only
    makes the node appear."""
    given = materialize(links.select(F.col(a).alias("u"), F.col(b).alias("v")).distinct(), "components/given")
    stars = materialize(given.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
                        "components/links")
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())
        small = _with_smallest(large)
        stars = materialize(small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .unionByName(small.select("u", F.col("m").alias("v"))).distinct(), "components/links")
        before, state = state, stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            break
    nodes = given.select(F.col("u").alias("node")).union(given.select("v")).distinct()
    return (nodes.join(stars.withColumnRenamed("u", "node"), "node", "left")
            .select("node", F.coalesce("v", "node").alias("component")))


def components_from_memberships(memberships: DataFrame, node: str = "node", group: str = "group",
                                group_min: str | None = None) -> DataFrame:
    """Components of records that are in the same groups: ``(node, component)``.

    ``memberships`` holds one row per (node, group).  A caller that knows each
    group's smallest member names its column in ``group_min``."""
    m = memberships.select(F.col(node).alias("a"), F.col(group).alias("g"), *([F.col(group_min).alias("b")] if group_min else []))
    if not group_min:
        m = m.join(m.groupBy("g").agg(F.min("a").alias("b")), "g")
    return connected_components(m).withColumnRenamed("node", node)
