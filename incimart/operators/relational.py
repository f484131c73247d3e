"""Relational building blocks shared by the jobs and reports.

Each helper is a thin composition of DataFrame operations that keeps the
work inside Spark's optimiser: aggregations are hash aggregates with a partial
(map-side) step, so a key holding a large share of the rows is pre-aggregated
on every executor before the shuffle; top-k uses ``orderBy().limit()`` which
plans as a bounded ``TakeOrderedAndProject`` rather than a full sort; ranks per
group are taken over already-aggregated rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incimart.session import materialize

def catalog_lookup(df: DataFrame, key: str | Column, catalog: DataFrame, catalog_key: str = "code",
                   value: str = "estado", out: str = "estado") -> DataFrame:
    """Add ``out``: the catalog's ``value`` for ``df[key]`` (null when the key
    is unknown).  Spark broadcasts a catalog below its size threshold; then
    the lookup adds no shuffle of ``df``."""
    dim = catalog.select(F.col(catalog_key).alias("_lk"), F.col(value).alias("_lv"))
    key_col = F.col(key) if isinstance(key, str) else key
    return df.join(dim, key_col == dim["_lk"], "left").drop("_lk").withColumnRenamed("_lv", out)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Discard rows with a null in any key column."""
    return df.dropna(subset=list(keys))


def count_by(df: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """Row count per key combination; rows with a null key are left out."""
    return drop_null_keys(df, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def sum_by_key(df: DataFrame, keys: Sequence[str | Column],
               measures: Mapping[str, str]) -> DataFrame:
    """``SUM`` of several columns per group; ``measures`` maps output alias
    to input column.  Sums are returned as BIGINT."""
    aggs = [F.sum(F.col(src)).cast("bigint").alias(alias) for alias, src in measures.items()]
    return df.groupBy(*keys).agg(*aggs)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a bounded top-k)."""
    return df.orderBy(*order).limit(k)


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                k: int | None, rank_col: str = "rango") -> DataFrame:
    """Number rows 1, 2, ... inside each group and keep the first ``k``.

    Meant for already-aggregated input (one row per group member), so a
    window partition holds the members of one group, not raw rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= k)
    return ranked


def distribution_stats(df: DataFrame, group: Sequence[str], value: str,
                       percents: Mapping[str, int], extra: Mapping[str, object] | None = None) -> DataFrame:
    """Count ``n``, mean ``mean``, maximum ``max`` and exact nearest-rank
    percentiles of ``value`` per group, all from one table of counts per
    (group, value) - so the input is scanned and shuffled once, and no group
    is ever gathered whole.  ``extra`` maps an output name to a function of
    (value column, count column) giving a further aggregate, for example the
    number of values above a threshold.  Null values are ignored.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n")))
    running = Window.partitionBy(*group).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = (counts.withColumn("_cum", F.sum("_n").over(running))
           .withColumn("_tot", F.sum("_n").over(Window.partitionBy(*group))))
    v, n = F.col(value), F.col("_n")
    aggs = [F.sum(n).alias("n"), (F.sum(v * n) / F.sum(n)).alias("mean"), F.max(v).alias("max")]
    aggs += [F.min(F.when(F.col("_cum") * 100 >= F.col("_tot") * p, v)).alias(alias)
             for alias, p in percents.items()]
    aggs += [fn(v, n).alias(alias) for alias, fn in (extra or {}).items()]
    return cum.groupBy(*group).agg(*aggs)


def fixed_rows(df: DataFrame, key: str, values: Sequence[str], measure: str,
               fill: int = 0) -> DataFrame:
    """Give a report exactly one row per listed key value, filling absent
    values with ``fill``.  ``df`` holds ``(key, measure)`` rows."""
    spark = df.sparkSession
    keys = spark.createDataFrame([(v, i) for i, v in enumerate(values)], f"{key} string, _ord int")
    return (keys.join(df, key, "left")
            .select(key, F.coalesce(F.col(measure), F.lit(fill)).cast("bigint").alias(measure), "_ord")
            .orderBy("_ord").drop("_ord"))


def duplicate_groups(rows: DataFrame, columns: Sequence[str], out: str = "copias") -> DataFrame:
    """Groups of two or more identical rows (all ``columns`` equal, nulls
    equal) with their number of copies.

    Two phases keep the wide shuffle small: a 64-bit hash of every row is
    counted first (16 bytes per row cross the network), and only rows whose
    hash repeats are grouped exactly on all columns.  Hash collisions only add
    candidates, so the result is exact.  The candidate hashes are
    stored, so Spark chooses the join by their size.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in columns])
    candidates = materialize(
        rows.select(row_hash.alias("_h")).groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2).select("_h"),
        "duplicates/candidate_hashes")
    suspects = rows.withColumn("_h", row_hash).join(candidates, "_h", "left_semi").drop("_h")
    return (suspects.groupBy(*columns).agg(F.count(F.lit(1)).alias(out))
            .where(F.col(out) >= 2))


def distinct_rows(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The distinct rows of ``rows`` (all ``columns`` equal, nulls equal)
    without shuffling the rows that have no copy.

    Rows whose 64-bit hash is unique cannot have an identical copy, so they
    pass straight through (an anti-join against the stored repeated hashes);
    only rows whose hash repeats are de-duplicated exactly.
    """
    cols = list(columns or rows.columns)
    row_hash = F.xxhash64(*[F.col(c) for c in cols])
    candidates = materialize(
        rows.select(row_hash.alias("_h")).groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2).select("_h"),
        "distinct/candidate_hashes")
    hashed = rows.select(*cols).withColumn("_h", row_hash)
    unique = hashed.join(candidates, "_h", "left_anti").drop("_h")
    repeated = hashed.join(candidates, "_h", "left_semi").drop("_h").distinct()
    return unique.unionByName(repeated)
