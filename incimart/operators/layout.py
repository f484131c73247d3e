"""File layouts that let filters skip most of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 10


def interleaved(places: Sequence[Column], bits: int = BITS) -> Column:
    """One number from the bits of several, taken in turn from the highest on.  Rows close in
    it are close in each of them."""
    n = len(places)
    picked = [F.shiftleft(F.shiftright(p, bit).bitwiseAND(1), bit * n + n - 1 - k) for k, p in enumerate(places) for bit in range(bits)]
    total = picked[0]
    for bit in picked[1:]:
        total = total.bitwiseOR(bit)
    return total


def write_interleaved(df: DataFrame, path: str, columns: Sequence[str], files: int | None = None) -> None:
    """Write ``df`` as Parquet so that a filter on any one of ``columns`` reads few row groups.

    Each column's values get places from 0 to 2**BITS - 1 by their order and share of the rows,
    and rows are sorted by the interleaved bits of their places.  Bloom filters let
    equality filters skip row groups whose range holds other values.  Meant for columns
    with few distinct values, such as states and days: one task orders these."""
    placed, taken = df, []
    for k, c in enumerate(columns):
        counts = df.groupBy(c).agg(F.count(F.lit(1)).alias("n"))
        before = F.coalesce(F.sum("n").over(Window.orderBy(c).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        share = F.floor(before * (1 << BITS) / F.sum("n").over(Window.partitionBy()))
        places = counts.select(F.col(c).alias(f"value_{k}"), share.cast("bigint").alias(f"place_{k}"))
        placed = placed.join(places, F.col(c).eqNullSafe(F.col(f"value_{k}"))).drop(f"value_{k}")
        taken.append(f"place_{k}")
    ordered = placed.withColumn("interleaved", interleaved([F.col(p) for p in taken])).drop(*taken)
    ordered = ordered.repartitionByRange(*([files] if files else []), "interleaved").sortWithinPartitions("interleaved")
    writer = ordered.drop("interleaved").write.mode("overwrite")
    for c in columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", True)
    writer.parquet(path)
