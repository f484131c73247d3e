"""Dense surrogate keys (1..n in a stated order) without a global sort into
one partition.

Rows are dealt to tasks by ranges of all ordering columns and numbered there.  The
tasks' row counts form a small table whose running sum gives each its first number.
So rows that share the first columns, such as the same date, are numbered by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incimart.session import materialize

# Spark's generated ids hold the task in the upper bits and the row in it in these lower ones.
ROW_BITS = 33


def surrogate_key(df: DataFrame, order_by: Sequence[str], out: str = "id", start: int = 1) -> DataFrame:
    """Add ``out`` = start, start + 1, ... following ``order_by`` (ascending,
    nulls first).  Rows equal in every ordering column get consecutive ids in
    an unspecified order."""
    place, task = f"{out}_place", f"{out}_task"
    placed = materialize(df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
                         .withColumn(place, F.monotonically_increasing_id()), "surrogate_key/placed")
    placed = placed.withColumn(task, F.shiftright(place, ROW_BITS))
    before = Window.orderBy(task).rowsBetween(Window.unboundedPreceding, -1)  # one row for each task
    firsts = placed.groupBy(task).agg(F.count(F.lit(1)).alias("n")).select(task, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    number = F.col("first") + F.col(place).bitwiseAND((1 << ROW_BITS) - 1) + start
    return placed.join(firsts, task).select(*df.columns, number.cast("bigint").alias(out))
