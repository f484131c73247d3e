"""File layout, numbering and key checks that hold for large tables."""

from __future__ import annotations

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from incimart.operators.constraints import LoadRejected, stored_keys
from incimart.operators.keys import surrogate_key
from incimart.operators.layout import write_interleaved
from incimart.plans.maintenance import append_numbered_rows, load_mart_table


def _groups_with(path, column, value):
    """Row groups whose value range holds ``value``, and all row groups."""
    ranges = []
    for file in glob.glob(f"{path}/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        at = meta.schema.names.index(column)
        ranges += [meta.row_group(g).column(at).statistics for g in range(meta.num_row_groups)]
    return sum(r.min <= value <= r.max for r in ranges), len(ranges)


def test_either_column_alone_skips_most_row_groups(spark, tmp_path):
    path = str(tmp_path / "t")
    days = spark.range(32 * 512).select(F.format_string("Estado %02d", F.col("id") % 32).alias("estado"),
                                        F.date_add(F.lit(dt.date(2023, 1, 1)), (F.col("id") / 32).cast("int")).alias("fecha"), "id")
    days = days.union(days.limit(1).select(F.lit(None), F.lit(None), "id"))
    write_interleaved(days, path, ["estado", "fecha"], files=64)
    back = spark.read.parquet(path)
    assert back.columns == days.columns and sorted(map(str, back.collect())) == sorted(map(str, days.collect()))
    for column, value in (("estado", "Estado 17"), ("fecha", dt.date(2023, 8, 1))):
        met, total = _groups_with(path, column, value)
        assert total >= 60 and met <= total / 3


def test_rows_of_one_date_are_numbered_in_order(spark):
    rows = spark.range(20_000).select(F.lit("2024-01-01").alias("fecha"), F.xxhash64("id").alias("v"), F.when(F.col("id") % 7 == 0, None).otherwise("x").alias("estado"))
    got = surrogate_key(rows, ["fecha", "estado", "v"], start=5)
    numbered = got.orderBy("id").collect()
    assert [r.id for r in numbered] == list(range(5, 20_005))
    order = [(r.estado or "", r.v) for r in numbered]
    assert order == sorted(order)
    assert surrogate_key(rows.limit(0), ["fecha"]).count() == 0


def test_known_ids_are_refused_without_moving_the_table(spark, tmp_path):
    path = str(tmp_path / "mart")
    schema = "fecha string, estado string"
    load_mart_table(spark.createDataFrame([("2024-01-01", "A"), ("2024-01-02", "A")], schema), path)
    new = lambda *ids: spark.createDataFrame([(i, "2024-01-03", "B") for i in ids], f"id long, {schema}")
    for ids, broken in (((2, 7), 1), ((8, 8), 2)):
        with pytest.raises(LoadRejected) as err:
            append_numbered_rows(new(*ids), path)
        assert err.value.violations == {"primary_key_id": broken}
    assert sorted(r.id for r in append_numbered_rows(new(7, 9), path).collect()) == [1, 2, 7, 9]
    suspects = stored_keys(new(7), spark.read.parquet(path), "id")
    plan = suspects._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
