"""A mart kept up by source files equals the mart built from all valid files."""

from __future__ import annotations

import pytest

from incimart.plans.mart import build_mart
from incimart.plans.source_files import deliver_source_files, stored_mart
from incimart.sources.parts import create_parts, current_parts, read_parts, replace_parts


@pytest.fixture
def catalog(spark):
    return spark.createDataFrame([(1, "Norte"), (2, "Sur")], "code long, estado string")


def _crimes(spark, *rows):
    return spark.createDataFrame(list(rows), "fecha string, estado string")


def _accidents(spark, *days, code="1"):
    return spark.createDataFrame([(code, "2024", "1", str(d)) for d in days], "ID_ENTIDAD string, ANIO string, MES string, ID_DIA string")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_new_and_corrected_files(spark, catalog, tmp_path):
    day = "2024-01-0{}".format
    first = _crimes(spark, (day(1), "Norte"), (day(2), "Norte"), (None, "Norte"), (day(2), "sur"))
    second, third = _crimes(spark, (day(1), "Norte")), _crimes(spark, (day(3), "Norte"))
    old, new = _accidents(spark, 1, 1, 2, 99), _accidents(spark, 1, 3)
    store = str(tmp_path / "store")
    assert _rows(deliver_source_files(catalog, store, {"a": first}, {"2024": old})) == _rows(build_mart(first, old, catalog))
    got = _rows(deliver_source_files(catalog, store, {"b": second, "c": third}, {"2024": new}))
    assert got == _rows(build_mart(first.union(second).union(third), new, catalog)) == [(day(1), "Norte", 2, 1, 3), (day(3), "Norte", 1, 1, 2)]
    # The same file again changes nothing; an empty one takes its counts away; nothing new keeps the mart.
    assert _rows(deliver_source_files(catalog, store, {"b": second})) == got
    assert _rows(deliver_source_files(catalog, store, {"c": third.limit(0)})) == got[:1]
    assert _rows(deliver_source_files(catalog, store)) == got[:1] == _rows(stored_mart(spark, store))


def test_unchanged_files_are_not_read(spark, catalog, tmp_path):
    crimes = _crimes(spark, ("2024-01-01", "Norte"))
    crimes.write.parquet(str(tmp_path / "a"))
    store = str(tmp_path / "store")
    deliver_source_files(catalog, store, {"a": spark.read.parquet(str(tmp_path / "a"))}, {"x": _accidents(spark, 1)})
    (tmp_path / "a").rename(tmp_path / "moved")
    assert _rows(deliver_source_files(catalog, store, {"b": crimes})) == [("2024-01-01", "Norte", 2, 1, 3)]


def test_parts_change_in_one_step(spark, tmp_path):
    path = str(tmp_path / "t")
    frame = lambda *rows: spark.createDataFrame(list(rows), "n long, part string")
    read = lambda parts=None: _rows(read_parts(spark, path, "n long", parts))
    create_parts(spark, path)
    assert read() == [] and current_parts(spark, path) == {}
    replace_parts(frame((1, "2024-01"), (2, "07"), (3, "a b/c=%")), path, ["2024-01", "07", "a b/c=%"])
    create_parts(spark, path)
    assert read() == [(1, "2024-01"), (2, "07"), (3, "a b/c=%")] and read(["07"]) == [(2, "07")]
    # Written but not noted: a write that was cut short.
    frame((9, "07")).write.partitionBy("part").parquet(f"{path}/files/folder=unfinished")
    assert read(["07"]) == [(2, "07")]
    replace_parts(frame((4, "07"), (5, "new")), path, ["07", "2024-01", "new"])
    assert read() == [(3, "a b/c=%"), (4, "07"), (5, "new")]
