"""One CSV file with quoted line breaks gives the same rows whatever its splits."""

from __future__ import annotations

import csv
import random

import pytest

from incimart.sources.csv_io import read_csv_text

HEADER = [" id", "Text", "last\t"]


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def _write(path, rows, end="\n", bom=""):
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write(bom)
        csv.writer(f, lineterminator=end).writerows([HEADER, *rows])


def _rows(n, seed=1):
    """Made-up values with quotes, commas, line breaks and a few very long texts."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["é", "a b", '"', '""', ",", "\n", "\n\n", " x ", "\r\n", "日本", "'"])
    return [[str(i), "".join(word() for _ in range(rng.choice([0, 1, 5, 9] * 9 + [900]))), rng.choice(["", "z", "\n"])] for i in range(n)]


@pytest.mark.parametrize("end,bom", [("\n", ""), ("\r\n", ""), ("\n", "﻿")])
def test_rows_match_a_plain_reader(spark, tmp_path, small_splits, end, bom):
    first, second = _rows(400), _rows(50, 2)
    (tmp_path / "in").mkdir()
    _write(tmp_path / "in/a.csv", first, end, bom)
    _write(tmp_path / "in/b.csv", second, end, bom)
    df = read_csv_text(spark, str(tmp_path / "in"), multiline=True, lower_headers=True)
    assert df.columns == ["id", "text", "last"]
    assert df.rdd.getNumPartitions() > 10
    assert sorted(tuple(v or "" for v in r) for r in df.collect()) == sorted(tuple(r) for r in first + second)


def test_short_rows_blank_lines_and_empty_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text('x,y\n1\n\n"2\n",3,4\n')
    (tmp_path / "b.csv").write_text("x,y\n")
    rows = read_csv_text(spark, str(tmp_path), multiline=True).collect()
    assert sorted(tuple(r) for r in rows) == [("1", None), ("2\n", "3")]


def test_other_header_and_odd_quotes_fail(spark, tmp_path):
    for name, text in {"a": "x,y\n1,2\n", "b": "y,x\n1,2\n", "c": 'x,y\n1,"2\n'}.items():
        (tmp_path / f"{name}.csv").write_text(text)
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_text(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")], multiline=True).collect()
    with pytest.raises(ValueError, match="odd number of quotes"):
        read_csv_text(spark, str(tmp_path / "c.csv"), multiline=True)
