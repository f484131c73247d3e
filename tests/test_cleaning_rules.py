"""Cleaning rules against plain-Python statements of the same rules, on
generated text in every accepted form and many near misses."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from incimart.functions.cleaning import (
    clean_int_code, date_from_parts, is_iso_date_text, parse_flexible_date,
)

digits = st.text(alphabet="0123456789", min_size=1, max_size=5)
pad = st.sampled_from(["", " ", "  ", "\t"])


@st.composite
def date_texts(draw):
    y, m, d = draw(st.integers(1990, 2030)), draw(st.integers(0, 13)), draw(st.integers(0, 32))
    form = draw(st.sampled_from(["iso", "dmy", "iso_time", "junk", "short"]))
    text = {"iso": f"{y:04d}-{m:02d}-{d:02d}", "dmy": f"{d:02d}/{m:02d}/{y:04d}",
            "iso_time": f"{y:04d}-{m:02d}-{d:02d} {draw(st.integers(0, 23)):02d}:00:00",
            "junk": draw(st.text(max_size=12)), "short": f"{y}-{m}-{d}"}[form]
    return draw(pad) + text + draw(pad)


def python_flexible(text):
    s = text.strip(" ")
    for pattern, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{2}/\d{2}/\d{4}", "%d/%m/%Y"),
                         (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S")):
        if re.fullmatch(pattern, s, flags=re.ASCII):
            try:
                return dt.datetime.strptime(s, fmt).date()
            except ValueError:
                return None
    return None


def python_code(text):
    s = text.replace("\t", "").strip(" ")
    return int(s) if re.fullmatch(r"[0-9]+", s) and int(s) < 2 ** 63 else None


@settings(max_examples=5, deadline=None)
@given(st.lists(date_texts(), min_size=50, max_size=150))
def test_flexible_dates(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.t, r.d, r.iso) for r in df.select("t", parse_flexible_date("t").alias("d"),
                                                is_iso_date_text("t").alias("iso")).collect()]
    for t, d, iso in got:
        assert d == python_flexible(t), t
        assert iso == (re.fullmatch(r"\d{4}-\d{2}-\d{2}", t, flags=re.ASCII) is not None
                       and python_flexible(t) is not None), t


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(pad, digits, st.sampled_from(["", "\t", "x"]), pad).map("".join), min_size=50, max_size=150))
def test_codes(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", clean_int_code("t").alias("c")).collect():
        assert r.c == python_code(r.t), repr(r.t)


def test_impossible_dates_are_null(spark):
    rows = [(2024, 3, 0), (2024, 3, 32), (2024, 13, 1), (2023, 2, 29), (2024, 2, 29), (None, 1, 1)]
    df = spark.createDataFrame(rows, "y int, m int, d int")
    got = [r[0] for r in df.select(date_from_parts(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert got == [None, None, None, None, dt.date(2024, 2, 29), None]
