"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("state_catalog", "emergency_mart", "accident_records", "crime_reports", "case_files")


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    types = [str(d[1]) for d in cur.description]
    rows = cur.fetchall()
    duckdb_rows.types = types
    return cols, rows


# Spark simple type name -> DuckDB type names it may come back as.
SAME_TYPE = {
    "bigint": {"BIGINT", "HUGEINT"}, "int": {"INTEGER"}, "double": {"DOUBLE", "FLOAT"},
    "string": {"VARCHAR"}, "date": {"DATE"}, "timestamp_ntz": {"TIMESTAMP"}, "array<bigint>": {"BIGINT[]"},
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalize(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(actual, expected, ordered: bool = False):
    a, e = normalize(actual), normalize(expected)
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        if x != y:
            same = len(x) == len(y) and all(
                (isinstance(p, float) and isinstance(q, float) and math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-9))
                or p == q for p, q in zip(x, y))
            assert same, f"row {i}: {x} != {y}"


def assert_matches_sql(df, sql: str, data_dir: str, ordered: bool = False):
    cols, expected = duckdb_rows(sql, data_dir)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    for (name, spark_type), duck_type in zip(df.dtypes, duckdb_rows.types):
        assert duck_type in SAME_TYPE.get(spark_type, {spark_type.upper()}), \
            f"column {name}: {spark_type} vs {duck_type}"
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, ordered)


def data_dir(name: str) -> str:
    """Folder of one data set."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
