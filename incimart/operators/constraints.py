"""Declared-constraint checks for table loads (NOT NULL, primary key,
maximum text length) and column defaults.

Parquet tables accept but do not enforce such constraints, so a load checks
them itself, before writing, and refuses to write when any rule is broken.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incimart.operators.relational import fixed_rows
from incimart.session import materialize


class LoadRejected(ValueError):
    """A load broke declared constraints; the target was left untouched."""

    def __init__(self, violations: dict[str, int]):
        self.violations = violations
        super().__init__(f"load refused, constraint violations: {violations}")


def constraint_report(df: DataFrame, not_null: Sequence[str], primary_key: str | None,
                      max_length: Mapping[str, int]) -> DataFrame:
    """Violations per rule: ``not_null_<col>`` (null rows), ``primary_key_<col>``
    (rows whose key value appears on more than one row) and
    ``max_length_<col>`` (values longer than n code points).  One row per
    rule, 0 where it holds."""
    rules = [f"not_null_{c}" for c in not_null]
    rules += [f"primary_key_{primary_key}"] if primary_key else []
    rules += [f"max_length_{c}" for c in max_length]
    row_rules = [r for r in rules if not r.startswith("primary_key_")]
    row_checks = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in not_null],
        *[F.count_if(F.char_length(c) > n).alias(f"max_length_{c}") for c, n in max_length.items()])
    stack = ", ".join(f"'{r}', `{r}`" for r in row_rules)
    long = row_checks.selectExpr(f"stack({len(row_rules)}, {stack}) as (regla, violaciones)")
    if primary_key:
        dup = (df.groupBy(primary_key).agg(F.count(F.lit(1)).alias("_n"))
               .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("violaciones"))
               .select(F.lit(f"primary_key_{primary_key}").alias("regla"), "violaciones"))
        long = long.unionByName(dup)
    return fixed_rows(long, "regla", rules, "violaciones")


def stored_keys(new: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """The keys of ``new`` that ``stored`` already has.  The new keys go to the stored table,
    not the other way round: its rows are not moved while Spark can broadcast them, and
    beyond that only its key column is."""
    added = materialize(new.select(key).distinct(), "constraints/new_keys")
    return stored.select(key).join(added, key, "left_semi").distinct()


def apply_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add columns missing from ``df`` with their default value.  Columns that
    are present keep their values, explicit nulls included (a null is not
    defaulted, so the NOT NULL check still sees it)."""
    out = df
    for col, value in defaults.items():
        if col not in df.columns:
            out = out.withColumn(col, F.lit(value))
    return out


def assert_constraints(report: DataFrame) -> None:
    """Raise :class:`LoadRejected` when the report has any violation."""
    broken = {r["regla"]: r["violaciones"] for r in report.where(F.col("violaciones") > 0).collect()}
    if broken:
        raise LoadRejected(broken)
