"""A mart that follows its source files.

Crime and accident files arrive month by month or year by year, and corrected ones replace
those sent before.  The mart keeps the counts of every source file, so a delivery is
counted alone: its counts take the place of the file's earlier ones, and the mart is
added up again from the counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incimart.plans.accidents import count_accidents_by_day_state
from incimart.plans.crimes import count_crimes_by_day_state
from incimart.plans.mart import MART_COLUMNS, add_total
from incimart.sources.parts import PART, create_parts, read_parts, replace_parts

COUNTS = "fecha string, estado string, total_delitos bigint, total_accidentes bigint"
ROWS = "fecha string, estado string, total_delitos bigint, total_accidentes bigint, total_emergencias bigint"


def deliver_source_files(catalog: DataFrame, store: str, crimes: Mapping[str, DataFrame] | None = None,
                         accidents: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Take in new and corrected source files, given by name, and return the mart.

    A name delivered before is replaced; a file without rows takes its counts away.  Other
    files are not read.  The mart holds the days and states with both crimes and accidents."""
    spark = catalog.sparkSession
    zero = F.lit(0).cast("bigint")
    counted = {f"delitos {name}": count_crimes_by_day_state(rows).withColumn("total_accidentes", zero) for name, rows in (crimes or {}).items()}
    counted |= {f"accidentes {name}": count_accidents_by_day_state(rows, catalog).withColumn("total_delitos", zero)
                for name, rows in (accidents or {}).items()}
    create_parts(spark, f"{store}/counts")
    if counted:
        rows = [df.select("fecha", "estado", "total_delitos", "total_accidentes", F.lit(name).alias(PART)) for name, df in counted.items()]
        replace_parts(reduce(DataFrame.union, rows), f"{store}/counts", counted)
    totals = (read_parts(spark, f"{store}/counts", COUNTS).groupBy("fecha", "estado")
              .agg(F.sum("total_delitos").alias("total_delitos"), F.sum("total_accidentes").alias("total_accidentes"))
              .where("total_delitos > 0 AND total_accidentes > 0"))
    create_parts(spark, f"{store}/mart")
    replace_parts(add_total(totals).select(*MART_COLUMNS, F.lit("mart").alias(PART)), f"{store}/mart", ["mart"])
    return stored_mart(spark, store)


def stored_mart(spark, store: str) -> DataFrame:
    """The mart after the last delivery."""
    return read_parts(spark, f"{store}/mart", ROWS).drop(PART)
