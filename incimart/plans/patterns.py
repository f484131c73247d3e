"""Circumstances that together make accidents deadlier than any of them alone.

A circumstance is a value of one of ``CIRCUMSTANCES``; a pattern is a set of them,
at most one for each column.  Accidents are first counted by all columns, so the
patterns are built from the different combinations of values, whose number does not
grow with the accidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incimart.plans.accidents import usable_accidents
from incimart.session import materialize
from incimart.sources.tables import read_accidents, read_catalog

CIRCUMSTANCES = ("TIPACCID", "CAUSAACCI", "CAPAROD", "URBANA", "SUBURBANA", "ALIENTO", "CINTURON", "SEXO")


def deadlier_patterns(accidents: DataFrame, columns: tuple[str, ...] = CIRCUMSTANCES, percent: int = 1) -> DataFrame:
    """Patterns that hold for at least ``percent`` of the accidents and whose share of fatal
    ones exceeds that of every pattern with one circumstance less.

    A null value is no circumstance.  Without accidents there are no patterns."""
    counts = materialize(accidents.groupBy(*columns).agg(
        F.count(F.lit(1)).alias("accidentes"), F.count_if(F.col("CLASACC") == "Fatal").alias("fatales")), "patterns/counts")
    total = counts.agg(F.sum("accidentes")).first()[0] or 0
    patterns = counts
    for c in columns:  # each value also counts where its column is left open (null)
        patterns = patterns.withColumn(c, F.explode(F.array_distinct(F.array(F.lit(None).cast("string"), c))))
    rate = F.col("fatales") / F.col("accidentes")
    patterns = materialize(
        patterns.groupBy(F.struct(*columns).alias("pattern")).agg(F.sum("accidentes").alias("accidentes"), F.sum("fatales").alias("fatales"))
        .where(F.col("accidentes") * 100 >= total * percent).withColumn("tasa_fatal", rate), "patterns/frequent")

    value = lambda c: F.col(f"pattern.{c}")
    without = F.array(*[F.when(value(c).isNotNull(), F.struct(*[(F.lit(None).cast("string") if d == c else value(d)).alias(d) for d in columns]))
                        for c in columns])
    wider = patterns.select(F.col("pattern").alias("wider"), F.col("tasa_fatal").alias("wider_rate"))
    # A pattern's wider ones hold for at least as many accidents, so all of them are here.
    beaten = (patterns.select("pattern", "tasa_fatal", F.explode(F.array_compact(without)).alias("wider")).join(wider, "wider")
              .groupBy("pattern").agg(F.max("wider_rate").alias("best")))
    overall = patterns.where(F.coalesce(*map(value, columns)).isNull()).select("tasa_fatal").first()
    return patterns.join(beaten, "pattern").where(F.col("tasa_fatal") > F.col("best")).select(
        F.array_compact(F.array(*[F.concat(F.lit(f"{c}="), value(c)) for c in columns])).alias("circunstancias"),
        "accidentes", "fatales", "tasa_fatal", F.try_divide("tasa_fatal", F.lit(overall[0] if overall else None).cast("double")).alias("riesgo"))


def fatal_accident_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deadlier patterns among the usable accidents, to aim prevention and ambulances."""
    return deadlier_patterns(usable_accidents(read_accidents(spark, data_dir), read_catalog(spark, data_dir),
                                              keep=CIRCUMSTANCES + ("CLASACC",)))
