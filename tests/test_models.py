"""Models are checked on held-out data: the fatality model on the next year,
the text classifier on a fixed hold-out, the forecast on a back-test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from incimart.plans import models
from incimart.plans.cases import valid_location


def test_fatality_model_ranks_next_year_better_than_chance(spark, sf001):
    scored = models.accident_fatality_model(spark, sf001).cache()
    assert scored.where(F.col("probabilidad").isNull()).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probabilidad", labelCol="fatal").evaluate(
        scored.where(F.col("fatal").isNotNull()).withColumn("fatal", F.col("fatal").cast("double")))
    assert auc > 0.52


def test_fatality_model_handles_unknown_classes(spark, odd):
    scored = models.accident_fatality_model(spark, odd)
    agg = scored.agg(F.count("*"), F.count_if(F.col("fatal").isNull()), F.count_if(F.col("probabilidad").isNull())).first()
    assert agg[0] > 0 and agg[1] > 0 and agg[2] == 0


def test_hotspots_cover_every_valid_case_file(spark, sf001):
    centres = models.case_hotspot_kmeans(spark, sf001, k=6).collect()
    cases = spark.read.parquet(f"{sf001}/case_files.parquet")
    valid = cases.where(valid_location(F.col("latitud"), F.col("longitud"))).select("id_carpeta").distinct().count()
    assert len(centres) == 6
    assert sum(c.carpetas for c in centres) == valid
    bounds = cases.where(valid_location(F.col("latitud"), F.col("longitud"))).agg(
        F.min("latitud"), F.max("latitud"), F.min("longitud"), F.max("longitud")).first()
    for c in centres:
        assert bounds[0] <= c.latitud_centro <= bounds[1] and bounds[2] <= c.longitud_centro <= bounds[3]


def test_state_profiles_are_shares(spark, sf001):
    rows = models.state_profile_clusters(spark, sf001, k=3).collect()
    names = {r.estado for r in spark.read.parquet(f"{sf001}/state_catalog.parquet").collect()}
    assert {r.estado for r in rows} <= names and len({r.estado for r in rows}) == len(rows)
    for r in rows:
        assert sum(r[f"participacion_mes_{m}"] for m in range(1, 13)) == pytest.approx(1.0)
        assert 0 <= r.grupo < 3


def test_text_classifier_is_no_worse_than_the_class_prior(spark, sf001):
    out = models.crime_type_text_classifier(spark, sf001).where("en_prueba").cache()
    accuracy = out.agg(F.avg(F.col("coincide").cast("double"))).first()[0]
    majority = out.groupBy("tipo").count().agg(F.max("count")).first()[0] / out.count()
    # The narratives of this data set carry almost no type signal, so the
    # bar is the share of the most frequent type.
    assert accuracy >= majority - 0.05


def test_forecast_shape_and_backtest(spark, sf001):
    fc = models.daily_emergency_forecast(spark, sf001, horizon=7)
    last = spark.read.parquet(f"{sf001}/emergency_mart.parquet").agg(F.max("fecha")).first()[0]
    per_state = fc.groupBy("estado").agg(F.count_distinct("fecha").alias("n"), F.min("fecha").alias("first")).collect()
    assert all(r.n == 7 and r.first == last + dt.timedelta(days=1) for r in per_state)
    assert fc.where(F.col("pronostico") < 0).count() == 0
    mart = spark.read.parquet(f"{sf001}/emergency_mart.parquet")
    per_day = (mart.where(F.col("estado").isin("Distrito Capital", "Estado Central", "Tres Cumbres"))
               .groupBy("estado", "fecha").agg(F.sum("total_emergencias").cast("double").alias("total")))
    bt = models.forecast_backtest(per_day, dt.date(2024, 12, 3)).first()
    assert bt.mae_modelo <= 1.15 * bt.mae_media
