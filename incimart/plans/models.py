"""Models over the incident data, trained and applied with Spark ML.

* :func:`accident_fatality_model` - logistic regression predicting whether a
  usable accident is fatal from its circumstances (type, cause, road,
  alcohol, seat belt, vehicles, hour, weekday, state), trained on one year
  and scored on the next.  Casualty counts are left out: they define the
  class.
* :func:`case_hotspot_kmeans` - k-means centres of valid case-file locations.
* :func:`state_profile_clusters` - k-means over each state's monthly profile
  (share of its emergencies per calendar month).
* :func:`crime_type_text_classifier` - TF-IDF + multinomial logistic
  regression from narrative to crime type.
* :func:`daily_emergency_forecast` - per-state trend + weekday regression of
  daily emergencies, forecasting the next weeks.

Training runs on the executors (Spark ML's distributed optimisers); the
forecast fits one small least-squares model per state with
``applyInPandas``, whose groups are bounded by the number of days in the
history, not by the size of the feeds.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (HashingTF, IDF, IndexToString, OneHotEncoder, RegexTokenizer,
                                StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incimart.functions.cleaning import count_text, decimal_int
from incimart.functions.names import resolve_names
from incimart.plans.accidents import usable_accidents
from incimart.plans.cases import valid_location
from incimart.plans.crimes import latest_versions
from incimart.session import materialize
from incimart.sources.tables import read_accidents, read_case_files, read_catalog, read_crimes, read_mart

SEED = 7

# --------------------------------------------------------------------------
# Fatal accidents
# --------------------------------------------------------------------------

ACCIDENT_CATEGORIES = ("TIPACCID", "CAUSAACCI", "CAPAROD", "ALIENTO", "CINTURON", "SEXO",
                       "URBANA", "SUBURBANA", "estado")
VEHICLE_COLUMNS = ("AUTOMOVIL", "CAMIONETA", "MOTOCICLETA", "BICICLETA")


def accident_features(accidents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Usable accidents with model inputs and the label ``fatal`` (0/1)."""
    rows = usable_accidents(accidents, catalog,
                            keep=ACCIDENT_CATEGORIES[:-1] + VEHICLE_COLUMNS + ("ID_HORA", "ID_EDAD", "CLASACC"))
    hour = decimal_int(F.trim("ID_HORA"), "int")
    age = decimal_int(F.trim("ID_EDAD"), "int")
    return rows.select(
        "code", "fecha", "estado", "anio",
        *[F.coalesce(F.col(c), F.lit("desconocido")).alias(f"cat_{c}") for c in ACCIDENT_CATEGORIES],
        F.coalesce(F.when(hour.between(0, 23), hour), F.lit(-1)).cast("string").alias("cat_hora"),
        (F.weekday("fecha_dia") + 1).cast("string").alias("cat_dia"),
        *[count_text(c).cast("double").alias(f"num_{c}") for c in VEHICLE_COLUMNS],
        F.coalesce(F.when((age > 0) & (age < 110), age), F.lit(0)).cast("double").alias("num_edad"),
        (F.col("CLASACC") == "Fatal").cast("int").alias("fatal"))  # null when the class is unknown


def fatality_pipeline(categories: list[str], numeric: list[str]) -> Pipeline:
    indexer = StringIndexer(inputCols=categories, outputCols=[f"{c}_i" for c in categories], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in categories],
                            outputCols=[f"{c}_v" for c in categories], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in categories] + numeric, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="fatal", weightCol="peso",
                            maxIter=50, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def train_and_score_fatality(features: DataFrame, train_year: int = 2023, score_year: int = 2024) -> DataFrame:
    """Fit on ``train_year`` (fatal rows re-weighted to balance the classes)
    and score ``score_year``: ``probabilidad`` of a fatal outcome and the
    0/1 ``prediccion``.  Rows whose class is unknown do not train the model
    but are scored (their ``fatal`` stays null)."""
    train = features.where((F.col("anio") == train_year) & F.col("fatal").isNotNull())
    fatal_share = train.agg(F.avg("fatal")).first()[0] or 0.5
    weighted = train.withColumn(
        "peso", F.when(F.col("fatal") == 1, F.lit((1 - fatal_share) / max(fatal_share, 1e-9))).otherwise(F.lit(1.0)))
    categories = [c for c in features.columns if c.startswith("cat_")]
    numeric = [c for c in features.columns if c.startswith("num_")]
    model = fatality_pipeline(categories, numeric).fit(weighted)
    scored = model.transform(features.where(F.col("anio") == score_year))
    return scored.select("code", "fecha", "estado", "fatal",
                         vector_to_array("probability")[1].alias("probabilidad"),
                         F.col("prediction").cast("int").alias("prediccion"))


def accident_fatality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every usable 2024 accident with its modelled risk of being
    fatal, using a model trained on 2023."""
    features = accident_features(read_accidents(spark, data_dir), read_catalog(spark, data_dir))
    return train_and_score_fatality(features)


# --------------------------------------------------------------------------
# Case-file hotspots
# --------------------------------------------------------------------------

def case_hotspot_kmeans(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Hotspot centres of valid case-file locations (one point per case
    file), with the number of files each centre serves."""
    cases = read_case_files(spark, data_dir)
    points = (cases.where(valid_location(F.col("latitud"), F.col("longitud")))
              .select("id_carpeta", "latitud", "longitud").dropDuplicates(["id_carpeta"]))
    vec = VectorAssembler(inputCols=["latitud", "longitud"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="grupo").fit(vec)
    assigned = model.transform(vec)
    return (assigned.groupBy("grupo")
            .agg(F.avg("latitud").alias("latitud_centro"), F.avg("longitud").alias("longitud_centro"),
                 F.count(F.lit(1)).alias("carpetas"))
            .select(F.col("grupo").cast("int").alias("grupo"), "latitud_centro", "longitud_centro", "carpetas"))


# --------------------------------------------------------------------------
# State profiles
# --------------------------------------------------------------------------

def mart_by_catalog_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored mart with every spelling of a state under its catalog name;
    names that the catalog lacks stay as they are."""
    mart = read_mart(spark, data_dir)
    names = resolve_names(mart, "estado", read_catalog(spark, data_dir))
    return mart.join(names, "estado", "left").withColumn("estado", F.coalesce("estado_catalogo", "estado")).drop("estado_catalogo")


def state_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Group states by the shape of their monthly emergency profile: the share
    of each state's emergencies falling in each calendar month."""
    mart = mart_by_catalog_state(spark, data_dir)
    monthly = (mart.withColumn("mes_", F.month("fecha"))
               .groupBy("estado").pivot("mes_", list(range(1, 13))).agg(F.sum("total_emergencias")))
    months = [str(m) for m in range(1, 13)]
    total = sum((F.coalesce(F.col(m), F.lit(0)) for m in months), F.lit(0))
    shares = monthly.select("estado", total.alias("total"),
                            *[(F.coalesce(F.col(m), F.lit(0)) / total).alias(f"m{m}") for m in months])
    shares = shares.where(F.col("total") > 0)
    vec = VectorAssembler(inputCols=[f"m{m}" for m in months], outputCol="features").transform(shares)
    n_states = shares.count()
    model = KMeans(k=max(1, min(k, n_states)), seed=SEED, featuresCol="features", predictionCol="grupo").fit(vec)
    return (model.transform(vec)
            .select("estado", F.col("grupo").cast("int").alias("grupo"), F.col("total").cast("bigint").alias("total"),
                    *[F.col(f"m{m}").alias(f"participacion_mes_{m}") for m in months]))


# --------------------------------------------------------------------------
# Text classifier
# --------------------------------------------------------------------------

def text_training_rows(reports: DataFrame) -> DataFrame:
    """Current reports with a narrative; ``tipo`` is the normalised type."""
    return (reports.where(F.col("descripcion").isNotNull())
            .select("id_reporte", "descripcion", F.lower(F.trim("delito")).alias("tipo")))


def text_pipeline(num_features: int = 1 << 14, reg_param: float = 0.5) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="descripcion", outputCol="palabras", pattern=r"[^\p{L}]+", toLowercase=True),
        HashingTF(inputCol="palabras", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           maxIter=60, regParam=reg_param),
    ])


def held_out(df: DataFrame, share_percent: int = 20) -> F.Column:
    """Deterministic hold-out flag from a hash of the report id."""
    return (F.abs(F.xxhash64("id_reporte")) % 100) < share_percent


def crime_type_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each current report's crime type from its narrative.

    Trained on the reports outside a fixed 20% hold-out (by id hash); every
    report is scored.  ``en_prueba`` marks the hold-out rows, so accuracy can
    be read off the output; ``coincide`` says whether the prediction agrees
    with the recorded type (a check on the delito field).
    """
    rows = text_training_rows(latest_versions(read_crimes(spark, data_dir), columns=("delito", "descripcion"),
                                              singles_pass_through=True))
    # Stored, because every training step reads them.
    rows = materialize(rows.withColumn("en_prueba", held_out(rows)), "models/narratives")
    train = rows.where(~F.col("en_prueba") & F.col("tipo").isNotNull())
    # Only training rows need a label, so reports without a type are scored too.
    types = StringIndexer(inputCol="tipo", outputCol="label").fit(train)
    model = text_pipeline().fit(types.transform(train))
    labels = types.labels
    scored = model.transform(rows)
    to_label = IndexToString(inputCol="prediction", outputCol="tipo_predicho", labels=labels)
    out = to_label.transform(scored)
    return out.select("id_reporte", "tipo", "tipo_predicho",
                      F.array_max(vector_to_array("probability")).alias("confianza"),
                      (F.col("tipo") == F.col("tipo_predicho")).alias("coincide"),
                      "en_prueba")


# --------------------------------------------------------------------------
# Forecast
# --------------------------------------------------------------------------

FORECAST_SCHEMA = "estado string, fecha date, pronostico double"


def _make_forecaster(horizon: int, after: dt.date):
    # Built in a closure so it ships to executors by value.
    def forecast(history: pd.DataFrame) -> pd.DataFrame:
        import numpy as np
        import pandas as pd_
        h = history.sort_values("fecha")
        dates = pd_.to_datetime(h["fecha"])
        y = h["total"].to_numpy(dtype=float)
        start = dates.iloc[0]
        t = (dates - start).dt.days.to_numpy(dtype=float)
        future = pd_.date_range(pd_.Timestamp(after) + pd_.Timedelta(days=1), periods=horizon, freq="D")
        tf = (future - start).days.to_numpy(dtype=float)

        def design(tt, wd):
            cols = [np.ones_like(tt), tt / 365.0] + [(wd == d).astype(float) for d in range(1, 7)]
            return np.column_stack(cols)

        if len(y) >= 14:
            coef, *_ = np.linalg.lstsq(design(t, dates.dt.weekday.to_numpy()), y, rcond=None)
            pred = design(tf, future.weekday.to_numpy()) @ coef
        else:
            pred = np.full(horizon, y.mean())
        return pd_.DataFrame({"estado": h["estado"].iloc[0], "fecha": future.date,
                              "pronostico": np.maximum(pred, 0.0)})
    return forecast


def forecast_daily(per_day: DataFrame, horizon: int = 28) -> DataFrame:
    """Per-state forecast of ``total`` for the ``horizon`` days after the last
    day of all states: least squares on a linear trend plus weekday effects
    (plain mean for states with under two weeks of history)."""
    last = per_day.agg(F.max("fecha")).first()[0]
    if last is None:
        return per_day.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    return per_day.groupBy("estado").applyInPandas(_make_forecaster(horizon, last), FORECAST_SCHEMA)


def daily_emergency_forecast(spark: SparkSession, data_dir: str, horizon: int = 28) -> DataFrame:
    """Forecast each state's daily emergencies for the next four weeks."""
    mart = mart_by_catalog_state(spark, data_dir)
    per_day = mart.groupBy("estado", "fecha").agg(F.sum("total_emergencias").cast("double").alias("total"))
    return forecast_daily(per_day, horizon)


def forecast_backtest(per_day: DataFrame, cutoff: dt.date, horizon: int = 28) -> DataFrame:
    """Mean absolute error of the forecast and of a per-state mean baseline
    on the ``horizon`` days after ``cutoff``."""
    history = per_day.where(F.col("fecha") <= F.lit(cutoff))
    actual = per_day.where((F.col("fecha") > F.lit(cutoff))
                           & (F.col("fecha") <= F.lit(cutoff + dt.timedelta(days=horizon))))
    pred = forecast_daily(history, horizon)
    mean = history.groupBy("estado").agg(F.avg("total").alias("media"))
    joined = actual.join(pred, ["estado", "fecha"]).join(mean, "estado")
    return joined.agg(F.avg(F.abs(F.col("pronostico") - F.col("total"))).alias("mae_modelo"),
                      F.avg(F.abs(F.col("media") - F.col("total"))).alias("mae_media"))
