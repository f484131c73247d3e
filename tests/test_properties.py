"""Properties of the mart and its reports that hold for any input."""

from __future__ import annotations

from pyspark.sql import functions as F

from incimart.plans import mart, reports


def _feeds(spark, d):
    return (spark.read.parquet(f"{d}/crime_reports.parquet"), spark.read.parquet(f"{d}/accident_records.parquet"),
            spark.read.parquet(f"{d}/state_catalog.parquet"))


def test_built_mart_keys_and_totals(spark, odd):
    m = mart.build_mart(*_feeds(spark, odd)).cache()
    agg = m.agg(F.count("*"), F.count_distinct("fecha", "estado"),
                F.count_if(F.col("fecha").isNull() | F.col("estado").isNull()),
                F.min("total_delitos"), F.min("total_accidentes"),
                F.count_if(F.col("total_emergencias") != F.col("total_delitos") + F.col("total_accidentes"))).first()
    assert agg[0] == agg[1] > 0
    assert agg[2] == 0 and agg[3] >= 1 and agg[4] >= 1 and agg[5] == 0


def test_self_join_report_equals_plain_sums_on_unique_keys(spark, odd):
    m = mart.build_mart(*_feeds(spark, odd)).withColumn("id", F.monotonically_increasing_id())
    q3 = {r.estado: (r.total_delitos_estado, r.total_accidentes_estado)
          for r in reports.crimes_vs_accidents_report(m).collect()}
    q1 = {r.estado: (r.total_delitos, r.total_accidentes) for r in reports.top_states_report(m, 1000).collect()}
    assert q3 == q1


def test_repartitioning_changes_nothing(spark, odd):
    crimes, accidents, catalog = _feeds(spark, odd)
    a = {tuple(r) for r in mart.build_mart(crimes, accidents, catalog).collect()}
    b = {tuple(r) for r in mart.build_mart(crimes.repartition(7, "estado"), accidents.repartition(11),
                                           catalog.repartition(3)).collect()}
    assert a == b
    stored = spark.read.parquet(f"{odd}/emergency_mart.parquet")
    r1 = [tuple(r) for r in reports.monthly_trend_report(stored).collect()]
    r2 = [tuple(r) for r in reports.monthly_trend_report(stored.repartition(5, "fecha")).collect()]
    assert r1 == r2


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_pass_through_paths_equal_plain_ones(spark, odd):
    from incimart.operators import relational
    from incimart.plans import crimes
    feed = spark.read.parquet(f"{odd}/crime_reports.parquet")
    plain = _rows(crimes.latest_versions(feed, first_capture="primera"))
    assert _rows(crimes.latest_versions(feed, first_capture="primera", singles_pass_through=True)) == plain
    want = _rows(feed.distinct())
    assert _rows(relational.distinct_rows(feed)) == want
