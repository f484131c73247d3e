"""Reports over marts whose counts never change or are all zero."""

from __future__ import annotations

import datetime as dt

import pytest

from incimart.plans import reports
from incimart.sources.tables import MART_SCHEMA


@pytest.fixture
def mart(spark, tmp_path):
    """Writes a made-up mart: a function (day) -> (crimes, accidents) for 40 days of one state."""
    def write(counts):
        rows = [(i, dt.date(2024, 1, 1) + dt.timedelta(i), "Norte", *counts(i), sum(counts(i))) for i in range(40)]
        spark.createDataFrame(rows, MART_SCHEMA).write.parquet(f"{tmp_path}/emergency_mart.parquet")
        return str(tmp_path)
    return write


def test_constant_counts(spark, mart):
    folder = mart(lambda i: (5, i))
    assert [tuple(r) for r in reports.crime_accident_correlation(spark, folder).collect()] == [("Norte", 40, None)]
    assert reports.daily_anomalies_zscore(spark, folder).count() == 0


def test_perfect_correlation(spark, mart):
    (row,) = reports.crime_accident_correlation(spark, mart(lambda i: (i, 90 - 2 * i))).collect()
    assert row.correlacion == pytest.approx(-1)


def test_only_zeros(spark, mart):
    folder = mart(lambda i: (0, 0))
    assert [tuple(r) for r in reports.state_share_of_national(spark, folder).collect()] == [("Norte", 0, None, None, None)]
    alerts = reports.state_peak_day_alerts(spark, folder).collect()
    assert len(alerts) == 33 and all(r.razon is None for r in alerts)
    assert [r.correlacion for r in reports.crime_accident_correlation(spark, folder).collect()] == [None]
    assert reports.daily_anomalies_zscore(spark, folder).count() == 0
