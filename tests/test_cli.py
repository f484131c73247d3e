"""The command line lists the queries and runs one to an output folder."""

from __future__ import annotations

import os
import tempfile

from incimart.__main__ import main, published_queries


def test_list_names_every_published_query(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("top_states", "monthly_state_trend", "crimes_vs_accidents_by_state", "feeds_top_states"):
        assert f"{name}:" in out
    assert len(published_queries()) > 70


def test_run_writes_the_result(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="incimart-cli-"), "top")
    assert main(["run", "top_states", "--data", sf001, "--out", out, "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["estado", "emergencias_totales", "total_delitos", "total_accidentes"]
    assert back.count() == 10
