"""Physical plans keep the shape the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from incimart.plans import accidents, crimes, mart, reports


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_mart_build_is_jvm_only_with_broadcast_catalog_and_bounded_top_k(spark, sf001):
    text = plan(mart.feeds_top_states(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "TakeOrderedAndProject" in text
    assert "EvalPython" not in text


def test_report_top_k_does_not_sort_everything(spark, sf001):
    text = plan(reports.top_states(spark, sf001))
    assert "TakeOrderedAndProject" in text
    assert "\nSort " not in text and "+- Sort" not in text


def test_scans_read_only_needed_columns_and_push_filters(spark, sf001):
    text = plan(accidents.accident_counts_by_day_state(spark, sf001))
    assert "ReadSchema: struct<ID_ENTIDAD:string,ANIO:string,MES:string,ID_DIA:string>" in text
    text = plan(crimes.crime_counts_by_day_state(spark, sf001))
    assert "ReadSchema: struct<fecha:string,estado:string>" in text
    assert "PushedFilters: [IsNotNull(fecha)" in text


def test_aggregations_pre_aggregate_before_the_shuffle(spark, sf001):
    text = plan(reports.monthly_state_trend(spark, sf001))
    assert "partial_sum" in text
