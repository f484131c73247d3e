"""Approximate queries stay within their stated error against exact counts."""

from __future__ import annotations

from incimart.plans import accidents, cases
from incimart.plans.accidents_sql import CLASSIFIED_ACCIDENTS_CTE
from incimart.plans.cases_sql import CASE_DELAYS_CTE

from compare import duckdb_rows


def test_distinct_municipalities_within_five_percent(spark, sf001):
    _, exact = duckdb_rows(f"WITH {CLASSIFIED_ACCIDENTS_CTE} SELECT estado, count(DISTINCT ID_MUNICIPIO), count(*) "
                           f"FROM usable GROUP BY estado", sf001)
    want = {e: (m, n) for e, m, n in exact}
    got = {r.estado: (r.municipios, r.accidentes)
           for r in accidents.approx_distinct_municipalities_by_state(spark, sf001).collect()}
    assert set(got) == set(want)
    for e, (m, n) in want.items():
        assert got[e][1] == n
        assert abs(got[e][0] - m) <= 0.05 * m


def test_distinct_neighbourhoods_within_five_percent(spark, sf001):
    _, exact = duckdb_rows("SELECT lower(trim(alcaldia_hecho, ' ')), count(DISTINCT colonia_hecho), "
                           "count(DISTINCT id_carpeta) FROM case_files GROUP BY 1", sf001)
    want = {a: (c, n) for a, c, n in exact}
    got = {r.alcaldia: (r.colonias, r.carpetas)
           for r in cases.approx_distinct_neighbourhoods_by_borough(spark, sf001).collect()}
    assert set(got) == set(want)
    for a, (c, n) in want.items():
        assert got[a][1] == n and abs(got[a][0] - c) <= 0.05 * c


def test_neighbourhood_sketches_are_kept_per_borough_only(spark, sf001):
    plan = cases.approx_distinct_neighbourhoods_by_borough(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    sketches = [line for line in plan.splitlines() if "approx_count_distinct" in line]
    assert sketches and not any("id_carpeta" in line for line in sketches)


def test_delay_quantiles_within_one_percent_of_rank(spark, sf001):
    _, delays = duckdb_rows(f"WITH {CASE_DELAYS_CTE} SELECT categoria_delito, demora FROM delays", sf001)
    by_cat: dict = {}
    for c, d in delays:
        by_cat.setdefault(c, []).append(d)
    got = {r.categoria_delito: r for r in cases.approx_case_delay_quantiles(spark, sf001).collect()}
    assert set(got) == set(by_cat)
    for c, values in by_cat.items():
        values.sort()
        n = len(values)
        assert got[c].carpetas == n
        for q, est in ((0.5, got[c].p50), (0.9, got[c].p90)):
            ranks = [i for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_top_neighbourhoods_are_the_heaviest(spark, sf001):
    _, exact = duckdb_rows("SELECT colonia_hecho, count(*) FROM case_files WHERE colonia_hecho IS NOT NULL "
                           "GROUP BY 1 ORDER BY 2 DESC, 1", sf001)
    got = [(r.colonia, r.carpetas) for r in cases.approx_top_neighbourhoods(spark, sf001).collect()]
    assert got == [tuple(r) for r in exact[:20]]


def test_sampled_estimates_are_scaled_counts(spark, sf001):
    rows = accidents.sampled_state_accident_estimates(spark, sf001).collect()
    _, exact = duckdb_rows(f"WITH {CLASSIFIED_ACCIDENTS_CTE} SELECT count(*) FROM usable", sf001)
    total = sum(r.estimado for r in rows)
    assert all(r.estimado % 100 == 0 for r in rows)
    # A 1% Bernoulli sample of ~20,000 usable rows: the total is within a few
    # standard deviations (about 14% of the count) of the exact figure.
    assert abs(total - exact[0][0]) <= 0.35 * exact[0][0]
