"""Queries built on name folding and word splitting, checked against plain
pandas/Python implementations of their rules."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from collections import Counter

import pandas as pd
import pytest

from incimart.plans import crimes, mart
from incimart.plans.accidents_sql import ACCIDENT_COUNTS_BY_DAY_STATE_SQL, CLASSIFIED_ACCIDENTS_CTE

from compare import duckdb_rows

MISSING = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
           "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def fold(s):
    d = unicodedata.normalize("NFKD", s)
    d = "".join(c for c in d if not unicodedata.combining(c))
    return " ".join(d.lower().split())


def parse_date(s):
    if s is None:
        return None
    s = s.strip(" ")
    for pattern, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{2}/\d{2}/\d{4}", "%d/%m/%Y"),
                         (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S")):
        if re.fullmatch(pattern, s):
            try:
                return dt.datetime.strptime(s, fmt).date()
            except ValueError:
                return None
    return None


def none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


@pytest.fixture(scope="module")
def feed(sf001):
    raw = pd.read_parquet(f"{sf001}/crime_reports.parquet")
    cat = pd.read_parquet(f"{sf001}/state_catalog.parquet")
    folded = {}
    for name in cat.estado:
        folded.setdefault(fold(name), []).append(name)
    resolve = {k: v[0] for k, v in folded.items() if len(v) == 1}
    latest = raw.sort_values("capturado").groupby("id_reporte", as_index=False).last()
    latest = raw.merge(latest[["id_reporte", "capturado"]], on=["id_reporte", "capturado"]).drop_duplicates("id_reporte")
    rows = []
    for r in latest.itertuples():
        est = none(r.estado)
        rows.append({"id_reporte": r.id_reporte, "fecha": parse_date(none(r.fecha)),
                     "estado": resolve.get(fold(est)) if est is not None else None,
                     "delito": none(r.delito), "estatus": none(r.estatus),
                     "descripcion": none(r.descripcion)})
    return raw, cat, resolve, pd.DataFrame(rows)


def test_conformed_reports(spark, sf001, feed):
    _, _, _, expected = feed
    got = {(r.id_reporte, r.fecha, r.estado, r.delito, r.estatus)
           for r in crimes.crime_reports_conformed(spark, sf001).collect()}
    want = {(r.id_reporte, none(r.fecha), none(r.estado), none(r.delito), none(r.estatus))
            for r in expected.itertuples()}
    assert got == want


def test_status_by_state(spark, sf001, feed):
    _, _, _, expected = feed
    want = Counter((none(r.estado), none(r.estatus)) for r in expected.itertuples())
    got = {(r.estado, r.estatus): r.reportes for r in crimes.crime_status_by_state(spark, sf001).collect()}
    assert got == dict(want)


def test_types_by_state(spark, sf001, feed):
    _, _, _, expected = feed
    def tipo(d):
        return d.strip(" ").lower() if d is not None else None

    want = Counter((none(r.estado), tipo(none(r.delito))) for r in expected.itertuples())
    per_state = Counter()
    for (e, _), n in want.items():
        per_state[e] += n
    got = crimes.crime_types_by_state(spark, sf001).collect()
    assert {(r.estado, r.tipo): r.reportes for r in got} == dict(want)
    for r in got:
        assert r.participacion == pytest.approx(r.reportes / per_state[r.estado])


def test_unmatched_state_names(spark, sf001, feed):
    raw, cat, resolve, _ = feed
    names = set(cat.estado)
    counts = Counter(v for v in raw.estado if none(v) is not None and v not in MISSING and v not in names)
    want = {(v, n, resolve.get(fold(v))) for v, n in counts.items()}
    got = {tuple(r) for r in crimes.unmatched_state_names(spark, sf001).collect()}
    assert got == want


def test_top_words(spark, sf001, feed):
    _, _, _, expected = feed
    counts: dict = {}
    for r in expected.itertuples():
        if none(r.descripcion) is None:
            continue
        t = none(r.delito)
        t = t.strip(" ").lower() if t is not None else None
        words = re.findall(r"[^\W\d_]+", unicodedata.normalize("NFC", r.descripcion))
        counts.setdefault(t, Counter()).update(w.lower() for w in words)
    want = set()
    for t, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        want |= {(t, i + 1, w, n) for i, (w, n) in enumerate(ranked)}
    got = {tuple(r) for r in crimes.crime_description_top_words(spark, sf001).collect()}
    assert got == want


def test_capture_lag(spark, sf001, feed):
    raw, _, _, expected = feed
    first = raw.groupby("id_reporte").capturado.min()
    lags: dict = {}
    for r in expected.itertuples():
        if none(r.fecha) is None:
            continue
        lag = (first[r.id_reporte].date() - r.fecha).days
        lags.setdefault(none(r.estado), []).append(lag)
    got = {r.estado: r for r in crimes.capture_lag_by_state(spark, sf001).collect()}
    assert set(got) == set(lags)
    for e, values in lags.items():
        values.sort()
        n = len(values)
        def p(q):
            return next(v for i, v in enumerate(values) if (i + 1) * 100 >= q * n)

        g = got[e]
        assert (g.reportes, g.p50, g.p90, g.maximo) == (n, p(50), p(90), max(values))
        assert g.promedio == pytest.approx(sum(values) / n)


def test_normalized_mart(spark, sf001, feed):
    _, _, _, expected = feed
    crimes_side = Counter((r.fecha, r.estado) for r in expected.itertuples()
                          if none(r.fecha) is not None and none(r.estado) is not None)
    _, rows = duckdb_rows(ACCIDENT_COUNTS_BY_DAY_STATE_SQL, sf001)
    acc = {(dt.date.fromisoformat(f), e): n for f, e, n in rows}
    got = {(r.fecha, r.estado): (r.total_delitos, r.total_accidentes, r.total_emergencias)
           for r in mart.emergency_mart_normalized(spark, sf001).collect()}
    want = {k: (n, acc[k], n + acc[k]) for k, n in crimes_side.items() if k in acc}
    assert got == want


def test_hour_weekday_saturation(spark, sf001, feed):
    raw, _, _, expected = feed
    latest_hora = raw.sort_values("capturado").drop_duplicates("id_reporte", keep="last").set_index("id_reporte")["hora"]
    counts = Counter()
    for r in expected.itertuples():
        h = latest_hora[r.id_reporte]
        if none(r.fecha) is None or none(r.estado) is None or none(h) is None:
            continue
        h = h.strip(" ")
        if not re.fullmatch(r"\d{1,2}:\d{2}", h) or not 0 <= int(h.split(":")[0]) <= 23:
            continue
        counts[(r.estado, r.fecha.isoweekday(), int(h.split(":")[0]))] += 1
    _, acc = duckdb_rows(f"WITH {CLASSIFIED_ACCIDENTS_CTE} SELECT estado, isodow(dia_fecha), "
                         "try_cast(trim(ID_HORA, ' ') AS INTEGER) FROM usable "
                         "WHERE regexp_full_match(trim(ID_HORA, ' '), '[0-9]+')", sf001)
    acc_counts = Counter((e, d, h) for e, d, h in acc if h is not None and 0 <= h <= 23)
    got = {(r.estado, r.dia_semana, r.hora): (r.delitos, r.accidentes, r.total, r.rango)
           for r in mart.emergency_hour_weekday_by_state(spark, sf001).collect()}
    keys = set(counts) | set(acc_counts)
    assert set(got) == keys
    for k in keys:
        d, a = counts[k], acc_counts[k]
        assert got[k][:3] == (d, a, d + a)
    for k, (_, _, t, rank) in got.items():
        assert rank == 1 + sum(1 for k2, v in got.items() if k2[0] == k[0] and v[2] > t)
