"""Single incidents: busiest windows, nearby repeats, the log and appended mart days."""

from __future__ import annotations

import datetime as dt
import math
import random
import tempfile
from collections import Counter, defaultdict

import pytest

from incimart.functions.cleaning import parse_flexible_date
from incimart.plans import accidents, incidents, maintenance, mart
from incimart.plans.crimes import conformed_reports
from incimart.sources.csv_io import read_csv_text
from incimart.sources.tables import read_accidents, read_case_files, read_catalog, read_table


def test_busiest_window_crosses_midnight_and_ties_go_to_the_earliest(spark):
    at = lambda d, h, m: dt.datetime(2024, 5, d, h, m)
    rows = [("delito", "A", at(1, 23, 30)), ("accidente", "A", at(2, 0, 29)), ("delito", "A", at(2, 0, 30)),
            ("delito", "A", at(3, 8, 0)), ("delito", "A", at(3, 8, 0)), ("delito", "B", None), ("accidente", "C", at(1, 1, 1))]
    out = incidents.busiest_windows(spark.createDataFrame(rows, "fuente string, estado string, momento timestamp_ntz"))
    assert {tuple(r) for r in out.collect()} == {("A", at(1, 23, 30), 2, 1, 1), ("C", at(1, 1, 1), 1, 0, 1)}


def test_near_repeats_match_all_pairs(spark):
    rng = random.Random(5)
    files = [(rng.choice("xy"), 19.4 + rng.randrange(30) * 2e-4, -99.1 + rng.randrange(30) * 2e-4,
              dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(80))) for _ in range(250)]
    files += files[:5] + [("z", 0.0, 179.9999, dt.date(2024, 1, 1)), ("z", 0.0, -179.9999, dt.date(2024, 1, 29))]

    def metres(a, b):
        la, lb = math.radians(a[1]), math.radians(b[1])
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * 6_371_000 * math.asin(math.sqrt(h))

    expected = Counter((a[0], -(-(b[3] - a[3]).days // 7)) for a in files for b in files
                       if a[0] == b[0] and 1 <= (b[3] - a[3]).days <= 28 and metres(a, b) <= 200)
    out = incidents.near_repeats(spark.createDataFrame(files, "delito string, latitud double, longitud double, dia date")).collect()
    sizes = Counter(f[0] for f in files)
    assert {(r.delito, r.semana): (r.carpetas, r.pares) for r in out} == {
        (k, w): (sizes[k], expected[k, w]) for k in "xyz" for w in range(1, 5)}
    assert expected["z", 4] == 1


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_log_agrees_with_the_normalized_mart(spark, folder, request):
    data = request.getfixturevalue(folder)
    log = incidents.emergency_incident_log(spark, data)
    counts = Counter((r.fecha, r.estado, r.fuente) for r in log.select("fecha", "estado", "fuente").collect())
    stored = mart.emergency_mart_normalized(spark, data).collect()
    assert stored
    for r in stored:
        assert (r.total_delitos, r.total_accidentes) == (counts[r.fecha, r.estado, "delito"], counts[r.fecha, r.estado, "accidente"])


def test_second_append_adds_nothing(spark, tiny):
    path = tempfile.mkdtemp(prefix="incimart-additions-")
    before = spark.read.parquet(f"{tiny}/emergency_mart.parquet")
    first = sorted(tuple(r) for r in maintenance.mart_missing_days_append(spark, tiny, path).collect())
    assert first == sorted(tuple(r) for r in maintenance.mart_missing_days_append(spark, tiny, path).collect())
    assert set(map(tuple, before.collect())) <= set(first)
    assert len({r[0] for r in first}) == len(first)


def _number(text):
    text = (text or "").strip(" ")
    return int(text) if text.isascii() and text.isdigit() else 0


def test_casualties_by_vehicle_match_plain_counts(spark, odd):
    people = accidents.DEAD_COLUMNS, accidents.INJURED_COLUMNS
    rows = accidents.usable_accidents(read_accidents(spark, odd), read_catalog(spark, odd), keep=incidents.VEHICLES + people[0] + people[1]).collect()
    want = []
    for kind in incidents.VEHICLES:
        involved = [r for r in rows if _number(r[kind]) > 0]
        dead, injured = (sum(_number(r[c]) for r in involved for c in columns) for columns in people)
        want.append((kind.lower(), len(involved), dead, injured, dead / len(involved), injured / len(involved)))
    assert [tuple(r) for r in incidents.accident_injury_rates_by_vehicle(spark, odd).collect()] == want


def test_nowcast_matches_plain_counts(spark, tiny):
    cutoff, day = dt.date(2024, 10, 1), dt.timedelta(days=1)
    reports = [(r.fecha, r.estado, r.primera.date()) for r in conformed_reports(spark, tiny, first_capture="primera").collect() if r.fecha and r.estado]
    history = [(f, first) for f, _, first in reports if dt.date(2023, 9, 4) <= f < dt.date(2024, 9, 3) and first < cutoff]
    recent = defaultdict(list)
    for fecha, estado, first in reports:
        if dt.date(2024, 9, 3) <= fecha < cutoff:
            recent[fecha, estado].append(first < cutoff)
    want = {}
    for (fecha, estado), known in recent.items():
        share = sum(first < f + (cutoff - fecha).days * day for f, first in history) / len(history)
        want[fecha, estado] = (sum(known), pytest.approx(sum(known) / share) if share else None, len(known))
    rows = incidents.crime_nowcast_recent_days(spark, tiny).collect()
    assert len(rows) == len(want) > 0 and {(r.fecha, r.estado): tuple(r)[2:] for r in rows} == want


def test_boroughs_match_plain_counts(spark, odd):
    clean = lambda name: name and name.strip(" ").lower()
    city, = [r.estado for r in read_catalog(spark, odd).collect() if r.code == 9]
    of = {r.municipio: r.alcaldia for r in read_table(spark, odd, "capital_boroughs").collect()}
    own = Counter((clean(of.get(r.municipio)), r.fecha.year, r.fecha.month)
                  for r in conformed_reports(spark, odd, keep=("municipio",)).collect() if r.fecha and r.estado == city)
    files = read_case_files(spark, odd).select("id_carpeta", "alcaldia_hecho", parse_flexible_date("fecha_hecho").alias("dia")).collect()
    external = Counter((place, d.year, d.month) for _, place, d in {(r.id_carpeta, clean(r.alcaldia_hecho), r.dia) for r in files if r.dia})
    want = {k: (own[k], external[k], own[k] / external[k] if external[k] else None) for k in own | external}
    rows = incidents.case_file_vs_own_by_borough(spark, odd).collect()
    assert len(rows) == len(want) and {tuple(r)[:3]: tuple(r)[3:] for r in rows} == want


@pytest.mark.parametrize("multiline", [False, True])
def test_feed_files_with_another_column_order_are_refused(spark, tmp_path, multiline):
    (tmp_path / "a.csv").write_text("fecha,estado\n2024-01-01,Colima\n")
    assert read_csv_text(spark, str(tmp_path), multiline=multiline).select("estado").collect()[0][0] == "Colima"
    (tmp_path / "b.csv").write_text("estado,fecha\nColima,2024-01-02\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv_text(spark, str(tmp_path), multiline=multiline).collect()
