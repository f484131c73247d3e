"""Column profiles, the repaired mart and the drill-down levels equal plain Python counts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from incimart.functions.cleaning import MISSING_TOKENS
from incimart.functions.names import fold_text
from incimart.plans import incidents, maintenance, profiles
from incimart.sources.tables import read_catalog, read_mart, read_table


def _profile(table, name, values):
    found = [v for v in values if v is not None and v not in MISSING_TOKENS]
    whole = all(re.fullmatch("[+-]?[0-9]+", v) and -2**63 <= int(v) < 2**63 for v in found)
    number = all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in found)
    kind = "STRING" if not found or not number else "BIGINT" if whole else "DOUBLE"
    ends = [f(found, key=str.encode) for f in (min, max)] if found else [None, None]
    return table, name, len(values), len(values) - len(found), kind, max(map(len, found), default=None), *ends


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_feed_profiles(spark, request, folder):
    folder = request.getfixturevalue(folder)
    want = []
    for table in profiles.FEEDS:
        df = read_table(spark, folder, table)
        rows = df.collect()
        want += [_profile(table, c, [r[c] for r in rows]) for c, kind in df.dtypes if kind == "string"]
    assert sorted(map(str, (tuple(r) for r in profiles.raw_feed_column_profiles(spark, folder).collect()))) == sorted(map(str, want))


def test_profiles_of_files_add_up(spark, tmp_path):
    values = {"a": ["1", "+2", "NA"], "b": ["9223372036854775808", "é"], "c": [None, "1.5"], "d": ["7"]}
    for name, column in values.items():
        spark.createDataFrame([(v, "x") for v in column], "v string, w string").coalesce(1).write.parquet(str(tmp_path / name))
    store = str(tmp_path / "store")
    read = lambda: {r.columna: tuple(r) for r in profiles.merge_profiles(profiles.read_parts(spark, store, profiles.PROFILE)).collect()}["v"]
    path, kinds = {n: str(tmp_path / n) for n in values}, []
    for names in ("a", "ad", "c", "b"):
        profiles.add_profiles(spark, store, "t", [path[n] for n in names])
        kinds.append(read()[4])
        # Files that were profiled are not read again.
        for file in tmp_path.glob(f"{names[-1]}/part-*"):
            file.write_text("no Parquet file")
    assert kinds == ["BIGINT", "BIGINT", "DOUBLE", "STRING"]
    assert read() == _profile("t", "v", [v for column in values.values() for v in column])


def test_new_files_share_one_aggregation(spark, tmp_path, monkeypatch):
    values = {"a": ["-9223372036854775808", "0" * 30 + "7"], "b": ["-9223372036854775809"], "c": []}
    for name, column in values.items():
        spark.createDataFrame([(v,) for v in column], "v string").coalesce(1).write.parquet(str(tmp_path / name))
    written = []
    monkeypatch.setattr(profiles, "replace_parts", lambda rows, store, parts: written.append(rows))
    profiles.add_profiles(spark, str(tmp_path / "store"), "t", [str(tmp_path / n) for n in values])
    assert written[0]._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1
    found = {r.part[-1]: (r.filas, r.no_enteros, r.no_decimales) for r in written[0].collect()}
    assert found == {"a": (2, 0, 0), "b": (1, 1, 0), "c": (0, 0, 0)}


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_repaired_mart(spark, request, tmp_path, folder):
    folder = request.getfixturevalue(folder)
    names = defaultdict(set)
    for r in read_catalog(spark, folder).collect():
        names[fold_text(r.estado)].add(r.estado)
    stored, kept, lost = read_mart(spark, folder).collect(), {}, []
    for r in sorted(stored, key=lambda r: r.id):
        fits = names.get(fold_text(r.estado), set())
        if len(fits) == 1:
            (state,) = fits
            kept[r.fecha, state] = (r.id, r.fecha, state, r.total_delitos, r.total_accidentes, r.total_delitos + r.total_accidentes)
        else:
            lost.append(tuple(r))
    out = maintenance.emergency_mart_repair(spark, folder, str(tmp_path))
    assert sorted(map(tuple, out.collect())) == sorted(kept.values())
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/cuarentena").collect())) == sorted(lost)
    changes = Counter(r.destino for r in spark.read.parquet(f"{tmp_path}/cambios").collect())
    assert changes["duplicada"] == len(stored) - len(lost) - len(kept)
    assert changes["queda"] == len(set(kept.values()) - {tuple(r) for r in stored})
    again = maintenance.repair_mart(out, read_catalog(spark, folder)).where("destino = 'queda'").drop("antes", "destino")
    assert sorted(map(tuple, again.collect())) == sorted(kept.values())


def test_drilldown_levels(spark, tiny):
    groups = defaultdict(lambda: (Counter(), Counter()))
    for r in incidents.emergency_incident_log(spark, tiny).collect():
        for state in (None, r.estado):
            for kind in (None, r.fuente):
                for time in ((None, None), (r.fecha.year, None), (r.fecha.year, r.fecha.month)):
                    days, hours = groups[state, kind, *time]
                    days[r.fecha] += 1
                    if r.momento:
                        hours[r.momento.hour] += 1
    top = lambda counts: min(counts, key=lambda k: (-counts[k], k), default=None)
    want = {k: (sum(d.values()), len(d), top(d), d[top(d)], top(h)) for k, (d, h) in groups.items()}
    rows = incidents.emergency_drilldown_cube(spark, tiny).collect()
    assert len(rows) == len(want) and {tuple(r)[:4]: tuple(r)[4:] for r in rows} == want
