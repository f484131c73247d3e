"""Units needed, paired reports and deadlier patterns against plain Python."""

from __future__ import annotations

import datetime as dt
import heapq
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from incimart.plans import matching, patterns, response
from incimart.plans.accidents import usable_accidents
from incimart.sources.tables import read_accidents, read_catalog


def _waits(minutes, units):
    free, out = [0] * units, []
    for m in sorted(minutes):
        start = max(m, heapq.heappop(free))
        heapq.heappush(free, start + 60)
        out.append(start - m)
    return out


def test_units_match_a_plain_queue(spark):
    rng = random.Random(8)
    start = dt.datetime(2024, 2, 28, 22, 0)
    rows = [(rng.choice("AB"), rng.choice(["delito", "accidente"]), start + dt.timedelta(minutes=int(rng.gauss(900, 300)))) for _ in range(900)]
    rows += [("C", "delito", start)] * 7 + [("D", "delito", None), ("E", "delito", start)]
    times = defaultdict(list)
    for state, kind, at in rows:
        if at:
            times[state, kind].append(int((at - start).total_seconds()) // 60 + 10_000)
    expected = set()
    for key, minutes in times.items():
        units = next(u for u in range(1, 999) if sum(w > 0 for w in _waits(minutes, u)) * 20 <= len(minutes))
        waits = _waits(minutes, units)
        expected.add((*key, len(minutes), units, sum(w > 0 for w in waits), max(waits)))
    log = spark.createDataFrame(rows, "estado string, fuente string, momento timestamp_ntz")
    assert set(map(tuple, response.units_needed(log).collect())) == expected
    assert response.units_needed(log.limit(0)).count() == 0


def test_pairs_match_a_greedy_choice_from_all(spark):
    rng = random.Random(3)
    day = dt.date(2024, 1, 1)
    place = lambda: (rng.choice("ab"), day + dt.timedelta(days=rng.randrange(2)))
    reports = [(i, *place(), rng.choice("xyz"), rng.randrange(90) * 60) for i in range(150)]
    files = []
    for i in range(170):  # some fit two kinds
        where, t = place(), rng.randrange(5400)
        files += [(i, *where, kind, t) for kind in rng.choice(["x", "y", "xy", "w"])]
    files += files[:9]
    options = sorted({(abs(r[4] - f[4]), r[0], f[0]) for r in reports for f in files if r[1:4] == f[1:4]})
    own, other, expected = set(), set(), set()
    for seconds, r, f in options:
        if r not in own and f not in other:
            own.add(r), other.add(f), expected.add((r, f, seconds))
    schema = "bigint, alcaldia string, fecha date, tipo string, t int"
    got = matching.closest_pairs(spark.createDataFrame(reports, f"id_reporte {schema}"), spark.createDataFrame(files, f"id_carpeta {schema}"))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_no_report_or_file_is_paired_twice(spark, folder, request):
    rows = matching.own_case_file_matches(spark, request.getfixturevalue(folder)).collect()
    assert len({r.id_reporte for r in rows}) == len({r.id_carpeta for r in rows}) == len(rows)


def test_patterns_match_a_plain_count(spark, tiny):
    columns = patterns.CIRCUMSTANCES[:4]
    accidents = usable_accidents(read_accidents(spark, tiny), read_catalog(spark, tiny), keep=(*columns, "CLASACC"))
    counts, fatal = Counter(), Counter()
    for row in accidents.select(*columns, "CLASACC").collect():
        items = [f"{c}={row[c]}" for c in columns if row[c] is not None]
        for k in range(len(items) + 1):
            for pattern in combinations(items, k):
                counts[pattern] += 1
                fatal[pattern] += row.CLASACC == "Fatal"
    rate = lambda p: fatal[p] / counts[p]
    expected = {(p, counts[p], fatal[p], rate(p), rate(p) / rate(())) for p in counts
                if p and counts[p] * 100 >= counts[()] and all(rate(p) > rate(p[:k] + p[k + 1:]) for k in range(len(p)))}
    got = {(tuple(r[0]), *r[1:]) for r in patterns.deadlier_patterns(accidents, columns).collect()}
    assert got == expected and got
    assert patterns.deadlier_patterns(accidents.limit(0), columns).count() == 0
