"""How many patrols and ambulances a state needs so that emergencies seldom wait."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incimart.operators.relational import distinct_rows
from incimart.plans.incidents import incident_log
from incimart.sources.tables import read_accidents, read_catalog, read_crimes

UNITS = "estado string, fuente string, emergencias bigint, unidades bigint, en_espera bigint, espera_maxima bigint"


def _make_search(service: int, percent: int):
    # Built in a closure so the function ships to executors by value.
    from collections import deque

    import pyarrow as pa

    def waits(arrivals: list[tuple[int, int]], units: int) -> tuple[int, int]:
        """How many emergencies wait, and the longest wait, with ``units`` units.

        As all take equally long, units come free in the order in which they were
        called, and each emergency's unit is known when it arrives."""
        free, waiting, longest = units, 0, 0
        busy: deque[tuple[int, int]] = deque()  # (minute when free again, units)
        for minute, count in arrivals:
            while busy and busy[0][0] <= minute:
                free += busy.popleft()[1]
            at_once = min(count, free)
            if at_once:
                busy.append((minute + service, at_once))
                free -= at_once
            count -= at_once
            waiting += count
            while count:
                ready, number = busy.popleft()
                taken = min(count, number)
                if taken < number:
                    busy.appendleft((ready, number - taken))
                busy.append((ready + service, taken))
                longest = max(longest, ready - minute)
                count -= taken
        return waiting, longest

    def search(key: tuple, minutes: pa.Table) -> pa.Table:
        arrivals = sorted(zip(minutes["minuto"].to_pylist(), minutes["n"].to_pylist()))
        total = sum(n for _, n in arrivals)
        enough = lambda units: waits(arrivals, units)[0] * 100 <= total * (100 - percent)
        low, high = 0, 1  # low units are too few
        while not enough(high):
            low, high = high, high * 2
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if enough(middle) else (middle, high)
        row = (key[0].as_py(), key[1].as_py(), total, high, *waits(arrivals, high))
        names = ("estado", "fuente", "emergencias", "unidades", "en_espera", "espera_maxima")
        return pa.table({name: pa.array([v], pa.string() if k < 2 else pa.int64()) for k, (name, v) in enumerate(zip(names, row))})

    return search


def units_needed(log: DataFrame, service: int = 60, percent: int = 95) -> DataFrame:
    """Per state and kind of emergency, the fewest units with which at least ``percent`` of
    the emergencies don't wait, each taking a unit for ``service`` minutes, first come first served.

    Emergencies are first counted by minute, so a state's task handles the minutes of the
    period at most.  Emergencies without a time are left out."""
    minute = (F.unix_date(F.to_date("momento")).cast("bigint") * 1440 + F.hour("momento") * 60 + F.minute("momento"))
    return (log.where(F.col("momento").isNotNull()).groupBy("estado", "fuente", minute.alias("minuto"))
            .agg(F.count(F.lit(1)).alias("n"))
            .groupBy("estado", "fuente").applyInArrow(_make_search(service, percent), UNITS))


def emergency_units_needed_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patrols and ambulances each state needs.  Equal accident rows count once."""
    return units_needed(incident_log(read_crimes(spark, data_dir), distinct_rows(read_accidents(spark, data_dir)),
                                     read_catalog(spark, data_dir)))
