"""Single crimes and accidents with their time and place, below the daily counts.

The incident log has one row per crime or accident.  Built on it or beside it:
the busiest hour of each state, recurring offences close to each other, recent
crimes with those still to be captured, casualties by kind of vehicle, and own
reports against the external case files of the same city.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incimart.functions.cleaning import count_text, decimal_int, parse_flexible_date
from incimart.operators.relational import distinct_rows
from incimart.plans.accidents import DEAD_COLUMNS, INJURED_COLUMNS, usable_accidents
from incimart.plans.cases import borough, valid_location
from incimart.plans.crimes import CONFORMED_SOURCE_COLUMNS, conform_reports, conformed_reports, latest_versions
from incimart.session import scratch_path
from incimart.sources.tables import read_accidents, read_case_files, read_catalog, read_crimes, read_table

CLOCK = r"^([0-9]{1,2}):([0-9]{2})\z"


def moment(day: Column, hour: Column, minute: Column) -> Column:
    """Date and time of day; null if a part is null or out of range."""
    in_range = hour.between(0, 23) & minute.between(0, 59)
    return F.when(in_range, F.try_make_timestamp_ntz(F.year(day), F.month(day), F.day(day), hour, minute, F.lit(0)))


def incident_log(crimes: DataFrame, accidents: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per current crime report with a date and a known state, and one
    per usable accident row.  ``momento`` is null where the time can't be read."""
    latest = latest_versions(crimes, columns=CONFORMED_SOURCE_COLUMNS + ("hora",))
    clock = F.trim("hora")
    part = lambda k: F.regexp_extract(clock, CLOCK, k).try_cast("int")
    reports = (conform_reports(latest, catalog, keep=("hora",), spellings=crimes)
               .where(F.col("fecha").isNotNull() & F.col("estado").isNotNull())
               .select(F.lit("delito").alias("fuente"), "id_reporte", "fecha",
                       moment(F.col("fecha"), part(1), part(2)).alias("momento"), "estado",
                       F.lower(F.trim("delito")).alias("tipo")))
    crashes = usable_accidents(accidents, catalog, keep=("ID_HORA", "ID_MINUTO", "TIPACCID"))
    time = [decimal_int(F.trim(c), "int") for c in ("ID_HORA", "ID_MINUTO")]
    return reports.unionByName(crashes.select(
        F.lit("accidente").alias("fuente"), F.lit(None).cast("bigint").alias("id_reporte"), F.col("fecha_dia").alias("fecha"),
        moment(F.col("fecha_dia"), *time).alias("momento"), "estado", F.lower(F.trim("TIPACCID")).alias("tipo")))


def emergency_incident_log(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Both feeds as one table of incidents, written to ``path`` in place of the previous one."""
    target = path or scratch_path(spark, "incident_log")
    log = incident_log(read_crimes(spark, data_dir), read_accidents(spark, data_dir), read_catalog(spark, data_dir))
    log.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


DRILLDOWN = ("estado", "fuente", "anio", "mes")


def drilldown_cube(log: DataFrame) -> DataFrame:
    """Incidents, busiest day and busiest hour for each of twelve levels of detail: all
    states or each, both kinds or each, and all time, each year or each month.

    Incidents are first counted by state, kind, day and hour, and only these counts are
    repeated for the levels."""
    counts = (log.groupBy("estado", "fuente", "fecha", F.hour("momento").alias("hora")).agg(F.count(F.lit(1)).alias("n"))
              .withColumns({"anio": F.year("fecha"), "mes": F.month("fecha")}))
    levels = [(state, kind, *time) for state in (0, 1) for kind in (0, 1) for time in ((0, 0), (1, 0), (1, 1))]
    keys = F.array(*[F.struct(*[(F.col(c) if shown else F.lit(None)).alias(c) for c, shown in zip(DRILLDOWN, level)]) for level in levels])
    groups = counts.select(F.explode(keys).alias("group"), "fecha", "hora", "n")
    days = (groups.groupBy("group", "fecha").agg(F.sum("n").alias("n")).groupBy("group")
            .agg(F.sum("n").alias("emergencias"), F.count(F.lit(1)).alias("dias"), F.max(F.struct("n", (-F.unix_date("fecha")).alias("earlier"), "fecha")).alias("day")))
    hours = (groups.where("hora IS NOT NULL").groupBy("group", "hora").agg(F.sum("n").alias("n")).groupBy("group")
             .agg(F.max(F.struct("n", (-F.col("hora")).alias("earlier"), "hora")).alias("hour")))
    # A struct of nulls equals itself, so the groups can be joined as they are.
    return (days.join(hours, "group", "left")
            .select("group.*", "emergencias", "dias", F.col("day.fecha").alias("dia_pico"), F.col("day.n").alias("emergencias_dia_pico"),
                    F.col("hour.hora").alias("hora_pico")))


def emergency_drilldown_cube(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The drill-down levels as a table for BI tools, written to ``path`` in place of the previous one."""
    target = path or scratch_path(spark, "drilldown_cube")
    log = incident_log(read_crimes(spark, data_dir), read_accidents(spark, data_dir), read_catalog(spark, data_dir))
    drilldown_cube(log).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def busiest_windows(log: DataFrame, minutes: int = 60) -> DataFrame:
    """Per state, the window of ``minutes`` from one of its incidents on that holds
    the most incidents; the earliest of equal ones.

    Incidents are first counted by minute, so a state's window runs over the
    minutes of the period at most, however many incidents there are."""
    at = F.unix_date(F.to_date("momento")) * 1440 + F.hour("momento") * 60 + F.minute("momento")
    per_minute = (log.where(F.col("momento").isNotNull()).groupBy("estado", "momento")
                  .agg(F.count_if(F.col("fuente") == "delito").alias("delitos"),
                       F.count_if(F.col("fuente") == "accidente").alias("accidentes"))
                  .withColumn("_at", at.cast("bigint")))
    ahead = Window.partitionBy("estado").orderBy("_at").rangeBetween(0, minutes - 1)
    windows = per_minute.select("estado", "momento", "_at", *[F.sum(c).over(ahead).alias(c) for c in ("delitos", "accidentes")])
    best = windows.groupBy("estado").agg(F.max(F.struct(
        (F.col("delitos") + F.col("accidentes")).alias("emergencias"), (-F.col("_at")).alias("earlier"),
        F.col("momento").alias("inicio"), "delitos", "accidentes")).alias("b"))
    return best.select("estado", "b.inicio", "b.emergencias", "b.delitos", "b.accidentes")


def simultaneous_emergency_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's busiest hour.  Equal accident rows count once: a file loaded
    twice is no real peak."""
    return busiest_windows(incident_log(read_crimes(spark, data_dir), distinct_rows(read_accidents(spark, data_dir)),
                                        read_catalog(spark, data_dir)))


VEHICLES = ("AUTOMOVIL", "CAMIONETA", "MOTOCICLETA", "BICICLETA")


def accident_injury_rates_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead and injured per accident by kind of vehicle involved.  An accident
    with several kinds counts under each."""
    rows = usable_accidents(read_accidents(spark, data_dir), read_catalog(spark, data_dir),
                            keep=VEHICLES + DEAD_COLUMNS + INJURED_COLUMNS)
    people = {"muertos": sum((count_text(c) for c in DEAD_COLUMNS), F.lit(0)),
              "heridos": sum((count_text(c) for c in INJURED_COLUMNS), F.lit(0))}
    # One pass; all four kinds appear even when there are no accidents.
    sums = rows.agg(*[F.struct(
        F.lit(v.lower()).alias("vehiculo"), F.count_if(count_text(v) > 0).alias("accidentes"),
        *[F.coalesce(F.sum(F.when(count_text(v) > 0, n)), F.lit(0)).cast("bigint").alias(name) for name, n in people.items()],
    ).alias(v) for v in VEHICLES])
    rate = lambda c: F.when(F.col("accidentes") > 0, F.col(c) / F.col("accidentes")).alias(f"{c}_por_accidente")
    return sums.select(F.inline(F.array(*VEHICLES))).select("*", rate("muertos"), rate("heridos"))


def crime_nowcast_recent_days(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2024, 10, 1),
                              days: int = 28, history_days: int = 365) -> DataFrame:
    """Crimes of the ``days`` before ``cutoff``: those captured by then, the estimate
    with those still to come, and all that are known today.

    The estimate divides by the share of reports that was captured at the same age,
    nationwide, over the ``history_days`` before."""
    end, start = F.lit(cutoff), F.lit(cutoff - dt.timedelta(days=days))
    known = F.to_date("primera") < end
    reports = (conformed_reports(spark, data_dir, first_capture="primera")
               .where(F.col("estado").isNotNull() & (F.col("fecha") < end)
                      & (F.col("fecha") >= F.date_sub(start, history_days)))
               .select("fecha", "estado", "primera"))
    lag = F.datediff(F.to_date("primera"), "fecha")
    progress = (reports.where((F.col("fecha") < start) & known)
                .agg(F.array(*[F.avg((lag < age).cast("double")) for age in range(1, days + 1)]).alias("shares"))
                .select(F.posexplode("shares").alias("pos", "avance"))
                .select((F.col("pos") + 1).alias("edad"), "avance"))
    recent = (reports.where(F.col("fecha") >= start).groupBy("fecha", "estado")
              .agg(F.count_if(known).alias("vistos"), F.count(F.lit(1)).alias("finales"))
              .withColumn("edad", F.datediff(end, "fecha")))
    return recent.join(progress, "edad", "left").select(
        "fecha", "estado", "vistos", F.when(F.col("avance") > 0, F.col("vistos") / F.col("avance")).alias("estimados"), "finales")


def case_file_vs_own_by_borough(spark: SparkSession, data_dir: str, city_code: int = 9) -> DataFrame:
    """Own reports of the city with code ``city_code`` against its external case
    files, per borough and month of the offence."""
    city = read_catalog(spark, data_dir).where(F.col("code") == city_code).select("estado")
    boroughs = read_table(spark, data_dir, "capital_boroughs")
    own = (conformed_reports(spark, data_dir, keep=("municipio",)).join(city, "estado", "left_semi")
           .join(boroughs, "municipio", "left")
           .select(borough("alcaldia").alias("alcaldia"), F.col("fecha").alias("dia"), F.lit(None).cast("bigint").alias("id_carpeta")))
    external = read_case_files(spark, data_dir).select(
        borough().alias("alcaldia"), parse_flexible_date("fecha_hecho").alias("dia"), "id_carpeta").distinct()
    propia, externa = F.count_if(F.col("id_carpeta").isNull()), F.count("id_carpeta")
    return (own.unionByName(external).where(F.col("dia").isNotNull())
            .groupBy("alcaldia", F.year("dia").alias("anio"), F.month("dia").alias("mes"))
            .agg(propia.alias("propia"), externa.alias("externa"))
            .withColumn("cobertura", F.when(F.col("externa") > 0, F.col("propia") / F.col("externa"))))


EARTH_METRES = 6_371_000.0


def near_repeats(files: DataFrame, metres: float = 200.0, weeks: int = 4) -> DataFrame:
    """Pairs of offences of the same kind at most ``metres`` and 1 to ``7 * weeks``
    days apart, per kind and week of the distance in time.

    ``files`` has ``delito, latitud, longitud, dia``, a row for each offence.  Offences
    of one kind, place and day are counted first; then only places in the same cube of
    space and span of time are compared.  An earlier place looks into all cubes that it
    can reach, so every pair meets exactly once."""
    days = 7 * weeks
    lat, lon = F.radians("latitud"), F.radians("longitud")
    places = (files.groupBy("delito", "latitud", "longitud", "dia").agg(F.count(F.lit(1)).alias("n"))
              .withColumns({"lat": lat, "lon": lon, "t": F.unix_date("dia"),
                            "x": EARTH_METRES * F.cos(lat) * F.cos(lon), "y": EARTH_METRES * F.cos(lat) * F.sin(lon),
                            "z": EARTH_METRES * F.sin(lat)}))
    reach, side = metres + 0.01, 3 * metres
    cell = lambda value, size: F.floor(value / size)
    both = lambda low, high, size: F.array_distinct(F.array(cell(low, size), cell(high, size)))
    later = places.select("delito", *[cell(F.col(c), side).alias(f"c{c}") for c in "xyz"], cell(F.col("t"), days).alias("ct"),
                          F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), F.col("t").alias("t2"), F.col("n").alias("n2"))
    earlier = places.select("delito", "lat", "lon", "t", "n", *[both(F.col(c) - reach, F.col(c) + reach, side).alias(f"c{c}") for c in "xyz"],
                            both(F.col("t") + 1, F.col("t") + days, days).alias("ct"))
    for c in ("cx", "cy", "cz", "ct"):
        earlier = earlier.withColumn(c, F.explode(c))
    half = F.pow(F.sin((F.col("lat2") - F.col("lat")) / 2), 2) \
        + F.cos("lat") * F.cos("lat2") * F.pow(F.sin((F.col("lon2") - F.col("lon")) / 2), 2)
    apart = F.col("t2") - F.col("t")
    pairs = (earlier.join(later, ["delito", "cx", "cy", "cz", "ct"])
             .where(apart.between(1, days) & (2 * EARTH_METRES * F.asin(F.sqrt(F.least(half, F.lit(1.0)))) <= metres))
             .groupBy("delito", F.ceil(apart / 7).cast("int").alias("semana"))
             .agg(F.sum(F.col("n") * F.col("n2")).alias("pares")))
    kinds = (places.groupBy("delito").agg(F.sum("n").alias("carpetas"))
             .withColumn("semana", F.explode(F.sequence(F.lit(1), F.lit(weeks)))))
    return kinds.join(pairs, ["delito", "semana"], "left").select(
        "delito", "semana", "carpetas", F.coalesce("pares", F.lit(0)).cast("bigint").alias("pares"))


def near_repeat_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often an offence recurs close by in the four weeks after it."""
    files = (read_case_files(spark, data_dir)
             .where(F.col("delito").isNotNull() & valid_location(F.col("latitud"), F.col("longitud")))
             .select("id_carpeta", "delito", "latitud", "longitud", parse_flexible_date("fecha_hecho").alias("dia"))
             .where(F.col("dia").isNotNull()).distinct())
    return near_repeats(files)
