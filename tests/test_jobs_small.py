"""Jobs and building blocks on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from incimart.operators.constraints import LoadRejected
from incimart.operators.keys import surrogate_key
from incimart.plans import accidents, crimes, jobs, maintenance, mart, reports
from incimart.sources import csv_io
from incimart.sources.parts import current_parts

CATALOG_ROWS = [(14, "Jalisco"), (15, "México"), (19, "Nuevo León")]


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="incimart-test-"), name)


@pytest.fixture()
def catalog(spark):
    return spark.createDataFrame(CATALOG_ROWS, "code long, estado string")


def write_text(path: str, text: str, encoding: str) -> str:
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w", encoding=encoding, newline="") as fh:
        fh.write(text)
    return path


CRIMES_CSV = (
    "fecha,estado\n"
    "2024-03-01,Jalisco\n2024-03-01,Jalisco\n2024-03-01,Nuevo León\n2024-02-29,México\n"
    "2024-02-29,Estado de México\n2024-03-01,jalisco\n01/03/2024,Jalisco\n2024-03-02,Jalisco\n"
    "2024-03-01,\nNA,Jalisco\n"
)
ACCIDENTS_CSV = (
    " ID_ENTIDAD\t,ANIO ,MES,ID_DIA,NOTA\n"
    "\t14,2024,3,1,Colisión\n14,2024,03,01,\n1\t4,2024,3,1,\n19,2024,3,1,Peatón\n"
    "15,2024,2,29,\n99,2024,3,1,\n14,2024,3,3,\n14,2024,3,,\n"
)


def test_main_job_on_dirty_feeds(spark, catalog):
    crimes_path = write_text(fresh("crimes"), CRIMES_CSV, "utf-8")
    acc_path = write_text(fresh("acc"), ACCIDENTS_CSV, "latin-1")
    res = jobs.run_emergency_mart_job(spark, crimes_path, acc_path, catalog, fresh("mart"), fresh("csv"))
    got = sorted(tuple(r) for r in res.table.collect())
    assert got == [("2024-02-29", "México", 1, 1, 2), ("2024-03-01", "Jalisco", 2, 3, 5),
                   ("2024-03-01", "Nuevo León", 1, 1, 2)]
    assert res.metrics == {"accidentes_leidos": 8, "rechazos_codigo": 1, "rechazos_fecha": 1}


def test_second_job_on_dirty_feeds(spark):
    own = write_text(fresh("own"), CRIMES_CSV.replace("fecha,estado", " Fecha ,ESTADO"), "utf-8")
    ext = write_text(fresh("ext"), " Fecha_Hecho ,Folio\n2024-03-01,1\n2024-03-01,2\n2024-02-29 10:00:00,3\n"
                                   "2024-03-09,4\nNA,5\n", "utf-8")
    res = jobs.run_source_comparison_job(spark, own, ext, fresh("t1"), fresh("t2"), fresh("t3"))
    assert [tuple(r) for r in res.table.collect()] == [("2024-03-01", 5, "2024-03-01", 2)]
    assert res.metrics == {"filas_propia": 10, "filas_externa": 5}


def test_accident_reasons(spark, catalog):
    rows = [("14", "2024", "3", "1"), (None, "2024", "3", "1"), (" NA ", "2024", "3", "1"), ("x", "2024", "3", "1"),
            ("99", "2024", "3", "1"), ("14", "2024", "3", None), ("14", "2024", "2", "30"),
            ("0014", " 2024", "02 ", "29"), ("1\t5", "2023", "13", "1")]
    df = spark.createDataFrame(rows, "ID_ENTIDAD string, ANIO string, MES string, ID_DIA string")
    got = [r.motivo for r in accidents.classify_accidents(df, catalog).orderBy(F.monotonically_increasing_id()).collect()]
    assert got == [None, "code_missing", "code_missing", "code_invalid", "code_unknown", "date_missing",
                   "date_invalid", None, "date_invalid"]


def test_csv_round_trip_keeps_values(spark):
    # Made-up values chosen to stress the CSV dialect.
    rows = [(1, 'dice "hola", y se va', "  espacios  ", "línea uno\nlínea dos", "\ttab"),
            (2, "", None, "ñandú, ámbar", "a,b")]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string, d string")
    path = fresh("csv")
    csv_io.write_csv(df, path)
    back = csv_io.read_csv_text(spark, path, multiline=True)
    got = sorted((int(r.id), r.a, r.b, r.c, r.d) for r in back.collect())
    assert got == [(1, 'dice "hola", y se va', "  espacios  ", "línea uno\nlínea dos", "\ttab"),
                   (2, None, None, "ñandú, ámbar", "a,b")]


def test_header_collision_is_an_error(spark):
    path = write_text(fresh("dup"), "a , A,a\t\n1,2,3\n", "utf-8")
    with pytest.raises(csv_io.HeaderCollision):
        csv_io.read_csv_text(spark, path, lower_headers=True)


def test_typing_pass(spark):
    rows = [("1", "1.5", "2024-01-01", "NA", None), ("-7", "2", "x", "", None), ("NULL", "1e3", None, None, None)]
    df = spark.createDataFrame(rows, "i string, d string, t string, e string, n string")
    typed = crimes.infer_text_types(df)
    assert dict(typed.dtypes) == {"i": "bigint", "d": "double", "t": "string", "e": "string", "n": "string"}
    assert [tuple(r) for r in typed.collect()] == [(1, 1.5, "2024-01-01", None, None), (-7, 2.0, "x", None, None),
                                                   (None, 1000.0, None, None, None)]


MART_ROWS = [(dt.date(2024, 1, 2), "B", 1, 2, 3), (dt.date(2024, 1, 1), "B", 5, 5, 10),
             (dt.date(2024, 1, 1), "A", 2, 2, 4)]


def test_typed_load_ids_defaults_and_refusal(spark):
    path = fresh("mart")
    rows = spark.createDataFrame([r[:4] for r in MART_ROWS], "fecha date, estado string, total_delitos int, total_accidentes int")
    loaded = maintenance.load_mart_table(rows, path)
    got = sorted(tuple(r) for r in loaded.collect())
    assert got == [(1, dt.date(2024, 1, 1), "A", 2, 2, 0), (2, dt.date(2024, 1, 1), "B", 5, 5, 0),
                   (3, dt.date(2024, 1, 2), "B", 1, 2, 0)]
    bad = spark.createDataFrame([(dt.date(2024, 1, 1), "X" * 101, 1, None, 1)],
                                "fecha date, estado string, total_delitos int, total_accidentes int, total_emergencias int")
    with pytest.raises(LoadRejected) as err:
        maintenance.load_mart_table(bad, path)
    assert err.value.violations == {"not_null_total_accidentes": 1, "max_length_estado": 1}
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == got


def test_surrogate_key_ignores_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") % 17).alias("b"), F.col("id").alias("v"))
    one = {(r.b, r.v, r.id) for r in surrogate_key(df, ["b", "v"]).collect()}
    many = {(r.b, r.v, r.id) for r in surrogate_key(df.repartition(13), ["b", "v"]).collect()}
    assert one == many
    assert sorted(i for _, _, i in one) == list(range(1, 501))
    assert min(i for b, _, i in one if b == 1) == 1 + sum(1 for r in range(500) if r % 17 == 0)


def stored_mart(spark):
    rows = [(1, dt.date(2024, 7, 1), "A", 1, 1, 2), (5, dt.date(2024, 7, 1), "A", 9, 9, 18),
            (3, dt.date(2024, 7, 2), "A", 1, 1, 2), (4, dt.date(2024, 1, 5), "B", 3, 3, 6)]
    return spark.createDataFrame(rows, "id long, fecha date, estado string, total_delitos int, total_accidentes int, total_emergencias int")


def test_merge_upserts_and_is_idempotent(spark):
    stored = stored_mart(spark)
    batch = spark.createDataFrame([("2024-07-01", "A", 4, 4, 8), ("2024-07-03", "C", 1, 1, 2), ("2024-07-03", "B", 2, 2, 4)],
                                  "fecha string, estado string, total_delitos long, total_accidentes long, total_emergencias long")
    once = maintenance.merge_mart(stored, batch)
    got = sorted(tuple(r) for r in once.collect())
    assert got == [(1, dt.date(2024, 7, 1), "A", 4, 4, 8), (3, dt.date(2024, 7, 2), "A", 1, 1, 2),
                   (4, dt.date(2024, 1, 5), "B", 3, 3, 6), (6, dt.date(2024, 7, 3), "B", 2, 2, 4),
                   (7, dt.date(2024, 7, 3), "C", 1, 1, 2)]
    path = fresh("merged")
    once.write.parquet(path)
    twice = maintenance.merge_mart(spark.read.parquet(path), batch)
    assert sorted(tuple(r) for r in twice.collect()) == got


def test_range_overwrite(spark):
    stored = stored_mart(spark)
    rebuilt = spark.createDataFrame([("2024-07-02", "Z", 1, 1, 2), ("2024-08-01", "A", 7, 7, 14)],
                                    "fecha string, estado string, total_delitos long, total_accidentes long, total_emergencias long")
    out = maintenance.overwrite_range(stored, rebuilt, dt.date(2024, 7, 1), dt.date(2024, 7, 31))
    assert sorted(tuple(r) for r in out.collect()) == [(4, dt.date(2024, 1, 5), "B", 3, 3, 6),
                                                       (6, dt.date(2024, 7, 2), "Z", 1, 1, 2)]


def test_self_join_report_fans_out(spark):
    rows = [(1, dt.date(2024, 1, 1), "A", 1, 2, 3), (2, dt.date(2024, 1, 1), "A", 3, 4, 7)]
    m = spark.createDataFrame(rows, "id long, fecha date, estado string, total_delitos int, total_accidentes int, total_emergencias int")
    assert [tuple(r) for r in reports.crimes_vs_accidents_report(m).collect()] == [("A", 8, 12, 20)]
    assert [tuple(r) for r in reports.top_states_report(m).collect()] == [("A", 10, 4, 6)]


def test_top_k_ties_keep_lower_name(spark):
    rows = [(i, dt.date(2024, 1, 1), name, 1, 1, 2) for i, name in enumerate(["b", "a", "c"])]
    m = spark.createDataFrame(rows, "id long, fecha date, estado string, total_delitos int, total_accidentes int, total_emergencias int")
    assert [r.estado for r in reports.top_states_report(m, 2).collect()] == ["a", "b"]


def test_empty_inputs(spark, catalog):
    empty_mart = spark.createDataFrame([], "id long, fecha date, estado string, total_delitos int, total_accidentes int, total_emergencias int")
    assert [tuple(r) for r in reports.record_count(empty_mart).collect()] == [(0,)]
    crimes_df = spark.createDataFrame([("2024-01-01", "Jalisco")], "fecha string, estado string")
    acc = spark.createDataFrame([("14", "2024", "1", "2")], "ID_ENTIDAD string, ANIO string, MES string, ID_DIA string")
    assert mart.build_mart(crimes_df, acc, catalog).count() == 0


def test_strict_cleaning_raises(spark):
    from incimart.functions.cleaning import clean_int_code, strict_date_from_parts
    ok = spark.createDataFrame([("\t1\t4",)], "c string").select(clean_int_code("c", strict=True)).first()[0]
    assert ok == 14
    with pytest.raises(Exception, match="invalid region code"):
        spark.createDataFrame([("x",)], "c string").select(clean_int_code("c", strict=True)).collect()
    with pytest.raises(Exception, match="invalid date"):
        spark.createDataFrame([(2023, 2, 30)], "y int, m int, d int").select(
            strict_date_from_parts(F.col("y"), F.col("m"), F.col("d"))).collect()


def test_insert_rows_continues_ids(spark):
    path = fresh("mart")
    base = spark.createDataFrame([r[:5] for r in MART_ROWS], "fecha date, estado string, total_delitos int, total_accidentes int, total_emergencias int")
    maintenance.load_mart_table(base, path)
    more = spark.createDataFrame([("2024-01-03", "C", 1, 1)], "fecha string, estado string, total_delitos int, total_accidentes int")
    out = maintenance.insert_rows(more, path)
    assert sorted(r.id for r in out.collect()) == [1, 2, 3, 4]
    assert out.where("id = 4").first().asDict() == {"id": 4, "fecha": dt.date(2024, 1, 3), "estado": "C",
                                                     "total_delitos": 1, "total_accidentes": 1, "total_emergencias": 0}


def test_registered_table_reads_by_name(spark):
    path = fresh("mart")
    rows = spark.createDataFrame([r[:5] for r in MART_ROWS], "fecha date, estado string, total_delitos int, total_accidentes int, total_emergencias int")
    maintenance.load_mart_table(rows, path)
    table = maintenance.register_mart_table(spark, "mart_for_reports", path)
    assert table.count() == 3
    assert [tuple(r) for r in reports.top_states_report(spark.table("mart_for_reports"), 1).collect()] == [("B", 13, 6, 7)]
    maintenance.register_mart_table(spark, "mart_for_reports", path)
    assert spark.table("mart_for_reports").count() == 3


def test_partitioned_upsert_touches_only_batch_years(spark):
    path = fresh("by_year")
    stored = stored_mart(spark).union(spark.createDataFrame([(2, dt.date(2023, 5, 5), "Q", 1, 1, 2)],
                                                            stored_mart(spark).schema))
    maintenance.store_by_year(stored, path)
    before = current_parts(spark, path)
    batch = spark.createDataFrame([("2024-07-01", "A", 4, 4, 8), ("2024-07-03", "C", 1, 1, 2)],
                                  "fecha string, estado string, total_delitos long, total_accidentes long, total_emergencias long")
    expected = sorted(tuple(r) for r in maintenance.merge_mart(stored, batch).collect())
    earlier = maintenance.read_by_year(spark, path)
    unchanged = sorted(tuple(r) for r in earlier.collect())
    assert sorted(tuple(r) for r in maintenance.upsert_by_year(path, batch).collect()) == expected
    after = current_parts(spark, path)
    assert after["2023"] == before["2023"] and after["2024"] != before["2024"]
    assert sorted(tuple(r) for r in maintenance.upsert_by_year(path, batch).collect()) == expected
    # A read that began before the merge still sees the old rows.
    assert sorted(tuple(r) for r in earlier.collect()) == unchanged


def test_partitioned_backfill_can_empty_a_year(spark):
    path = fresh("by_year")
    stored = stored_mart(spark).where("fecha >= '2024-07-01'")
    maintenance.store_by_year(stored.union(spark.createDataFrame(
        [(9, dt.date(2023, 5, 5), "Q", 1, 1, 2)], stored.schema)), path)
    rebuilt = spark.createDataFrame([], "fecha string, estado string, total_delitos long, total_accidentes long, total_emergencias long")
    out = maintenance.overwrite_range_by_year(path, rebuilt, dt.date(2023, 1, 1), dt.date(2023, 12, 31))
    assert sorted(r.id for r in out.collect()) == [1, 3, 5]


def test_strict_main_job_refuses_dirty_feed(spark, catalog):
    crimes_path = write_text(fresh("crimes"), CRIMES_CSV, "utf-8")
    acc_path = write_text(fresh("acc"), ACCIDENTS_CSV, "latin-1")
    mart_path = fresh("mart")
    with pytest.raises(jobs.DirtyFeed):
        jobs.run_emergency_mart_job(spark, crimes_path, acc_path, catalog, mart_path, fresh("csv"), strict=True)
    assert not os.path.exists(mart_path)


def test_merge_current_reports(spark):
    from incimart.sources.tables import CRIME_SCHEMA

    def row(i, estatus, hour):
        return (i, "2024-01-01", "10:00", "A", None, "Robo", None, "1", None, estatus, dt.datetime(2024, 1, 1, hour))

    current = spark.createDataFrame([row(1, "Abierta", 1), row(2, "Abierta", 5)], CRIME_SCHEMA)
    batch = spark.createDataFrame([row(1, "Cerrada", 3), row(2, "Cerrada", 4), row(3, "Abierta", 2)], CRIME_SCHEMA)
    merged = crimes.merge_current(current, batch)
    got = {r.id_reporte: r.estatus for r in merged.collect()}
    assert got == {1: "Cerrada", 2: "Abierta", 3: "Abierta"}
    again = crimes.merge_current(merged, batch)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())


def test_jdbc_credentials_come_from_caller_or_environment(monkeypatch):
    from incimart.sources.jdbc_io import connection_properties
    # Made-up credentials for the test.
    monkeypatch.setenv("INCIMART_DB_USER", "lector")
    monkeypatch.setenv("INCIMART_DB_PASSWORD", "no-es-real")
    assert connection_properties() == {"user": "lector", "password": "no-es-real"}
    assert connection_properties(user="otro", driver="org.example.Driver") == {
        "user": "otro", "password": "no-es-real", "driver": "org.example.Driver"}


def test_duplicate_groups_with_nulls(spark):
    rows = [("a", None), ("a", None), ("a", "x"), (None, None), (None, None), (None, None), ("b", "y")]
    df = spark.createDataFrame(rows, "p string, q string")
    want = {("a", None, 2), (None, None, 3)}
    from incimart.operators import relational
    assert {tuple(r) for r in relational.duplicate_groups(df, ["p", "q"]).collect()} == want


def test_load_recreates_the_catalog_table(spark, tmp_path):
    """A second load replaces the table definition and keeps the declared types."""
    rows = spark.sql("SELECT DATE'2024-01-01' fecha, 'Colima' estado, 1 total_delitos, 2 total_accidentes, 3 total_emergencias")
    rows.withColumn("id", F.lit(7).cast("bigint")).write.parquet(str(tmp_path / "emergency_mart.parquet"))
    for version in ("a", "b"):
        maintenance.mart_table_load(spark, str(tmp_path), str(tmp_path / version), table="loaded_mart")
        assert [r.id for r in spark.table("loaded_mart").collect()] == [1]
    location = spark.sql("DESCRIBE EXTENDED loaded_mart").where("col_name = 'Location'").first().data_type
    assert location.endswith("/b")
    spark.sql("DROP TABLE loaded_mart")
