"""Catalog tables, overwrite loads, year reloads, quarantine and route reconciliation."""

from __future__ import annotations

import os
import uuid

from millrate.plans import quarantine, reconciliation, reload, warehouse
from tests.conftest import lines_df, write_text


def _db():
    return "t_" + uuid.uuid4().hex[:8]


def test_register_is_idempotent_and_keeps_empty_and_null_apart(spark, scratch):
    write_text(f"{scratch}/tax", "all.txt", "p,L,,c,z,k,n,1,2015,2.5\np,L,\\N,c,z,k,n,bad,2015,\n\np,L,007\n")
    write_text(f"{scratch}/address", "all.txt", "007,ELM,\n")
    db = _db()
    warehouse.register_tables(spark, db, f"{scratch}/tax", f"{scratch}/address", f"{scratch}/db")
    warehouse.register_tables(spark, db, f"{scratch}/tax", f"{scratch}/address", f"{scratch}/db")
    rows = sorted(((r.folio, r.tax_paid, r.current_land_value) for r in warehouse.table(spark, db, "tax").collect()), key=str)
    assert rows == sorted([("", 2.5, 1.0), (None, None, None), ("007", None, None)], key=str)
    assert [tuple(r) for r in warehouse.table(spark, db, "address").collect()] == [("007", "ELM", "")]
    spark.sql(f"DROP TABLE {db}.tax_lines")
    assert os.path.exists(f"{scratch}/tax/all.txt")


def test_overwrite_load_twice_leaves_one_copy(spark, scratch):
    write_text(f"{scratch}/files", "2014.csv", "p,L,1,c,z,k,n,1,2014,1\n")
    write_text(f"{scratch}/files", "2015.csv", "p,L,2,c,z,k,n,1,2015,2\np,L,2,c,z,k,n,1,2015,2\n")
    write_text(f"{scratch}/files", "2009.csv", "p,L,3,c,z,k,n,1,2009,3\n")
    os.makedirs(f"{scratch}/tax")
    write_text(f"{scratch}/tax", "old.txt", "p,L,9,c,z,k,n,1,2000,9\n")
    os.makedirs(f"{scratch}/address")
    db = _db()
    warehouse.register_tables(spark, db, f"{scratch}/tax", f"{scratch}/address", f"{scratch}/db")
    for _ in range(2):
        warehouse.load_overwrite(spark, db, "tax", f"{scratch}/files/201*.csv")
    folios = sorted(r.folio for r in warehouse.table(spark, db, "tax").collect())
    assert folios == ["1", "2", "2"]


def test_warehouse_job_twice_gives_the_same_statement(spark, scratch):
    write_text(f"{scratch}/files", "2014.csv", "p,L,,c,z,k,n,1,2014,1\np,L,7,c,z,k,n,1,2014,\n")
    write_text(f"{scratch}/files", "Address-1.csv", ",BLANK,V0\n7,ELM,V1\n7,ELM,V1\n")
    db = _db()
    first = sorted((tuple(r) for r in warehouse.run_warehouse_job(spark, db, f"{scratch}/db", f"{scratch}/files/201*.csv", f"{scratch}/files/Address*.csv").collect()), key=str)
    again = sorted((tuple(r) for r in warehouse.run_warehouse_job(spark, db, f"{scratch}/db", f"{scratch}/files/201*.csv", f"{scratch}/files/Address*.csv").collect()), key=str)
    assert first == again == sorted([("", "BLANK", "V0", 1.0), ("7", "ELM", "V1", None), ("7", "ELM", "V1", None)], key=str)


def test_reload_replaces_only_delivered_years(spark, scratch):
    roll = spark.createDataFrame(
        [("a", "1", 2014, 1.0, "2014.csv"), ("b", "2", 2015, 2.0, "2015.csv"), ("c", "3", 2015, 3.0, "2015-02.csv")],
        "pid string, folio string, tax_assessment_year int, tax_paid double, source_file string",
    ).selectExpr(
        "pid", "'L' AS legal_type", "folio", "CAST(NULL AS STRING) AS land_coordinate", "'Z' AS zone_name",
        "CAST(NULL AS STRING) AS zone_category", "CAST(NULL AS STRING) AS plan", "CAST(NULL AS DOUBLE) AS current_land_value",
        "tax_assessment_year", "tax_paid", "source_file", "CAST(NULL AS TIMESTAMP) AS received_at",
    )
    path = f"{scratch}/roll"
    reload.create_roll_table(roll, path)
    untouched = sorted(os.listdir(f"{path}/file_year=2014"))
    delivery = lines_df(spark, ["p,L,9,c,z,k,n,1,2015,9", "", "p,L,9,c,z,k,n,1,2015,9"], file_name="2015-03.csv").selectExpr("*", "CAST(NULL AS TIMESTAMP) AS received_at")
    reload.reload_years(delivery, path)
    once = sorted((r.folio, r.source_file) for r in reload.read_roll_table(spark, path).collect())
    reload.reload_years(delivery, path)
    twice = sorted((r.folio, r.source_file) for r in reload.read_roll_table(spark, path).collect())
    assert once == twice == [("1", "2014.csv"), ("9", "2015-03.csv"), ("9", "2015-03.csv")]
    assert sorted(os.listdir(f"{path}/file_year=2014")) == untouched


def test_quarantine_sets_bad_lines_aside(spark, scratch):
    lines = lines_df(spark, ["p,L,7,c,z,k,n,1,2015,2.5", "p,L,7", "", "PID,LEGAL_TYPE,FOLIO,a,b,c,d,e,f,TAX_PAID"]).selectExpr("*", "CAST(NULL AS TIMESTAMP) AS received_at")
    quarantine.run_quarantine(lines, f"{scratch}/good", f"{scratch}/bad")
    status = {r.byte_offset: r.status for r in quarantine.statuses(spark, f"{scratch}/good", f"{scratch}/bad").collect()}
    assert status == {0: "ok", 100: "too_few_fields", 200: "blank", 300: "bad_amount"}
    good = spark.read.parquet(f"{scratch}/good").collect()
    assert len(good) == 1 and good[0].tax_paid == 2.5
    bad = spark.read.parquet(f"{scratch}/bad").collect()
    assert sorted(r.line for r in bad) == sorted(["p,L,7", "", "PID,LEGAL_TYPE,FOLIO,a,b,c,d,e,f,TAX_PAID"])
