"""Ledger runs and repairs on small rows made up for the tests."""

from __future__ import annotations

from millrate.plans import ledger, repairs, reviews
from millrate.session import fresh_dir
from tests.conftest import plan_text

FILES = "run_id long, file_name string"
TOTALS = "run_id long, folio string, total_tax_paid double"


def _lines(spark, **files):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines):
            folio, _, amount = line.partition("=")
            rows.append((f"{name}.csv", i, f"p,LAND,{folio},,,,,1,2010,{amount}" if amount else line))
    return spark.createDataFrame(rows, "file_name string, byte_offset long, line string")


def test_extending_a_run_twice_changes_nothing(spark):
    lines = _lines(spark, old=["a=5"], new=["a=1.5", "b=2", "b=2", "broken"])
    files = spark.createDataFrame([(3, "old.csv"), (2, "new.csv")], FILES)
    totals = spark.createDataFrame([(3, "a", 10.0), (3, "c", 1.0), (2, "a", 99.0)], TOTALS)
    run = ledger.extend_latest_run(lines, files, totals, fresh_dir(spark, "ledger-run"))
    assert run.run_id == 4
    saved = spark.read.parquet(run.totals)
    assert {(r.folio, r.total_tax_paid) for r in saved.collect()} == {("a", 11.5), ("b", 4.0), ("c", 1.0)}
    assert [r.line for r in spark.read.parquet(run.bad_lines).collect()] == ["broken"]
    read = spark.read.parquet(run.files)
    assert {(r.run_id, r.file_name) for r in read.collect()} == {(4, "old.csv"), (4, "new.csv")}

    again = ledger.extend_latest_run(lines, files.union(read), totals.union(saved), fresh_dir(spark, "ledger-run"))
    assert again.run_id == 5
    assert {(r.folio, r.total_tax_paid) for r in spark.read.parquet(again.totals).collect()} == {("a", 11.5), ("b", 4.0), ("c", 1.0)}


def test_first_run_starts_from_nothing(spark):
    lines = _lines(spark, new=["a=1"])
    run = ledger.extend_latest_run(
        lines, spark.createDataFrame([], FILES), spark.createDataFrame([], TOTALS), fresh_dir(spark, "ledger-run")
    )
    assert run.run_id == 1
    assert [tuple(r) for r in spark.read.parquet(run.totals).collect()] == [(1, "a", 1.0)]


def test_drift_lists_changed_and_one_sided_totals(spark):
    lines = _lines(spark, f=["a=5", "b=2", "d=3"], other=["a=100"])
    files = spark.createDataFrame([(1, "f.csv"), (1, "withdrawn.csv")], FILES)
    totals = spark.createDataFrame([(1, "a", 5.001), (1, "b", 2.5), (1, "c", 1.0)], TOTALS)
    got = {tuple(r) for r in ledger.totals_drift(lines, files, totals).collect()}
    assert got == {(1, "b", 2.5, 2.0), (1, "c", 1.0, None), (1, "d", None, 3.0)}


def test_repaired_roll_keeps_every_row(spark):
    good, other = "1" * 12, "2" * 12
    rows = [("p", f" {good} "), ("p", None), ("p", "12"), ("q", good), ("q", other), ("q", ""), (None, "x"), ("", None), ("p", good + "\n")]
    tax = spark.createDataFrame(rows, "pid string, folio string")
    path = fresh_dir(spark, "repaired-roll")
    repairs.write_recovered_folios(tax, path)
    got = sorted((str(r.pid), str(r.folio), r.folio_from) for r in spark.read.parquet(path).collect())
    want = [("p", good, "own"), *[("p", good, "parcel")] * 3, ("q", good, "own"), ("q", other, "own")]
    want += [("q", "None", "none"), ("None", "None", "none"), ("", "None", "none")]
    assert got == sorted(want)


def test_unusual_bills_stay_where_they_are(spark):
    rows = [(f"{i}", 2010, 10.0 + i, zone, 1000.0) for i, zone in enumerate(["a", "a", "a", "a", None, None, None])]
    rows += [("x", 2010, 100.0, "a", 1000.0), ("x", 2010, 100.0, "a", 1000.0), ("y", 2010, 1.0, None, 1000.0), ("z", 2011, 5.0, "a", 10.0)]
    # None of these is a bill.
    rows += [("", 2010, 1e6, "a", 1.0), (None, 2010, 1e6, "a", 1.0), ("0", None, 1e6, "a", 1.0), ("v", 2010, None, "a", 1.0), ("w", 2010, 1e6, "a", 0.0), ("w", 2011, 1e6, "a", None)]
    tax = spark.createDataFrame(rows, "folio string, tax_assessment_year int, tax_paid double, zone_category string, current_land_value double")
    found = reviews.unusual_bills(tax)
    assert sorted((r["folio"], r["zone_category"], r["total_tax_paid"], r["zone_rate"]) for r in found.collect()) == [
        ("x", "a", 200.0, 0.012), ("y", None, 1.0, (0.014 + 0.015) / 2)
    ]
    # All bills of a zone would meet in one task if they were dealt by zone.
    assert "hashpartitioning" not in plan_text(found)


def test_reviews_of_an_empty_roll_are_empty(spark):
    tax = spark.createDataFrame(
        [], "folio string, tax_assessment_year int, tax_paid double, zone_category string, current_land_value double"
    )
    address = spark.createDataFrame([("a", "ELM", None)], "folio string, street_name string, postal_code string")
    assert reviews.arrears(tax, address).count() == 0
    assert reviews.postal_area_totals(address, tax).count() == 0
    assert reviews.unusual_bills(tax).count() == 0
