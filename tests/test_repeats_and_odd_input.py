"""Equal payments of one folio, lines that one route rejects, and values that must or must not fail a job."""

from __future__ import annotations

import pytest
from conftest import lines_df
from pyspark.sql import functions as F

from millrate.operators import aggregates, joins, relational, sketches
from millrate.plans import reload
from millrate.plans.reconciliation import compare_routes
from millrate.schemas import ROLL_COLUMNS


def _tax_line(folio, amount):
    return f"p,LAND,{folio},c,z,k,pl,1,2014,{amount}"


def test_routes_list_rejected_lines_and_markers(spark):
    tax = lines_df(spark, [_tax_line("1", "5.0"), _tax_line("2", "5.0"), _tax_line("2", "x"), _tax_line("", "7"), _tax_line("\\N", "8")])
    addresses = lines_df(spark, ["1,ELM,V1V 1V1", "2,OAK", "2,OAK,V1V 1V1", ",ASH,V1V 1V1", "\\N,FIR,V1V 1V1"])
    got = compare_routes(tax, addresses, lines_df(spark, ["2\t9.0", "bad", "2\t3.0"])).collect()
    by_street = {(r["street_name"], r["postal_code"]): r for r in got}
    assert not [k for k in by_street if k[0] == "ELM"]
    assert by_street["OAK", None]["strict_rows"] == 0 and by_street["OAK", None]["lenient_rows"] == 1
    assert (by_street["OAK", None]["saved_rows"], by_street["OAK", None]["saved_total"]) == (2, 9.0)
    assert {k[0] for k in by_street} == {"OAK", "ASH", "FIR"}


def test_equal_payments_are_spread(spark):
    tax = spark.range(100_000).select(F.lit("7").alias("folio"), F.lit(2014).alias("tax_assessment_year"), F.lit(5.0).alias("tax_paid"))
    address = spark.createDataFrame([("7", "ELM", "V")], "folio string, street_name string, postal_code string")
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in plain}
    for k, v in plain.items():
        spark.conf.set(k, v)
    try:
        joined = joins.join_inner(address, tax, rows_per_task=5000)
        assert joined.groupBy(F.spark_partition_id()).count().count() >= 5 and joined.count() == 100_000
        chunks = aggregates.group_by_folio_chunks(tax, 100_000).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(chunks) >= 6 and sum(c["n_payments"] for c in chunks) == 100_000


def test_empty_folio_counts_as_one(spark):
    tax = spark.createDataFrame([("", 2014), (None, 2014), (None, 2015)], "folio string, tax_assessment_year int")
    got = {r[0]: r[1] for r in sketches.approx_distinct_folios_by_year(tax).collect()}
    assert got == {2014: 1.0, 2015: 0.0}


def test_blank_delivery_clears_its_year(spark, scratch):
    lines = lines_df(spark, [_tax_line("1", "5.0")], "2014.csv").withColumn("received_at", F.lit("2015-01-01").cast("timestamp"))
    roll = reload.delivered_rows(lines).unionByName(reload.delivered_rows(lines.withColumn("file_name", F.lit("2015.csv"))))
    reload.create_roll_table(roll, f"{scratch}/roll")
    reload.reload_years(lines.withColumn("line", F.lit("")), f"{scratch}/roll")
    left = reload.read_roll_table(spark, f"{scratch}/roll")
    assert left.columns == list(ROLL_COLUMNS) and [r["source_file"] for r in left.collect()] == ["2015.csv"]


def test_union_counts_of_missing_years(spark):
    tax = spark.createDataFrame([("p", "2013.csv")], "pid string, source_file string")
    assert [tuple(r) for r in relational.union_count_audit(tax).collect()] == [("2014", 0, 0), ("2015", 0, 0), ("union", 0, 0)]
