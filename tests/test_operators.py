"""Operators on small hand-built relations, with odd rows, and their laws."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrate.operators import aggregates, joins, ordering, quality, relational, sketches
from millrate.operators.skew import heavy_keys, hot_key_buckets, salted_join
from tests.conftest import plan_text
from millrate.schemas import ROLL_COLUMNS

TAX_DDL = (
    "pid string, legal_type string, folio string, land_coordinate string, zone_name string, "
    "zone_category string, plan string, current_land_value double, tax_assessment_year int, "
    "tax_paid double, source_file string, received_at timestamp"
)
ADDRESS_DDL = "folio string, street_name string, postal_code string"


def roll(spark, rows):
    """Roll rows from (pid, folio, year, tax_paid[, source_file])."""
    full = []
    for r in rows:
        pid, folio, year, paid = r[:4]
        source = r[4] if len(r) > 4 else f"{year or 2015}.csv"
        full.append((pid, "LAND", folio, None, "Z", None, None, None, year, paid, source, None))
    return spark.createDataFrame(full, TAX_DDL)


def addresses(spark, rows):
    return spark.createDataFrame(rows, ADDRESS_DDL)


def test_sum_skips_nulls_and_keeps_null_groups(spark):
    tax = roll(spark, [("a", "007", 2015, 5.0), ("b", "007", 2015, None), ("c", "007", 2014, 5.0),
                       ("d", "008", 2015, None), ("e", "008", 2015, None), ("f", None, 2015, 1.0),
                       ("g", "009", 2015, 0.0), ("h", "009", 2015, 0.0), ("i", "", 2015, 2.0), ("j", " 007", 2015, 3.0)])
    got = {r.folio: r.total_tax_paid for r in aggregates.total_by_folio(tax).collect()}
    assert got == {"007": 10.0, "008": None, None: 1.0, "009": 0.0, "": 2.0, " 007": 3.0}
    strict = {r.folio: r.total for r in aggregates.total_by_folio_strict(tax).collect()}
    assert strict == {"007": 10.0, "009": 0.0, "": 2.0, " 007": 3.0}


def test_statement_keeps_all_null_total_and_repeated_addresses(spark):
    tax = roll(spark, [("a", "007", 2015, None), ("b", "008", 2015, 4.0), ("c", None, 2015, 1.0), ("d", "", 2015, 2.0)])
    addr = addresses(spark, [("007", "ELM", "V1"), ("008", "OAK", None), ("008", "OAK", None), ("009", "PINE", "V2"),
                             (None, "X", "V3"), ("", "EMPTY", "V4")])
    rows = sorted(tuple(r) for r in joins.join_address_totals(addr, tax).collect())
    assert rows == [("", "EMPTY", "V4", 2.0), ("007", "ELM", "V1", None), ("008", "OAK", None, 4.0), ("008", "OAK", None, 4.0)]
    keep = joins.join_keep_keys(addr, tax).collect()
    assert all(r.folio == r.totals_folio for r in keep) and len(keep) == 4


def test_join_inner_duplicates_and_type(spark):
    tax = roll(spark, [("a", "007", 2015, 1.0), ("b", "007", 2015, 2.0), ("c", "007", 2015, None),
                       ("d", None, 2015, 1.0), ("e", "", 2015, 9.0), ("f", "008", 2015, 1.0)])
    addr = addresses(spark, [("007", "ELM", "V1"), ("007", "ELM", "V1"), (None, "X", "V3"), ("", "E", "V4")])
    rows = joins.join_inner(addr, tax, "INNER").collect()
    assert len(rows) == 2 * 3 + 1
    assert sorted(r.tax_paid for r in rows if r.folio == "") == [9.0]
    with pytest.raises(ValueError):
        joins.join_inner(addr, tax, "left")


def test_filters(spark):
    tax = roll(spark, [("a", "007", 2015, 350000.00), ("b", "007", 2015, 350000.01), (None, "007", 2015, 4e6),
                       ("", "008", None, 4e6), ("c", "009", 2015, None)])
    assert [r.tax_paid for r in relational.filter_high_tax(tax).collect()] == [350000.01, 4e6]
    assert relational.filter_missing_pid(tax).count() == 1
    assert relational.project_columns(tax).columns == ["folio", "tax_paid", "assessment_year"]


def test_counts_and_union(spark):
    tax = roll(spark, [("a", "1", 2014, 1.0, "2014.csv"), (None, "2", 2013, 1.0, "2014-02.csv"), ("b", "3", 2015, 1.0, "2015.csv"),
                       ("b", "3", 2015, 1.0, "2015.csv"), ("c", "4", 2016, 1.0, "2016.csv")])
    assert tuple(relational.count_records(tax).collect()[0]) == (4, 5)
    assert tuple(relational.count_records(tax.where("false")).collect()[0]) == (0, 0)
    audit = {r.source: (r.pid_count, r.row_count) for r in relational.union_count_audit(tax).collect()}
    assert audit == {"2014": (1, 2), "2015": (2, 2), "union": (3, 4)}
    assert relational.union_years(tax).count() == 4
    none = {r.source: (r.pid_count, r.row_count) for r in relational.union_count_audit(tax, 1999, 2000).collect()}
    assert none == {"1999": (0, 0), "2000": (0, 0), "union": (0, 0)}
    late = [tuple(r)[:3] for r in relational.late_roll_rows(tax).collect()]
    assert late == [("2014-02.csv", 2013, 1)]


def test_repeated_rows_counts_copies_with_nulls(spark):
    tax = roll(spark, [(None, "1", None, None), (None, "1", None, None), ("a", "2", 2015, 1.0)])
    rows = relational.repeated_rows(tax).collect()
    assert len(rows) == 1 and rows[0].copies == 2 and rows[0].pid is None


def test_group_by_folio_sorts_with_nulls_first(spark):
    tax = roll(spark, [("a", "7", 2015, 2.0), ("b", "7", None, 5.0), ("c", "7", 2015, None), ("d", "7", 2015, 2.0), ("e", None, 2014, 1.0)])
    got = {r.folio: ([tuple(p) for p in r.payments], r.n_payments) for r in aggregates.group_by_folio(tax).collect()}
    assert got["7"] == ([(None, 5.0), (2015, None), (2015, 2.0), (2015, 2.0)], 4)
    assert got[None] == ([(2014, 1.0)], 1)


def test_unmatched_and_many_addresses(spark):
    tax = roll(spark, [("a", "1", 2015, 1.0), ("b", "2", 2015, 1.0), ("c", None, 2015, 1.0), ("d", "2", 2015, 1.0)])
    addr = addresses(spark, [("2", "A", None), ("2", "A", None), ("2", "B", None), ("3", "C", "V"), (None, "D", "V"), ("4", "A", "x"), ("4", "a", "x")])
    side = sorted(tuple(r) for r in joins.unmatched_folios(tax, addr).collect())
    assert side == [("1", "no_address"), ("3", "no_tax"), ("4", "no_tax")]
    many = sorted(tuple(r) for r in joins.folios_with_many_addresses(addr).collect())
    assert many == [("2", 2, 3), ("4", 2, 2)]


def test_folio_kinds(spark):
    tax = roll(spark, [("a", None, 1, 1.0), ("a", "", 1, 1.0), ("a", "\\N", 1, 1.0), ("a", " 123456789012", 1, 1.0),
                       ("a", "12345678901", 1, 1.0), ("a", "123456789012", 1, 1.0), ("a", "12345678901x", 1, 1.0)])
    got = {(r.table_name, r.kind): r.rows for r in quality.folio_key_anomalies({"tax_roll": tax}).collect()}
    assert got == {("tax_roll", "null"): 1, ("tax_roll", "empty"): 1, ("tax_roll", "marker"): 1,
                   ("tax_roll", "padded"): 1, ("tax_roll", "other"): 2}


def test_global_position_and_top_k(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(7)
    # Keep the sorted ranges in separate partitions so offsets across them are exercised.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = ordering.with_global_position(df, [F.col("v").desc()])
        parts = numbered.select(F.spark_partition_id().alias("p")).distinct().count()
        rows = numbered.collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts > 1
    assert sorted((r.position, r.v) for r in rows) == [(i, 999 - i) for i in range(1000)]
    top = ordering.top_k_with_position(df, [F.col("v").asc()], 5).collect()
    assert [(r.position, r.v) for r in top] == [(i, i) for i in range(5)]


def test_top_folios_ties_by_folio(spark):
    tax = roll(spark, [("a", "b", 1, 5.0), ("a", "a", 1, 5.0), ("a", "c", 1, 9.0), ("a", None, 1, 99.0), ("a", "d", 1, None)])
    got = [tuple(r) for r in aggregates.top_folios_by_total(tax, k=2).collect()]
    assert got == [(1, "c", 9.0), (2, "a", 5.0)]


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([("hot", float(i)) for i in range(300)] + [("k%d" % i, 1.0) for i in range(50)] + [(None, 1.0)],
                                "folio string, tax_paid double")
    small = spark.createDataFrame([("hot", "H"), ("hot", "H2"), ("k1", "K"), ("zz", "Z"), (None, "N")], "folio string, street_name string")
    got = sorted((tuple(r) for r in salted_join(big, small, "folio", share=0.05, rows_per_task=40).collect()), key=str)
    want = sorted((tuple(r) for r in small.join(big, "folio").select("folio", "street_name", "tax_paid").collect()), key=str)
    assert got == want and len(got) == 601
    hot = heavy_keys(big, "folio", 0.05).collect()
    assert [r.folio for r in hot] == ["hot"]
    assert hot_key_buckets(big, "folio", 0.05, 40) == {"hot": 8}
    plan = plan_text(salted_join(big, small, "folio", share=0.05, rows_per_task=40))
    assert "monotonically_increasing_id" in plan and "_salt" in plan


def test_sketch_bounds_against_exact_counts(spark):
    rows = [("a", "hot", 2015, float(i)) for i in range(500)] + [("a", f"f{i}", 2015 if i % 2 else 2014, float(i)) for i in range(1500)]
    tax = roll(spark, rows)
    top = {r.folio: r.approx_rows for r in sketches.approx_top_folios(tax, share=0.01).collect()}
    assert set(top) == {"hot"} and abs(top["hot"] - 500) <= 0.01 * 2000 / 2
    distinct = {r.tax_assessment_year: r.distinct_folios for r in sketches.approx_distinct_folios_by_year(tax).collect()}
    assert abs(distinct[2015] - 751) <= 0.05 * 751 and abs(distinct[2014] - 750) <= 0.05 * 750
    q = {r.tax_assessment_year: r for r in sketches.approx_tax_quantiles_by_year(tax).collect()}
    values = sorted(float(i) for i in range(500)) + sorted(float(i) for i in range(1500) if i % 2)
    values.sort()
    for p, v in ((0.5, q[2015].p50), (0.9, q[2015].p90), (0.99, q[2015].p99)):
        at_most = sum(1 for x in values if x <= v) / len(values)
        assert abs(at_most - p) <= 0.01


def test_sample_is_a_sub_multiset_of_about_the_right_size(spark):
    tax = roll(spark, [("a", str(i % 50), 2015, float(i)) for i in range(20000)])
    sample = relational.sample_rows(tax, 0.01, seed=7)
    n, f = 20000, 0.01
    assert abs(sample.count() - n * f) <= 5 * math.sqrt(n * f * (1 - f)) + 1
    assert sample.exceptAll(tax).count() == 0


def test_preview_rows_are_rows_of_the_table(spark):
    tax = roll(spark, [("a", str(i), 2015, float(i)) for i in range(30)])
    preview = relational.preview_rows(tax, 10)
    assert preview.count() == 10 and preview.exceptAll(tax).count() == 0
    assert ROLL_COLUMNS == preview.columns


amounts = st.lists(st.tuples(st.sampled_from(["1", "2", "3", None, ""]), st.one_of(st.none(), st.integers(-1000, 10**7))), max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=amounts)
def test_totals_add_up_and_join_size_is_sum_of_products(spark, rows):
    tax = roll(spark, [("p", f, 2015, None if a is None else a / 100.0) for f, a in rows])
    totals = aggregates.total_by_folio(tax).collect()
    want = sum(a / 100.0 for _, a in rows if a is not None)
    assert math.isclose(sum(r.total_tax_paid or 0.0 for r in totals), want, abs_tol=1e-6)
    addr = addresses(spark, [("1", "A", "V"), ("1", "B", "V"), ("2", "C", None), ("", "E", "V")])
    m = {"1": 2, "2": 1, "": 1}
    expected = sum(m.get(f, 0) for f, _ in rows if f is not None)
    assert joins.join_inner(addr, tax).count() == expected


def test_chunked_lists_rebuild_the_full_lists(spark):
    rows = [("a", "hot", 2000 + i % 7, float(i % 13)) for i in range(500)] + [("a", "x", None, 1.0), ("a", None, 2015, None)]
    tax = roll(spark, rows)
    chunks = aggregates.group_by_folio_chunks(tax, chunk_size=40).collect()
    assert max(r.n_payments for r in chunks) <= 40
    rebuilt = {}
    for r in sorted(chunks, key=lambda r: (str(r.folio), r.chunk)):
        rebuilt.setdefault(r.folio, []).extend(tuple(p) for p in r.payments)
    full = {r.folio: [tuple(p) for p in r.payments] for r in aggregates.group_by_folio(tax).collect()}
    assert rebuilt == full


def test_sketches_on_empty_and_all_null_input(spark):
    tax = roll(spark, [("a", None, 2015, None), ("b", None, None, 1.0)])
    assert heavy_keys(tax, "folio", 0.01).count() == 0
    assert sketches.approx_top_folios(tax.where("false")).count() == 0
    distinct = [tuple(r) for r in sketches.approx_distinct_folios_by_year(tax).collect()]
    assert distinct == [(2015, 0.0)]
    assert sketches.approx_tax_quantiles_by_year(tax).count() == 0
    addr = addresses(spark, [("1", "A", "V")])
    assert joins.join_inner(addr, tax).count() == 0


def test_salting_on_the_real_roll_matches_a_plain_join(spark, data_root):
    folder = f"{data_root}/sf0.01"
    tax = spark.read.parquet(f"{folder}/tax_roll.parquet")
    address = spark.read.parquet(f"{folder}/property_address.parquet")
    # A small target per task makes the hot folio split into many salts here.
    salted = joins.join_inner(address, tax, rows_per_task=100)
    plain = address.join(tax.select("folio", "tax_paid"), "folio").select("folio", "street_name", "postal_code", "tax_paid")
    assert "_salt" in plan_text(salted)
    assert salted.count() == plain.count()
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
