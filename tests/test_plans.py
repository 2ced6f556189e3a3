"""Physical plans: pruning and pushdown reach the scan, sums are partial before
the shuffle, and nothing is evaluated in Python."""

from __future__ import annotations

import pytest
from millrate.plans import reports as rp
from tests.conftest import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_filter_reaches_the_scan(spark, small):
    plan = plan_text(rp.high_tax_rows(spark, small))
    assert "PushedFilters" in plan
    assert "EqualTo(tax_assessment_year,2015)" in plan and "GreaterThan(tax_paid,350000.0)" in plan


def test_projection_prunes_the_scan(spark, small):
    plan = plan_text(rp.projected_tax_columns(spark, small))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and all("pid" not in line and "zone_name" not in line for line in read_schema)


def test_sum_is_partial_before_the_shuffle_and_before_the_join(spark, small):
    plan = plan_text(rp.statement(spark, small))
    assert "partial_sum" in plan
    first_partial = plan.index("partial_sum")
    assert "Exchange" in plan[first_partial:]
    tree = plan.split("\n\n")[0]
    join_at = min(i for i in (tree.find("SortMergeJoin"), tree.find("BroadcastHashJoin"), tree.find("ShuffledHashJoin")) if i >= 0)
    assert tree.find("HashAggregate", join_at) > join_at


@pytest.mark.parametrize("report", [
    rp.total_by_folio, rp.statement, rp.address_payment_pairs, rp.payments_by_folio, rp.dominant_folios,
    rp.tax_quantiles_by_year, rp.folio_key_anomalies,
])
def test_no_python_evaluation(spark, small, report):
    plan = plan_text(report(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("report,merge", [
    (rp.dominant_folios, "approx_top_k_combine"),
    (rp.distinct_folios_by_year, "hll_union_agg"),
    (rp.tax_quantiles_by_year, "kll_merge_agg_double"),
])
def test_sketches_merge_in_two_levels(spark, small, report, merge):
    plan = plan_text(report(spark, small))
    assert merge in plan and "SPARK_PARTITION_ID" in plan.upper()
    assert plan.count("Exchange") >= 2


def test_positions_come_from_a_checkpointed_sort(spark, small):
    plan = plan_text(rp.statement_by_postal_code(spark, small))
    assert "ExistingRDD" in plan and "BroadcastHashJoin" in plan
