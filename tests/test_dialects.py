"""Reading one line three ways: lenient, warehouse and strict."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from millrate.operators.quality import dialect_differences
from millrate.sources import dialects
from tests.conftest import lines_df, plan_text

# (line, strict, lenient, warehouse) as (folio, tax_paid); "fails" when the strict read rejects it.
CASES = [
    ("p,L,007,c,z,k,n,1,2015,2.5", ("007", 2.5), ("007", 2.5), ("007", 2.5)),
    ("p,L,007,c,z,k,n,1,2015,2.5,extra", ("007", 2.5), ("007", 2.5), ("007", 2.5)),
    ("p,L,007,c,z,k,n,bad,bad,2.5", ("007", 2.5), ("007", 2.5), ("007", 2.5)),
    ("p,L,,c,z,k,n,1,2015,2.5", ("", 2.5), (None, 2.5), ("", 2.5)),
    ("p,L,\\N,c,z,k,n,1,2015,2.5", ("\\N", 2.5), ("\\N", 2.5), (None, 2.5)),
    ("p,L,007,c,z,k,n,1,2015,", "fails", ("007", None), ("007", None)),
    ("p,L,007,c,z,k,n,1,2015,abc", "fails", ("007", None), ("007", None)),
    ("p,L,007", "fails", ("007", None), ("007", None)),
    ('p,L,007,c,"z,y",k,n,1,2015,2.5', ("007", 2015.0), ("007", 2015.0), ("007", 2015.0)),
    ("p,L,007,c,z,k,n,1,2015, 1.2E+04 ", ("007", 12000.0), ("007", 12000.0), ("007", 12000.0)),
    ("p,L,007,c,z,k,n,1,2015,5\r", ("007", 5.0), ("007", 5.0), ("007", 5.0)),
]


@pytest.mark.parametrize("line,strict,lenient,warehouse", CASES)
def test_one_line_three_ways(spark, line, strict, lenient, warehouse):
    df = lines_df(spark, [line])
    got_l = dialects.read_tax(df, dialects.LENIENT).select("folio", "tax_paid").collect()
    got_w = dialects.read_tax(df, dialects.WAREHOUSE).select("folio", "tax_paid").collect()
    assert [tuple(r) for r in got_l] == [lenient]
    assert [tuple(r) for r in got_w] == [warehouse]
    if strict == "fails":
        with pytest.raises(PySparkException):
            dialects.payments_strict(df).collect()
        relaxed = dialects.payments_strict(df, fail=False).collect()
        assert [tuple(r) for r in relaxed] == [(False, None, None)]
    else:
        assert [tuple(r) for r in dialects.payments_strict(df).collect()] == [strict]


def test_strict_read_fails_even_for_count(spark):
    df = lines_df(spark, ["p,L,007,c,z,k,n,1,2015,2.5", "PID,LEGAL_TYPE,FOLIO,a,b,c,d,e,f,TAX_PAID"])
    with pytest.raises(PySparkException):
        dialects.payments_strict(df).count()


def test_blank_lines_give_no_row_but_fail_strict(spark):
    df = lines_df(spark, ["", "\r", "p,L,007,c,z,k,n,1,2015,2.5"])
    assert dialects.read_tax(df).count() == 1
    assert dialects.read_tax(df, dialects.WAREHOUSE).count() == 1
    with pytest.raises(PySparkException):
        dialects.payments_strict(df).count()


def test_numbers_and_years(spark):
    df = lines_df(spark, ["a,b,c,d,e,f,g, 12.5 ,2015.0,N/A", "a,b,c,d,e,f,g,TBD, 2014 ,.5", "a,b,c,d,e,f,g,1e3,99999999999,-3"])
    rows = dialects.read_tax(df).select("current_land_value", "tax_assessment_year", "tax_paid").collect()
    assert [tuple(r) for r in rows] == [(12.5, None, None), (None, 2014, 0.5), (1000.0, None, -3.0)]


def test_text_fields_verbatim(spark):
    df = lines_df(spark, [" x ,strata ,007 ,c,MU-3,k,n,1,2015,2"])
    r = dialects.read_tax(df).collect()[0]
    assert (r.pid, r.legal_type, r.folio) == (" x ", "strata ", "007 ")


def test_address_readings(spark):
    df = lines_df(spark, ["007,UNIT 4, MAIN ST,V6A 1A1", "008,,", "\\N,ELM", "", "009\tOAK\tV5K 0A1"])
    lenient = [tuple(r) for r in dialects.read_address(df).collect()]
    assert lenient == [("007", "UNIT 4", " MAIN ST"), ("008", None, None), ("\\N", "ELM", None), ("009\tOAK\tV5K 0A1", None, None)]
    warehouse = [tuple(r) for r in dialects.read_address(df, dialects.WAREHOUSE).collect()]
    assert warehouse[1] == ("008", "", "") and warehouse[2] == (None, "ELM", None)
    tabbed = [tuple(r) for r in dialects.read_address(df, sep="\t").collect()]
    assert tabbed[-1] == ("009", "OAK", "V5K 0A1")


def test_strict_addresses(spark):
    good = lines_df(spark, ["007,ELM,V6A 1A1,extra", "008,, V6B"])
    assert [tuple(r) for r in dialects.address_strict(good).collect()] == [("007", "ELM", "V6A 1A1"), ("008", "", " V6B")]
    for bad in (["007,ELM,"], ["007,ELM"], [""]):
        with pytest.raises(PySparkException):
            dialects.address_strict(lines_df(spark, bad)).count()


def test_saved_totals(spark):
    good = lines_df(spark, ["007\t25.0", "008\t1.0E7", "009\t4.9E-324", "010\tNaN", "011 3.5 x"])
    rows = {r.folio: r.total_tax_paid for r in dialects.totals_strict(good).collect()}
    assert rows["007"] == 25.0 and rows["008"] == 1.0e7 and rows["009"] == 4.9e-324 and rows["011"] == 3.5
    assert rows["010"] != rows["010"]
    for bad in (["007  25.0"], ["007"], ["007\tabc"], [""]):
        with pytest.raises(PySparkException):
            dialects.totals_strict(lines_df(spark, bad)).count()


def test_line_status_matches_strict_acceptance(spark):
    lines = [
        "",
        "a,b,c",
        "a,b,c,d,e,f,g,h,i,",
        "a,b,c,d,e,f,g,h,i,  ",
        "PID,LEGAL_TYPE,FOLIO,a,b,c,d,e,f,TAX_PAID",
        "a,b,c,d,e,f,g,h,i,5,,",
        "a,b,c,d,e,f,g,h,i,5\r",
    ]
    df = lines_df(spark, lines)
    status = [r.status for r in dialects.tax_line_status(df, keep=("byte_offset",)).orderBy("byte_offset").collect()]
    assert status == ["blank", "too_few_fields", "missing_amount", "missing_amount", "bad_amount", "ok", "ok"]
    relaxed = dialects.payments_strict(df, keep=("byte_offset",), fail=False).orderBy("byte_offset")
    assert [r.strict_ok for r in relaxed.collect()] == [s == "ok" for s in status]


def test_dialect_differences_lists_only_disagreements(spark):
    df = lines_df(spark, ["p,L,007,c,z,k,n,1,2015,2.5", "p,L,,c,z,k,n,1,2015,2.5", "p,L,007,c,z,k,n,1,2015,", ""])
    diff = dialect_differences(df).orderBy("byte_offset").collect()
    assert [r.byte_offset for r in diff] == [100, 200]
    assert diff[0].lenient_folio is None and diff[0].warehouse_folio == "" and diff[0].strict_ok
    assert not diff[1].strict_ok and diff[1].strict_folio is None


def test_readers_stay_in_the_jvm(spark):
    df = lines_df(spark, ["p,L,007,c,z,k,n,1,2015,2.5"])
    plan = plan_text(dialects.read_tax(df).where(F.col("tax_paid") > 1))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
