"""The three readings of random lines against a plain-Python statement of the rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from millrate.sources import dialects

# Java's \s: ASCII white space only.
WS = "[ \t\n\x0b\f\r]"
DECIMAL = re.compile(WS + r"*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)" + WS + "*")
INTEGER = re.compile(WS + r"*([+-]?[0-9]+)" + WS + "*")

# Field values made up for the test, mixing clean and malformed text.
FIELDS = [
    "", " ", "\\N", "abc", "N/A", "TBD", "12", " 12 ", "-3.5", "+.5", "1e3", "1.2E+04", "1.", ".",
    "1.2.3", "NaN", "Infinity", "٣", "\t7\t", "0x1A", "1d", "2015", "99999999999", "007", '"z',
]


def decimal(value):
    if value is None:
        return None
    m = DECIMAL.fullmatch(value)
    return float(m.group(1)) if m else None


def integer(value):
    if value is None:
        return None
    m = INTEGER.fullmatch(value)
    if not m:
        return None
    n = int(m.group(1))
    return n if -(2**31) <= n < 2**31 else None


def expected(line):
    body = line[:-1] if line.endswith("\r") else line
    f = body.split(",")

    def get(i):
        return f[i] if i < len(f) else None

    # Strict: drop trailing empty fields, then need ten fields and a decimal tenth.
    t = list(f)
    while t and t[-1] == "":
        t.pop()
    strict_ok = len(t) >= 10 and DECIMAL.fullmatch(t[9]) is not None
    strict = (strict_ok, t[2] if strict_ok else None, decimal(t[9]) if strict_ok else None)
    if body == "":
        return None, None, strict

    def row(text):
        return tuple(text(get(i)) for i in range(7)) + (decimal(get(7)), integer(get(8)), decimal(get(9)))

    lenient = row(lambda v: None if v is None or v == "" else v)
    warehouse = row(lambda v: None if v is None or v == "\\N" else v)
    return lenient, warehouse, strict


lines = st.lists(
    st.tuples(st.lists(st.sampled_from(FIELDS), min_size=0, max_size=12), st.booleans()).map(
        lambda t: ",".join(t[0]) + ("\r" if t[1] else "")
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=lines)
def test_readings_match_the_rules(spark, batch):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(batch)], "byte_offset long, line string")
    cols = ["pid", "legal_type", "folio", "land_coordinate", "zone_name", "zone_category", "plan",
            "current_land_value", "tax_assessment_year", "tax_paid"]
    lenient = {r.byte_offset: tuple(r[c] for c in cols) for r in dialects.read_tax(df, dialects.LENIENT, keep=("byte_offset",)).collect()}
    warehouse = {r.byte_offset: tuple(r[c] for c in cols) for r in dialects.read_tax(df, dialects.WAREHOUSE, keep=("byte_offset",)).collect()}
    strict = {r.byte_offset: (r.strict_ok, r.folio, r.tax_paid) for r in dialects.payments_strict(df, keep=("byte_offset",), fail=False).collect()}
    for i, line in enumerate(batch):
        want_l, want_w, want_s = expected(line)
        assert lenient.get(i) == want_l, line
        assert warehouse.get(i) == want_w, line
        assert strict[i] == want_s, line


JVM_DOUBLE = re.compile(r"[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)")
# Address and totals pieces made up for the test.
ADDRESS_FIELDS = ["", "\\N", "007", " 007", "ELM ST", "unit 4", "V6A 1A1", "v6a1a1", "É", "\t"]
TOTAL_TEXT = ["25.0", "1.0E7", "4.9E-324", "NaN", "-0.5", "abc", "", "1e", "Infinity"]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(st.tuples(st.lists(st.sampled_from(ADDRESS_FIELDS), max_size=5), st.booleans()), min_size=1, max_size=40))
def test_address_readings_match_the_rules(spark, batch):
    raw = [",".join(f) + ("\r" if cr else "") for f, cr in batch]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(raw)], "byte_offset long, line string")
    got_l = {r.byte_offset: (r.folio, r.street_name, r.postal_code) for r in dialects.read_address(df, keep=("byte_offset",)).collect()}
    got_w = {r.byte_offset: (r.folio, r.street_name, r.postal_code) for r in dialects.read_address(df, dialects.WAREHOUSE, keep=("byte_offset",)).collect()}
    for i, line in enumerate(raw):
        body = line[:-1] if line.endswith("\r") else line
        if body == "":
            assert i not in got_l and i not in got_w
            continue
        f = body.split(",") + [None, None, None]
        assert got_l[i] == tuple(None if v == "" else v for v in f[:3]), line
        assert got_w[i] == tuple(None if v == "\\N" else v for v in f[:3]), line


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(st.tuples(st.sampled_from(["007", "", " 8"]), st.sampled_from(["\t", " ", "  ", "\t\t"]), st.sampled_from(TOTAL_TEXT)), min_size=1, max_size=30))
def test_saved_totals_match_the_rules(spark, batch):
    raw = [folio + sep + total for folio, sep, total in batch]
    parsed = []
    for line in raw:
        f = re.split(WS, line)
        ok = len(f) >= 2 and JVM_DOUBLE.fullmatch(f[1]) is not None
        parsed.append((ok, f[0], float(f[1]) if ok else None))
    good = [(i, line) for i, line in enumerate(raw) if parsed[i][0]]
    if good:
        df = spark.createDataFrame(good, "byte_offset long, line string")
        got = {r.byte_offset: (r.folio, r.total_tax_paid) for r in dialects.totals_strict(df, keep=("byte_offset",)).collect()}
        for i, _ in good:
            folio, value = got[i]
            assert folio == parsed[i][1]
            assert value == parsed[i][2] or (value != value and parsed[i][2] != parsed[i][2])
    bad = [(i, line) for i, line in enumerate(raw) if not parsed[i][0]]
    if bad:
        df = spark.createDataFrame(bad[:1], "byte_offset long, line string")
        try:
            dialects.totals_strict(df, keep=("byte_offset",)).count()
        except Exception:
            pass
        else:
            raise AssertionError(f"bad totals line was accepted: {bad[0][1]!r}")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=lines)
def test_line_status_matches_the_rules(spark, batch):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(batch)], "byte_offset long, line string")
    got = {r.byte_offset: r.status for r in dialects.tax_line_status(df, keep=("byte_offset",)).collect()}
    for i, line in enumerate(batch):
        body = line[:-1] if line.endswith("\r") else line
        f = body.split(",")
        if body == "":
            want = "blank"
        elif len(f) < 10:
            want = "too_few_fields"
        elif re.fullmatch(WS + "*", f[9]):
            want = "missing_amount"
        elif DECIMAL.fullmatch(f[9]) is None:
            want = "bad_amount"
        else:
            want = "ok"
        assert got[i] == want, line
        assert (want == "ok") == expected(line)[2][0], line
