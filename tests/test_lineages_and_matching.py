"""Properties across folio changes, slips matched by address, summaries and trends, on rows made up for the tests."""

from __future__ import annotations

import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from millrate import session
from millrate.operators import components
from millrate.plans import counter, lineages, revenue, trends
from millrate.session import fresh_dir
from tests.conftest import plan_text

ROLL = "folio string, tax_assessment_year int, tax_paid double, current_land_value double, zone_category string"


def test_properties_match_a_search(spark):
    rng = random.Random(4)
    names = [f"{i:03}" for i in range(120)] + ["", None]
    changes = [(rng.choice(names), rng.choice(names)) for _ in range(70)] + [(f"c{i:02}", f"c{i + 1:02}") for i in range(40)]
    changes += [("005", f"h{i}") for i in range(30)] + changes[:5] + [("007", "007")]
    roll = [(rng.choice(names), 2010, rng.choice([None, 1.5, 2.0]), None, None) for _ in range(400)]
    parent = {f: f for pair in changes for f in pair if f} | {r[0]: r[0] for r in roll if r[0]}

    def top(f):
        while parent[f] != f:
            f = parent[f]
        return f

    for a, b in changes:
        if a and b and top(a) != top(b):
            parent[max(top(a), top(b))] = min(top(a), top(b))
    expected = {}
    for f in parent:
        paid = [r[2] for r in roll if r[0] == f]
        expected.setdefault(top(f), []).append(paid)
    expected = {p: (len(fs), sum(x or 0 for f in fs for x in f) if any(x for f in fs for x in f) else None, sum(map(len, fs))) for p, fs in expected.items()}
    path = fresh_dir(spark, "properties")
    for old, new in [("old_folio", "new_folio"), ("new_folio", "old_folio")]:
        lineages.write_properties(spark.createDataFrame(roll, ROLL), spark.createDataFrame(changes, f"{old} string, {new} string"), f"{path}/{old}")
        folios = spark.read.parquet(f"{path}/{old}").collect()
        got = {}
        for r in folios:
            n, total, rows = got.get(r["property"], (0, None, 0))
            total = total if r["total_tax_paid"] is None else (total or 0) + r["total_tax_paid"]
            got[r["property"]] = (n + 1, total, rows + r["payment_rows"])
        assert got == expected


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_slips_match_all_pairs(spark):
    rng = random.Random(8)
    streets = ["OAK ST", "OAK AVE", "É", "ELM GROVE LANE", "A"]
    codes = ["V6B1A1", "V6B1A2", "V6C1A1", "V5", "X", "V6B1A1V6B1A1"]
    texts = [f"{s} {c}" for s in streets for c in codes]
    address = [(str(rng.randint(1, 40)), t) for t in texts for _ in range(rng.choice([1, 1, 2]))]
    slips = list(texts[:5])
    for _ in range(400):
        text = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(text) + 1)
            text[at : at + rng.randint(0, 1)] = rng.choice([[], ["V"], ["1"], [" "], ["É"]])
        slips.append("".join(text))
    got = counter.near_addresses(spark, spark.createDataFrame([(s,) for s in slips], "text string"), spark.createDataFrame(address, "folio string, text string"))
    got = {r["text"]: (r["distance"], r["candidates"], r["folio"] if r["candidates"] == 1 else None) for r in got.collect()}
    expected = {}
    for s in set(slips):
        near = {(_distance(s, t), f) for f, t in address}
        least = min(d for d, _ in near)
        if least <= 2:
            folios = {f for d, f in near if d == least}
            expected[s] = (least, len(folios), min(folios) if len(folios) == 1 else None)
    assert got == expected


def test_near_texts_share_one_of_few_keys(spark):
    rng = random.Random(5)
    pairs = [("QUARRYFIELD CT V2S0T9", "QUARRYFIELD CT V2S0T9"), ("", "A"), ("", "AB"), ("AB", "CD"), ("A", "")]
    for _ in range(4000):
        known = "".join(rng.choice("ABC") for _ in range(rng.randint(0, 13)))
        text = known
        for _ in range(rng.randint(1, 2)):
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(["", "A", "B", "É"]) + text[at + rng.randint(0, 1) :]
        pairs.append((known, text))
    rows = spark.createDataFrame(pairs, "known string, text string")
    keys = rows.withColumns({"k": counter._known_keys(F.col("known")), "w": counter._written_keys(F.col("text"))})
    assert keys.where("known != text AND NOT arrays_overlap(k, w)").count() == 0
    most = keys.agg(F.max(F.size("k")).alias("known"), F.max(F.size("w")).alias("written")).first()
    assert most["known"] <= 12 and most["written"] <= 49


def test_slips_without_a_text_and_repeated_rows(spark):
    address = [("1", "OAK ST V6B1A1"), ("1", "OAK ST V6B1A1"), ("2", "OAK ST V6B1A1"), ("3", None), ("1", "OAK ST V6B1A2"), ("4", "")]
    slips = ["OAK ST V6B1A1", "OAK ST V6B1A1", "OAK ST V6B1A3", None, "", "X", "ELM"]
    near = lambda slips, address: sorted(
        (r["text"], r["distance"], r["candidates"])
        for r in counter.near_addresses(
            spark, spark.createDataFrame([(s,) for s in slips], "text string"), spark.createDataFrame(address, "folio string, text string")
        ).collect()
    )
    assert near(slips, address) == [("", 0, 1), ("OAK ST V6B1A1", 0, 2), ("OAK ST V6B1A3", 1, 2), ("X", 1, 1)]
    assert near(slips, []) == near([], address) == []


def test_payments_are_booked_or_set_aside(spark):
    address = [("1", "Oak  St", "v6b 1a1"), ("2", " oak st ", "V6B1A2"), ("3", "Elm Rd", "V1V1V1"), ("3", "ELM RD", "V1V1V1"), ("", "Low Rd", "V9V9V9"), ("4", None, "V6B1A1")]
    slips = [(1, "OAK ST", "V6B1A1", 5.0), (2, "oak st", "V6B 1A9", 1.0), (3, "elm road", "v1v1v1", None), (4, "LOW RD", "V9V9V9", 2.0), (5, None, "V1V1V1", 3.0), (6, " ", "V1V1V1", 3.0)]
    path = fresh_dir(spark, "counter")
    counter.book_counter_payments(
        spark.createDataFrame(slips, "slip_id long, street_name string, postal_code string, amount double"),
        spark.createDataFrame(address, "folio string, street_name string, postal_code string"),
        f"{path}/booked",
        f"{path}/review",
    )
    assert sorted(map(tuple, spark.read.parquet(f"{path}/booked").collect())) == [(1, "1", 0, 1, 5.0), (3, "3", 2, 1, None)]
    assert sorted(map(tuple, spark.read.parquet(f"{path}/review").collect())) == [
        (2, None, 1, 2, 1.0), (4, None, None, 0, 2.0), (5, None, None, 0, 3.0), (6, None, None, 0, 3.0)
    ]


def test_summary_counts_folios_closely(spark):
    roll = spark.range(60_000).selectExpr(
        "CAST(id % 20000 AS STRING) AS folio", "CAST(2010 + id % 2 AS INT) AS tax_assessment_year", "1.0D AS tax_paid",
        "CAST(NULL AS DOUBLE) AS current_land_value", "IF(id % 3 = 0, NULL, 'z') AS zone_category",
    )
    address = spark.createDataFrame([("7", "b1b 1b1"), ("7", "A1A1A1"), ("7", None), ("8", "x")], "folio string, postal_code string")
    path = fresh_dir(spark, "summary")
    revenue.write_revenue_summary(roll, address, path)
    rows = revenue.revenue_mixes(spark.read.parquet(path)).collect()
    mixes = {}
    for r in rows:
        mixes.setdefault((r["by_year"], r["by_zone"], r["by_area"]), []).append(r)
    assert len(mixes) == 8 and all(sum(r["payment_rows"] for r in m) == 60_000 for m in mixes.values())
    assert abs(mixes[False, False, False][0]["folios"] - 20_000) < 1000
    assert {(r["postal_area"], r["payment_rows"]) for r in mixes[False, False, True]} == {("A1A", 3), (None, 59_997)}


def test_removed_land_values_are_estimated_closely(spark, data_root):
    tax = spark.read.parquet(f"{data_root}/sf0.01/tax_roll.parquet")
    picked = F.coalesce(F.xxhash64("folio", "tax_assessment_year") % 10 == 0, F.lit(False))
    hidden = tax.withColumn("current_land_value", F.when(~picked, F.col("current_land_value")))
    truth = tax.where(picked & (F.col("current_land_value") > 0)).groupBy("folio", "tax_assessment_year").agg(F.max("current_land_value").alias("value"))
    rows = trends.missing_land_values(hidden).join(truth, ["folio", "tax_assessment_year"]).select("value", "estimated_land_value").collect()
    assert len(rows) > 500
    assert sum(abs(e / v - 1) < 0.05 for v, e in rows) > 0.6 * len(rows)


def test_land_values_without_any_history(spark):
    roll = [("a", 2010, 10.0, None, "z"), ("b", 2010, 20.0, 1000.0, "z"), ("c", 2011, None, None, None), ("d", 2010, 5.0, 0.0, "z"), ("", 2010, 1.0, None, "z")]
    got = {(r[0], r[1]): r[2] for r in trends.missing_land_values(spark.createDataFrame(roll, ROLL)).collect()}
    assert got.keys() == {("a", 2010), ("c", 2011)}
    assert abs(got["a", 2010] - 500) < 1e-6 and abs(got["c", 2011] - 1000) < 1e-6


def _in_duckdb(folder, sql, n_keys):
    con = duckdb.connect()
    for t in ("tax_roll", "property_address"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return {r[:n_keys]: r[n_keys:] for r in con.sql(sql).fetchall()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_estimates_lie_close_to_sql(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    for report, sql, n_keys in [(trends.tax_trend_breaks, trends.TREND_BREAKS_SQL, 2), (revenue.revenue_summary, revenue.REVENUE_MIXES_SQL, 6)]:
        want = _in_duckdb(folder, sql, n_keys)
        got = {tuple(r)[:n_keys]: tuple(r)[n_keys:] for r in report(spark, folder).collect()}
        assert got.keys() == want.keys()
        for key, row in want.items():
            *exact, last = ((x if x is not None else -1.0) for x in row)
            *found, estimate = ((x if x is not None else -1.0) for x in got[key])
            assert found == pytest.approx(exact, rel=1e-9), key
            assert estimate == pytest.approx(last, rel=1e-9 if n_keys == 2 else 0.05)


def test_keys_of_addresses_are_not_sent_to_every_task(spark, monkeypatch):
    """Each text has many keys, so even a small table of texts has a large one of keys."""
    plans = []

    def saved(spark, table, name):
        plans.append(plan_text(table))
        return session.saved(spark, table, name)

    monkeypatch.setattr(counter, "saved", saved)
    # Read from files, the tables are known to be small.
    known = session.saved(spark, spark.createDataFrame([("1", "MAIN ST V5K0A1")], "folio string, text string"), "known")
    slips = session.saved(spark, spark.createDataFrame([("MAIN ST V5K0A2",)], "text string"), "slips")
    assert [tuple(r) for r in counter.near_addresses(spark, slips, known).collect()] == [("MAIN ST V5K0A2", 1, 1, "1")]
    joins = re.findall(r"\(\d+\) (\w+Join)[^\n]*\nLeft keys \[1\]: \[key#", plans[0])
    assert joins and set(joins) == {"SortMergeJoin"}


def test_neighbours_of_many_folios_are_not_sent_to_every_task(spark, monkeypatch):
    """The files of so many links are small, but their rows in memory aren't."""
    plans = []

    def saved(spark, table, name):
        plans.append(plan_text(table))
        return session.saved(spark, table, name)

    monkeypatch.setattr(components, "saved", saved)
    links = spark.range(20_000).selectExpr("concat('a', id) AS a", "concat('b', id) AS b")
    got = components.components(spark, links)
    assert got.where("concat('a', substring(node, 2)) = label").count() == 20_000
    assert {j for p in plans for j in re.findall(r"\w+Join\b", p)} == {"SortMergeJoin"}
