"""Book counter payments by the address on the slip, typing errors allowed.

A slip whose address is known as it stands needs no search, because nothing is
nearer.  Two other texts at most two typing errors apart share a key.  Cut the
known address before its last six characters, the postal code as a rule, and
these in two halves:

* With at most one error in the end piece, both ends are equal after taking
  out at most one character of each.
* With two errors there, the street before it is equal.  If both are in the
  last half, so is the first half.  If not, the last halves are equal after
  taking out at most one character of each.

So addresses and slips are joined on ends with characters taken out, never on a
street alone, which thousands of addresses may share.  Only pairs with a common
key are compared.  Keys are hashed: two that are equal by chance cost one more
comparison and change no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrate import tables as tb
from millrate.operators.skew import salted_join
from millrate.plans.repairs import clean_postal_code, clean_street
from millrate.session import fresh_dir, saved

END, HALF = 6, 3
MOST_ERRORS = 2


def _cut(text: Column, n: int) -> tuple[Column, Column]:
    """``text`` before its last ``n`` characters, and these."""
    at = F.greatest(F.char_length(text) - n, F.lit(0))
    return F.substr(text, F.lit(1), at), F.substr(text, at + 1, F.lit(n))


def _shorter(text: Column) -> Column:
    """All texts that ``text`` gives with one character taken out; an empty text stays."""
    length = F.char_length(text)
    without = lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1, length))
    return F.when(length > 0, F.transform(F.sequence(F.lit(1), length), without)).otherwise(F.array(text))


def _hashed(start: Column, ends: Column) -> Column:
    return F.transform(ends, lambda end: F.xxhash64(start, end))


def _known_keys(text: Column) -> Column:
    street, end = _cut(text, END)
    before, half = _cut(text, HALF)
    return F.array_distinct(
        F.concat(
            _hashed(F.lit(""), F.array_append(_shorter(end), end)),
            _hashed(street, F.array_append(_shorter(half), half)),
            F.array(F.xxhash64(before, F.lit(""))),
        )
    )


def _written_keys(text: Column) -> Column:
    """Keys for all lengths that errors may have given the pieces of the known address."""
    found = [F.array(F.xxhash64(_cut(text, HALF + more)[0], F.lit(""))) for more in range(-MOST_ERRORS, MOST_ERRORS + 1)]
    for more in (-1, 0, 1):
        # A piece that lost a character equals the known one without it; any other first has to lose one itself.
        ends = lambda n: F.array(_cut(text, n)[1]) if more < 0 else _shorter(_cut(text, n)[1])
        found.append(_hashed(F.lit(""), ends(END + more)))
        for other in range(abs(more) - MOST_ERRORS, MOST_ERRORS - abs(more) + 1):
            found.append(_hashed(_cut(text, END + more + other)[0], ends(HALF + more)))
    return F.array_distinct(F.concat(*found))


def near_addresses(spark: SparkSession, slips: DataFrame, address: DataFrame) -> DataFrame:
    """text, distance, candidates and folio for each distinct slip text that some address is near to.

    ``slips`` has a column text, ``address`` has folio and text.  ``candidates``
    counts the distinct folios at the least distance; ``folio`` is one of them.
    """
    pairs = address.select("text", "folio").distinct()
    known = pairs.groupBy("text").agg(F.count("*").alias("folios"), F.min("folio").alias("folio"))
    known = known.withColumnRenamed("text", "known")
    written = slips.select("text").distinct()
    same = written.join(known, F.col("text") == F.col("known")).withColumn("distance", F.lit(0))
    others = written.join(known, F.col("text") == F.col("known"), "left_anti")
    # A text has dozens of keys, so neither side is small enough to be sent whole to every task.
    met = others.select("text", F.explode(_written_keys(F.col("text"))).alias("key")).join(
        known.select("known", F.explode(_known_keys(F.col("known"))).alias("key")).hint("merge"), "key"
    )
    near = met.select("text", "known", F.levenshtein("text", "known", MOST_ERRORS).alias("distance")).where("distance >= 0")
    nearest = near.withColumn("rank", F.rank().over(Window.partitionBy("text").orderBy("distance"))).where("rank = 1")
    nearest = nearest.select("text", "known", "distance").distinct().join(known, "known")
    matches = saved(spark, same.unionByName(nearest), "address-matches")
    found = matches.groupBy("text", "distance").agg(F.sum("folios").alias("candidates"), F.min("folio").alias("folio"))
    # A folio with several addresses may match by more than one of them; it counts once.
    several = pairs.join(pairs.groupBy("folio").count().where("count > 1").select("folio"), "folio").withColumnRenamed("text", "known")
    twice = matches.select("text", "known").join(several, "known").groupBy("text", "folio").agg((F.count("*") - 1).alias("extra"))
    extra = twice.groupBy("text").agg(F.sum("extra").alias("extra"))
    return found.join(extra, "text", "left").select(
        "text", "distance", (F.col("candidates") - F.coalesce("extra", F.lit(0))).alias("candidates"), "folio"
    )


def book_counter_payments(payments: DataFrame, address: DataFrame, booked_path: str, review_path: str) -> None:
    """Write slips with the one folio their address means, and set the others aside.

    Street and postal code are cleaned as for the merged address list.  The
    distance is the number of characters to insert, delete or replace, at most
    two.  Slips with several folios at the least distance, or none, are for
    review.
    """
    spark = payments.sparkSession
    text = F.concat(F.nullif(clean_street(F.col("street_name")), F.lit("")), F.lit(" "), clean_postal_code(F.col("postal_code")))
    slips = payments.select("slip_id", "amount", text.alias("text"))
    known = address.where("folio != ''").select("folio", text.alias("text")).where("text IS NOT NULL")
    near = saved(spark, near_addresses(spark, slips.where("text IS NOT NULL"), known), "near-addresses")
    # Many slips may give one address: it is spread over several tasks.
    matched = salted_join(slips, near, "text")
    columns = ["slip_id", "folio", "distance", "candidates", "amount"]
    matched.where("candidates = 1").select(*columns).write.parquet(booked_path)
    several = matched.where("candidates > 1").withColumn("folio", F.lit(None).cast("string"))
    none = slips.join(near.select("text"), "text", "left_anti").select(
        "slip_id", F.lit(None).cast("string").alias("folio"), F.lit(None).cast("int").alias("distance"), F.lit(0).cast("long").alias("candidates"), "amount"
    )
    several.select(*columns).union(none).write.parquet(review_path)


COUNTER_PAYMENTS_SQL = """
WITH c AS (SELECT slip_id, amount, replace(upper(trim(regexp_replace(street_name, ' +', ' ', 'g'), ' ')), 'ß', 'SS') AS s, upper(replace(postal_code, ' ', '')) AS p FROM counter_payments),
t AS (SELECT slip_id, amount, CASE WHEN s <> '' AND p <> '' THEN s || ' ' || p END AS text FROM c),
b AS (SELECT folio, replace(upper(trim(regexp_replace(street_name, ' +', ' ', 'g'), ' ')), 'ß', 'SS') AS s, upper(replace(postal_code, ' ', '')) AS p FROM property_address WHERE folio <> ''),
a AS (SELECT DISTINCT folio, s || ' ' || p AS text FROM b WHERE s <> '' AND p <> ''),
m AS (SELECT x.text, a.folio, min(d) AS d
      FROM (SELECT DISTINCT text FROM t) x JOIN a ON abs(length(x.text) - length(a.text)) <= 2,
      LATERAL (SELECT CASE WHEN x.text = a.text THEN 0 ELSE levenshtein(x.text, a.text) END AS d) WHERE d <= 2 GROUP BY ALL),
f AS (SELECT text, min(d) AS distance FROM m GROUP BY text),
g AS (SELECT text, distance, count(*) AS candidates, min(folio) AS folio FROM m JOIN f USING (text) WHERE d = distance GROUP BY ALL)
SELECT slip_id, CASE WHEN candidates = 1 THEN folio END AS folio, CAST(distance AS INTEGER) AS distance, coalesce(candidates, 0) AS candidates, amount
FROM t LEFT JOIN g USING (text)
"""


def booked_counter_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counter payment with the folio it was booked to, or NULL where it awaits review."""
    path = fresh_dir(spark, "counter-payments")
    book_counter_payments(
        tb.load(spark, tables_dir, tb.COUNTER_PAYMENTS), tb.load(spark, tables_dir, tb.PROPERTY_ADDRESS), f"{path}/booked", f"{path}/review"
    )
    return spark.read.parquet(f"{path}/booked").union(spark.read.parquet(f"{path}/review"))
