"""Reviews of who pays what: skipped years, postal areas and unusual bills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrate import tables as tb
from millrate.operators.aggregates import folio_totals
from millrate.operators.ordering import with_global_position
from millrate.session import saved

ARREARS_SQL = """
WITH y AS (SELECT folio, tax_assessment_year AS y, coalesce(bool_or(tax_paid > 0), false) AS paid, sum(tax_paid) AS total
           FROM tax_roll WHERE folio <> '' AND tax_assessment_year IS NOT NULL GROUP BY ALL),
f AS (SELECT folio, min(y) AS first_year, max(y) AS last_paid_year, list(y) AS years, arg_max(total, y) AS last_paid_total
      FROM y WHERE paid GROUP BY folio),
m AS (SELECT folio, last_paid_year, last_paid_total,
             list_filter(range(first_year + 1, (SELECT max(tax_assessment_year) FROM tax_roll) + 1), lambda x: NOT list_contains(years, x)) AS missed_years FROM f)
SELECT folio, street_name, postal_code, missed_years, last_paid_year, last_paid_total
FROM m LEFT JOIN (SELECT DISTINCT folio, street_name, postal_code FROM property_address) USING (folio)
WHERE len(missed_years) > 0
"""


def arrears(tax: DataFrame, address: DataFrame) -> DataFrame:
    """Folios that skipped a year since they first paid, once for each distinct address.

    A year is paid if one of its payments is above 0.  ``last_paid_total`` adds
    up all payments of the latest paid year, refunds included.
    """
    latest = F.lit(tax.agg(F.max("tax_assessment_year")).first()[0]).cast("int")
    year = F.col("tax_assessment_year")
    years = tax.where((F.col("folio") != "") & year.isNotNull()).groupBy("folio", year.alias("year")).agg(
        F.max(F.col("tax_paid") > 0).alias("paid"), F.sum("tax_paid").alias("total")
    )
    paid = years.where("paid").groupBy("folio").agg(
        F.min("year").alias("first_year"),
        F.collect_set("year").alias("paid_years"),
        F.max("year").alias("last_paid_year"),
        F.max_by("total", "year").alias("last_paid_total"),
    )
    since = F.when(F.col("first_year") < latest, F.sequence(F.col("first_year") + 1, latest))
    missed = paid.withColumn("missed_years", F.array_except(since, "paid_years")).where(F.size("missed_years") > 0)
    places = address.select("folio", "street_name", "postal_code").distinct()
    return missed.join(places, "folio", "left").select(
        "folio", "street_name", "postal_code", "missed_years", "last_paid_year", "last_paid_total"
    )


def arrears_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties that skipped tax years, with the years and the address to send a notice to."""
    return arrears(tb.load(spark, tables_dir, tb.TAX_ROLL), tb.load(spark, tables_dir, tb.PROPERTY_ADDRESS))


POSTAL_AREA_TOTALS_SQL = """
WITH a AS (SELECT DISTINCT folio, street_name, postal_code,
                  CASE WHEN length(replace(postal_code, ' ', '')) >= 3
                       THEN translate(replace(postal_code, ' ', '')[:3], 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') END AS postal_area
           FROM property_address),
f AS (SELECT postal_area, folio, count(*) AS n FROM a GROUP BY ALL),
t AS (SELECT folio, sum(tax_paid) AS total FROM tax_roll GROUP BY folio)
SELECT postal_area, CAST(sum(n) AS BIGINT) AS addresses, count(*) AS folios, sum(total) AS total_tax_paid
FROM f JOIN t USING (folio) GROUP BY postal_area
"""


def postal_area(postal_code: Column) -> Column:
    """The first three characters of a postal code in upper case, without spaces; NULL for shorter codes."""
    code = F.replace(postal_code, F.lit(" "), F.lit(""))
    letters = "abcdefghijklmnopqrstuvwxyz"
    return F.when(F.length(code) >= 3, F.translate(F.substring(code, 1, 3), letters, letters.upper()))


def postal_area_totals(address: DataFrame, tax: DataFrame) -> DataFrame:
    """The statement rolled up by the first three characters of the postal code.

    A folio counts once in each area in which it has an address, in full.
    """
    places = address.select("folio", "street_name", "postal_code").distinct()
    folios = places.groupBy(postal_area(F.col("postal_code")).alias("postal_area"), "folio").agg(F.count("*").alias("n"))
    return folios.join(folio_totals(tax), "folio").groupBy("postal_area").agg(
        F.sum("n").alias("addresses"), F.count("*").alias("folios"), F.sum("total_tax_paid").alias("total_tax_paid")
    )


def statement_by_postal_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses, folios and tax paid per postal area."""
    return postal_area_totals(tb.load(spark, tables_dir, tb.PROPERTY_ADDRESS), tb.load(spark, tables_dir, tb.TAX_ROLL))


ASSESSMENT_OUTLIERS_SQL = """
WITH b AS (SELECT folio, tax_assessment_year, min(zone_category) AS zone_category, sum(tax_paid) AS total_tax_paid,
                  max(current_land_value) AS land_value
           FROM tax_roll WHERE folio <> '' AND tax_assessment_year IS NOT NULL GROUP BY folio, tax_assessment_year),
r AS (SELECT *, total_tax_paid / land_value AS rate FROM b WHERE total_tax_paid IS NOT NULL AND land_value > 0),
z AS (SELECT *, median(rate) OVER (PARTITION BY tax_assessment_year, zone_category) AS zone_rate FROM r)
SELECT * FROM z WHERE rate > 3 * zone_rate OR rate < zone_rate / 3
"""


def unusual_bills(tax: DataFrame, factor: float = 3.0) -> DataFrame:
    """Bills whose tax per dollar of land is over ``factor`` times the median of their year and zone, or under 1/factor.

    The median is exact and no zone's rates meet in one task: the rates are
    sorted over all partitions, and the middle ones are found by their place.

    What is known of a zone is saved before it is joined, so that Spark sees its
    size.  It then leaves the bills where they are unless there are very many zones.
    """
    spark = tax.sparkSession
    zone = ["tax_assessment_year", "zone_category"]
    bills = tax.where((F.col("folio") != "") & F.col("tax_assessment_year").isNotNull()).groupBy("folio", "tax_assessment_year").agg(
        F.min("zone_category").alias("zone_category"),
        F.sum("tax_paid").alias("total_tax_paid"),
        F.max("current_land_value").alias("land_value"),
    )
    rates = bills.where("total_tax_paid IS NOT NULL AND land_value > 0").withColumn(
        "rate", F.col("total_tax_paid") / F.col("land_value")
    )
    rates = saved(spark, rates, "tax-rates")
    placed = with_global_position(rates.select(*zone, "rate"), [F.col(c) for c in (*zone, "rate")], "place")
    spans = saved(spark, placed.groupBy(*zone).agg(F.min("place").alias("first"), F.max("place").alias("last")), "zone-spans").alias("s")
    same_zone = F.expr("p.tax_assessment_year = s.tax_assessment_year AND p.zone_category <=> s.zone_category")
    # One row if the zone has an odd number of bills, else two.
    middle = F.expr("2 * place BETWEEN first + last - 1 AND first + last + 1")
    medians = placed.alias("p").join(spans, same_zone).where(middle).groupBy("s.tax_assessment_year", "s.zone_category").agg(
        F.avg("rate").alias("zone_rate")
    )
    joined = rates.alias("p").join(saved(spark, medians, "zone-medians").alias("s"), same_zone)
    far = (F.col("rate") > factor * F.col("zone_rate")) | (F.col("rate") < F.col("zone_rate") / factor)
    return joined.where(far).select(
        "folio", "p.tax_assessment_year", "p.zone_category", "total_tax_paid", "land_value", "rate", "zone_rate"
    )


def assessment_outliers(spark: SparkSession, tables_dir: str, factor: float = 3.0) -> DataFrame:
    """Properties taxed far from what their zone category pays in the same year."""
    return unusual_bills(tb.load(spark, tables_dir, tb.TAX_ROLL), factor)
