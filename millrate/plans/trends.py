"""What a folio's own history says: bills off its trend, and land values that are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrate import tables as tb

TREND_BREAKS_SQL = """
WITH b AS (SELECT folio, tax_assessment_year AS y, sum(tax_paid) AS total FROM tax_roll
           WHERE folio <> '' AND tax_assessment_year IS NOT NULL GROUP BY ALL HAVING sum(tax_paid) IS NOT NULL),
e AS (SELECT a.folio, a.y, any_value(a.total) AS total, avg(o.total) + regr_slope(o.total, o.y) * (a.y - avg(o.y)) AS expected
      FROM b a JOIN b o ON a.folio = o.folio AND a.y <> o.y GROUP BY a.folio, a.y HAVING count(*) >= 3)
SELECT folio, y AS tax_assessment_year, total AS total_tax_paid, expected AS expected_total
FROM e WHERE expected >= 0.01 AND (total > 3 * expected OR total < expected / 3)
"""


def trend_breaks(tax: DataFrame, factor: float = 3.0) -> DataFrame:
    """Years whose total is over ``factor`` times what the folio's other years lead to, or under 1/factor.

    A straight line is fitted to the other years.  Folios with fewer than four
    years aren't judged.  Payments are summed by folio and year first, so what
    meets for one folio is a row for each year.
    """
    year = F.col("tax_assessment_year")
    bills = tax.where((F.col("folio") != "") & year.isNotNull()).groupBy("folio", year.alias("year")).agg(F.sum("tax_paid").alias("total"))
    years = bills.where("total IS NOT NULL").groupBy("folio").agg(F.collect_list(F.struct("year", "total")).alias("years"))
    judged = years.where("size(years) >= 4").select("folio", "years", F.inline("years")).select(
        "folio", "year", "total", F.filter("years", lambda b: b["year"] != F.col("year")).alias("others")
    )

    def mean(of):
        return F.aggregate(F.transform("others", of), F.lit(0.0), lambda s, x: s + x) / F.size("others")

    means = judged.withColumns({"mid": mean(lambda b: b["year"].cast("double")), "level": mean(lambda b: b["total"])})
    slope = mean(lambda b: (b["year"] - F.col("mid")) * (b["total"] - F.col("level"))) / mean(lambda b: (b["year"] - F.col("mid")) ** 2)
    expected = means.withColumn("expected", F.col("level") + slope * (F.col("year") - F.col("mid")))
    off = (F.col("total") > factor * F.col("expected")) | (F.col("total") < F.col("expected") / factor)
    return expected.where((F.col("expected") >= 0.01) & off).select(
        "folio", F.col("year").alias("tax_assessment_year"), F.col("total").alias("total_tax_paid"), F.col("expected").alias("expected_total")
    )


def tax_trend_breaks(spark: SparkSession, tables_dir: str, factor: float = 3.0) -> DataFrame:
    """Years in which a folio paid far more or less than its other years lead to."""
    return trend_breaks(tb.load(spark, tables_dir, tb.TAX_ROLL), factor)


def missing_land_values(tax: DataFrame) -> DataFrame:
    """An estimated land value for each bill (folio and year) without one.

    The folio's other years count first.  An index of how land values change
    from year to year, over all folios with values in both, carries them to the
    missing year.  A folio without any value is estimated by its tax, at the
    usual rate of its zone category and year, and failing that by the average
    value.  Averages are geometric.  They are partial sums in every task.
    """
    bills = tax.where((F.col("folio") != "") & F.col("tax_assessment_year").isNotNull()).groupBy(
        "folio", F.col("tax_assessment_year").alias("year")
    ).agg(
        F.max("current_land_value").alias("land_value"), F.sum("tax_paid").alias("total"), F.min("zone_category").alias("zone_category")
    )
    bills = bills.withColumns(
        {"value": F.when(F.col("land_value") > 0, F.ln("land_value")), "rate": F.when((F.col("land_value") > 0) & (F.col("total") > 0), F.ln(F.col("total") / F.col("land_value")))}
    )
    # What one year adds: a change over several years counts for each of them in equal parts.
    before = Window.partitionBy("folio").orderBy("year")
    known = bills.where("value IS NOT NULL").select(
        "year", "value", F.lag("year").over(before).alias("year_before"), F.lag("value").over(before).alias("value_before")
    ).where("year_before IS NOT NULL")
    rises = known.withColumn("rise", (F.col("value") - F.col("value_before")) / (F.col("year") - F.col("year_before")))
    rises = rises.select("rise", F.explode(F.sequence(F.col("year_before") + 1, F.col("year"))).alias("year")).groupBy("year").agg(F.avg("rise").alias("rise"))
    # One row for each year of the roll.
    years = bills.select("year").distinct().join(rises, "year", "left")
    index = years.select("year", F.sum(F.coalesce("rise", F.lit(0.0))).over(Window.orderBy("year")).alias("index"))

    indexed = bills.join(F.broadcast(index), "year")
    levels = indexed.groupBy("folio").agg(F.avg(F.col("value") - F.col("index")).alias("level"))
    rates = bills.groupBy("zone_category", "year").agg(F.avg("rate").alias("usual_rate"))
    usual_value = tax.where("current_land_value > 0").agg(F.avg(F.ln("current_land_value"))).first()[0]
    missing = indexed.where("land_value IS NULL").join(levels, "folio", "left").alias("m").join(
        rates.alias("r"), F.expr("m.year = r.year AND m.zone_category <=> r.zone_category"), "left"
    )
    by_tax = F.when(F.col("total") > 0, F.ln("total") - F.col("usual_rate"))
    return missing.select(
        "folio",
        F.col("m.year").alias("tax_assessment_year"),
        F.exp(F.coalesce(F.col("level") + F.col("index"), by_tax, F.lit(usual_value).cast("double"))).alias("estimated_land_value"),
    )


def estimated_land_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimates for the bills that lack a land value."""
    return missing_land_values(tb.load(spark, tables_dir, tb.TAX_ROLL))
