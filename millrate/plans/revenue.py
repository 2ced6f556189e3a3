"""A stored summary of the roll that answers totals by any mix of year, zone and postal area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrate import tables as tb
from millrate.plans.reviews import postal_area
from millrate.session import fresh_dir

#: Distinct folios are kept as sketches of 2 ** this many registers, with a standard error of 0.8 %.
SKETCH_BITS = 14
ATTRIBUTES = ["tax_assessment_year", "zone_category", "postal_area"]


def write_revenue_summary(tax: DataFrame, address: DataFrame, path: str) -> None:
    """Write payments, total and a sketch of the folios for each year, zone and postal area that occur together.

    A folio lies in the first area of its addresses.  The roll is summed by
    folio, year and zone before it meets the addresses, so no folio with very
    many rows reaches one task.
    """
    areas = address.groupBy("folio").agg(F.min(postal_area(F.col("postal_code"))).alias("postal_area"))
    bills = tax.groupBy("folio", "tax_assessment_year", "zone_category").agg(
        F.count("*").alias("payment_rows"), F.sum("tax_paid").alias("total_tax_paid")
    )
    # Sketches pass over empty strings, but '' is a folio of its own.
    marked = F.concat(F.lit("="), "folio")
    bills.join(areas, "folio", "left").groupBy(*ATTRIBUTES).agg(
        F.sum("payment_rows").alias("payment_rows"),
        F.sum("total_tax_paid").alias("total_tax_paid"),
        F.hll_sketch_agg(marked, F.lit(SKETCH_BITS)).alias("folios"),
    ).write.parquet(path)


def revenue_mixes(summary: DataFrame) -> DataFrame:
    """Payments, total and distinct folios for all eight mixes of the attributes, from the stored summary alone."""
    mixes = summary.cube(*ATTRIBUTES).agg(
        *(F.grouping(a).alias(f"all_{a}") for a in ATTRIBUTES),
        F.sum("payment_rows").alias("payment_rows"),
        F.sum("total_tax_paid").alias("total_tax_paid"),
        F.hll_sketch_estimate(F.hll_union_agg("folios")).cast("double").alias("folios"),
    )
    chosen = [(F.col(f"all_{a}") == 0).alias(n) for a, n in zip(ATTRIBUTES, ["by_year", "by_zone", "by_area"])]
    return mixes.select(*chosen, *ATTRIBUTES, "payment_rows", "total_tax_paid", "folios")


#: Counts folios exactly, where the summary estimates them.
REVENUE_MIXES_SQL = """
WITH a AS (SELECT folio, min(CASE WHEN length(replace(postal_code, ' ', '')) >= 3
                  THEN translate(replace(postal_code, ' ', '')[:3], 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') END) AS postal_area
           FROM property_address GROUP BY folio)
SELECT grouping(tax_assessment_year) = 0 AS by_year, grouping(zone_category) = 0 AS by_zone, grouping(postal_area) = 0 AS by_area,
       tax_assessment_year, zone_category, postal_area, count(*) AS payment_rows, sum(tax_paid) AS total_tax_paid,
       CAST(count(DISTINCT folio) AS DOUBLE) AS folios
FROM tax_roll LEFT JOIN a USING (folio) GROUP BY CUBE (tax_assessment_year, zone_category, postal_area)
"""


def revenue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax paid by every mix of year, zone category and postal area, answered by a summary table."""
    path = fresh_dir(spark, "revenue-summary")
    write_revenue_summary(tb.load(spark, tables_dir, tb.TAX_ROLL), tb.load(spark, tables_dir, tb.PROPERTY_ADDRESS), path)
    return revenue_mixes(spark.read.parquet(path))
