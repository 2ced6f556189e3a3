"""One history for each property, across folios that were renumbered, split or merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrate import tables as tb
from millrate.operators.components import components
from millrate.session import fresh_dir


def write_properties(tax: DataFrame, changes: DataFrame, path: str) -> None:
    """Write every folio of the roll and of the changes with its ``property`` and what it paid.

    Folios belong to one property if changes link them, directly or through
    others; the property is named after the least of them.  The roll is summed
    by folio first, so a folio with very many rows is one row from there on.
    """
    spark = tax.sparkSession
    links = changes.where("old_folio != '' AND new_folio != ''").select(F.col("old_folio").alias("a"), F.col("new_folio").alias("b"))
    labels = components(spark, links).select(F.col("node").alias("folio"), F.col("label").alias("property"))
    paid = tax.where("folio != ''").groupBy("folio").agg(F.sum("tax_paid").alias("total_tax_paid"), F.count("*").alias("payment_rows"))
    named = changes.select(F.explode(F.array("old_folio", "new_folio")).alias("folio")).where("folio != ''").distinct()
    folios = paid.join(named, "folio", "full").fillna(0, ["payment_rows"])
    # The folios are already dealt out by folio, so their properties go there and not to every task.
    found = folios.join(labels.hint("merge"), "folio", "left").withColumn("property", F.coalesce("property", "folio"))
    found.select("folio", "property", "total_tax_paid", "payment_rows").write.parquet(path)


PROPERTY_TOTALS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT old_folio AS a, new_folio AS b FROM folio_changes WHERE old_folio <> '' AND new_folio <> ''),
l AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
r AS (SELECT a AS folio, a AS other FROM l UNION SELECT r.folio, l.b FROM r JOIN l ON r.other = l.a),
p AS (SELECT folio, min(other) AS property FROM r GROUP BY folio),
t AS (SELECT folio, sum(tax_paid) AS total, count(*) AS n FROM tax_roll WHERE folio <> '' GROUP BY folio),
f AS (SELECT folio FROM t UNION SELECT unnest([old_folio, new_folio]) FROM folio_changes)
SELECT coalesce(property, folio) AS property, count(*) AS folios, sum(total) AS total_tax_paid, CAST(coalesce(sum(n), 0) AS BIGINT) AS payment_rows
FROM f LEFT JOIN t USING (folio) LEFT JOIN p USING (folio) WHERE folio <> '' GROUP BY 1
"""


def property_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each property has paid under all the folios it ever had."""
    path = fresh_dir(spark, "properties")
    write_properties(tb.load(spark, tables_dir, tb.TAX_ROLL), tb.load(spark, tables_dir, tb.FOLIO_CHANGES), path)
    return spark.read.parquet(path).groupBy("property").agg(
        F.count("*").alias("folios"), F.sum("total_tax_paid").alias("total_tax_paid"), F.sum("payment_rows").alias("payment_rows")
    )
