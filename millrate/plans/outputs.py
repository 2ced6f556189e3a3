"""Jobs that write reports and tables from a tables folder, and read them back.

Each function writes into a fresh folder under the shared folder named by
``spark.checkpoint.dir`` and returns what was written, read back, so a
caller sees exactly the committed output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrate import tables as tb
from millrate.operators.aggregates import total_by_folio_strict
from millrate.operators.joins import join_address_totals
from millrate.plans import quarantine, reload
from millrate.plans.line_reports import lenient_tax_lines_sql
from millrate.plans.text_jobs import replace_totals_output
from millrate.session import fresh_dir
from millrate.sinks import text
from millrate.sources.files import select_files


def written_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated totals per folio written as ``folio<TAB>total`` text, read back in order."""
    out = fresh_dir(spark, "totals")
    text.write_totals(total_by_folio_strict(tb.load(spark, tables_dir, tb.TAX_ROLL)), out)
    return text.read_totals(spark, out)


def written_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statement written as ``folio,street,postal<TAB>total`` text, read back in order."""
    out = fresh_dir(spark, "statement")
    s = join_address_totals(tb.load(spark, tables_dir, tb.PROPERTY_ADDRESS), tb.load(spark, tables_dir, tb.TAX_ROLL))
    text.write_statement(s, out)
    return text.read_statement(spark, out)


def written_addresses(spark: SparkSession, tables_dir: str, sep: str = ",") -> DataFrame:
    """The address table written as headerless delimited text; the written lines."""
    out = fresh_dir(spark, "addresses")
    address = tb.load(spark, tables_dir, tb.PROPERTY_ADDRESS).select("folio", "street_name", "postal_code")
    text.write_delimited(address, out, sep)
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("line"))


def replaced_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2014 totals written, then replaced by 2015 totals in the same folder; the folder read back."""
    out = fresh_dir(spark, "replaced")
    return replace_totals_output(spark, tb.load(spark, tables_dir, tb.TAX_ROLL), out)


def quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every roll line validated into a good table and a quarantine table; one status per line."""
    root = fresh_dir(spark, "quarantine")
    good, bad = f"{root}/good", f"{root}/quarantine"
    quarantine.run_quarantine(tb.load(spark, tables_dir, tb.TAX_ROLL_LINES), good, bad)
    return quarantine.statuses(spark, good, bad)


def reloaded_roll(spark: SparkSession, tables_dir: str, pattern: str = "2015*.csv") -> DataFrame:
    """The roll table after the files matching ``pattern`` were delivered twice."""
    path = fresh_dir(spark, "roll")
    reload.create_roll_table(tb.load(spark, tables_dir, tb.TAX_ROLL), path)
    delivery = select_files(tb.load(spark, tables_dir, tb.TAX_ROLL_LINES), pattern)
    reload.reload_years(delivery, path)
    reload.reload_years(delivery, path)
    return reload.read_roll_table(spark, path)


# Reference SQL for DuckDB over views named like the tables.

WRITTEN_TOTALS_SQL = """
SELECT row_number() OVER (ORDER BY folio) - 1 AS position, folio, sum(tax_paid) AS total
FROM tax_roll WHERE folio IS NOT NULL AND tax_paid IS NOT NULL GROUP BY folio
"""

WRITTEN_STATEMENT_SQL = """
WITH t AS (SELECT folio, sum(tax_paid) AS total_tax_paid FROM tax_roll WHERE folio IS NOT NULL GROUP BY folio),
s AS (SELECT a.folio, a.street_name, a.postal_code, t.total_tax_paid
      FROM property_address a JOIN t ON a.folio = t.folio)
SELECT row_number() OVER (ORDER BY folio NULLS FIRST, street_name NULLS FIRST, postal_code NULLS FIRST,
                          total_tax_paid NULLS FIRST) - 1 AS position,
       NULLIF(folio, '') AS folio, NULLIF(street_name, '') AS street_name, NULLIF(postal_code, '') AS postal_code,
       total_tax_paid
FROM s
"""

WRITTEN_ADDRESS_LINES_SQL = """
SELECT concat_ws(',', coalesce(folio, ''), coalesce(street_name, ''), coalesce(postal_code, '')) AS line
FROM property_address
"""

REPLACED_TOTALS_SQL = """
SELECT folio, sum(tax_paid) AS total FROM tax_roll
WHERE tax_assessment_year = 2015 AND folio IS NOT NULL AND tax_paid IS NOT NULL GROUP BY folio
"""

RELOADED_ROLL_SQL = f"""
WITH d AS (SELECT DISTINCT substr(file_name, 1, 4) AS y FROM tax_roll_lines WHERE file_name GLOB '2015*.csv'),
n AS ({lenient_tax_lines_sql("file_name GLOB '2015*.csv'", extra="file_name AS source_file, received_at")})
SELECT * FROM tax_roll WHERE substr(source_file, 1, 4) NOT IN (SELECT y FROM d)
UNION ALL
SELECT pid, legal_type, folio, land_coordinate, zone_name, zone_category, plan, current_land_value,
       tax_assessment_year, tax_paid, source_file, received_at FROM n
"""
