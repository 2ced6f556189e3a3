"""Repairs of delivered tables: folios found through parcels, one list of addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrate import tables as tb
from millrate.session import fresh_dir
from millrate.sources import dialects

#: Where a repaired row's folio comes from.
OWN, PARCEL, NONE = "own", "parcel", "none"


def write_recovered_folios(tax: DataFrame, path: str) -> None:
    """Write every roll row once, with a twelve-digit folio or NULL.

    Outer spaces of a folio are dropped.  A row whose folio isn't twelve digits
    then takes the one sound folio of its parcel id, if there is exactly one.
    Rows are kept in folders by ``folio_from``: ``own``, ``parcel``, or ``none``
    for those left for review.  Only rows to repair are shuffled.
    """
    folio = F.trim("folio")
    sound = F.coalesce(folio.rlike(r"\A[0-9]{12}\z"), F.lit(False))
    has_pid = F.coalesce(F.col("pid") != "", F.lit(False))
    parcels = tax.where(sound & has_pid).groupBy("pid").agg(F.min(folio).alias("_low"), F.max(folio).alias("_high"))
    one = parcels.where("_low = _high").select("pid", F.col("_low").alias("_found"))
    found = F.col("_found")

    own = tax.where(sound).withColumns({"folio": folio, "folio_from": F.lit(OWN)})
    lost = tax.where(~sound & ~has_pid).withColumns({"folio": F.lit(None).cast("string"), "folio_from": F.lit(NONE)})
    looked_up = tax.where(~sound & has_pid).join(one, "pid", "left").withColumns(
        {"folio": found, "folio_from": F.when(found.isNull(), NONE).otherwise(PARCEL)}
    )
    rows = own.unionByName(lost).unionByName(looked_up.drop("_found"))
    rows.write.partitionBy("folio_from").parquet(path)


RECOVERED_FOLIO_TOTALS_SQL = """
WITH t AS (SELECT pid, tax_paid, CASE WHEN regexp_full_match(trim(folio, ' '), '[0-9]{12}') THEN trim(folio, ' ') END AS own FROM tax_roll),
p AS (SELECT pid, min(own) AS found FROM t WHERE pid <> '' GROUP BY pid HAVING count(DISTINCT own) = 1)
SELECT coalesce(own, found) AS folio, sum(tax_paid) AS total_tax_paid, count(*) AS payment_rows,
       count(*) FILTER (WHERE own IS NULL AND found IS NOT NULL) AS recovered_rows
FROM t LEFT JOIN p USING (pid) GROUP BY 1
"""


def recovered_folio_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per folio over the repaired roll, with the rows that took their folio from the parcel."""
    path = fresh_dir(spark, "repaired-roll")
    write_recovered_folios(tb.load(spark, tables_dir, tb.TAX_ROLL), path)
    schema = "folio string, tax_paid double, folio_from string"
    return spark.read.schema(schema).parquet(path).groupBy("folio").agg(
        F.sum("tax_paid").alias("total_tax_paid"),
        F.count("*").alias("payment_rows"),
        F.count_if(F.col("folio_from") == PARCEL).alias("recovered_rows"),
    )


def clean_street(street: Column) -> Column:
    """Upper case, with single inner spaces and no outer ones."""
    return F.upper(F.trim(F.regexp_replace(street, " +", " ")))


def clean_postal_code(postal_code: Column) -> Column:
    """Upper case without spaces; NULL if nothing is left."""
    return F.nullif(F.upper(F.replace(postal_code, F.lit(" "), F.lit(""))), F.lit(""))


def write_merged_addresses(lines: DataFrame, merged_path: str, quarantine_path: str) -> None:
    """Write one row per distinct address of comma and tab files, and malformed lines with their place.

    A line needs exactly three fields and a folio.  Streets are compared in
    upper case with single inner spaces, postal codes in upper case without any.
    """
    tab = F.col("file_name").endswith(".tsv")
    line = F.regexp_replace("line", r"\r\z", "")
    split = lines.select(
        "file_name", "byte_offset", "line", tab.alias("tab"),
        F.when(tab, F.split(line, "\t", -1)).otherwise(F.split(line, ",", -1)).alias("f"),
    )
    well_formed = (F.size("f") == 3) & (F.get("f", F.lit(0)) != "")
    split.where(~well_formed).select("file_name", "byte_offset", "line").write.parquet(quarantine_path)
    folio, street, postal = (F.get("f", F.lit(i)) for i in range(3))
    rows = split.where(well_formed).select(
        folio.alias("folio"),
        clean_street(street).alias("street_name"),
        clean_postal_code(postal).alias("postal_code"),
        "tab",
    )
    merged = rows.groupBy("folio", "street_name", "postal_code").agg(
        F.count_if(~F.col("tab")).alias("comma_lines"), F.count_if("tab").alias("tab_lines")
    )
    merged.write.parquet(merged_path)


MERGED_ADDRESSES_SQL = r"""
WITH s AS (SELECT file_name LIKE '%.tsv' AS tab, string_split(CASE WHEN line LIKE E'%\r' THEN line[:-2] ELSE line END,
                  CASE WHEN file_name LIKE '%.tsv' THEN E'\t' ELSE ',' END) AS f FROM address_lines)
SELECT f[1] AS folio, upper(replace(trim(regexp_replace(f[2], ' +', ' ', 'g'), ' '), 'ß', 'SS')) AS street_name,
       nullif(upper(replace(f[3], ' ', '')), '') AS postal_code,
       count(*) FILTER (WHERE NOT tab) AS comma_lines, count(*) FILTER (WHERE tab) AS tab_lines
FROM s WHERE len(f) = 3 AND f[1] <> '' GROUP BY 1, 2, 3
"""


def merged_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The addresses of all delivered files as one written list without repeats."""
    path = fresh_dir(spark, "merged-addresses")
    write_merged_addresses(tb.load(spark, tables_dir, tb.ADDRESS_LINES), f"{path}/addresses", f"{path}/malformed")
    return spark.read.parquet(f"{path}/addresses")
