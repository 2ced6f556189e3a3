"""Projections, filters, counts and unions over the typed tax roll.

All of these are narrow (scan, filter, project) or end in a global or
grouped aggregate with partial aggregation before the shuffle, so a folio
or file that holds a large share of rows does not concentrate work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrate.functions.parsing import file_year

DEFAULT_YEAR = 2015
HIGH_TAX_THRESHOLD = 350000.0
LARGEST_PAYMENT_THRESHOLD = 3500000.0


def project_columns(tax: DataFrame) -> DataFrame:
    """Folio, amount and year (renamed ``assessment_year``) of every row."""
    return tax.select("folio", "tax_paid", F.col("tax_assessment_year").alias("assessment_year"))


def filter_missing_pid(tax: DataFrame) -> DataFrame:
    """Rows whose parcel id is NULL; ``''`` and ``\\N`` are values, not missing."""
    return tax.where(F.col("pid").isNull())


def filter_high_tax(tax: DataFrame, year: int = DEFAULT_YEAR, threshold: float = HIGH_TAX_THRESHOLD) -> DataFrame:
    """Rows of ``year`` paying strictly more than ``threshold``; NULLs never qualify."""
    return tax.where((F.col("tax_assessment_year") == F.lit(year)) & (F.col("tax_paid") > F.lit(float(threshold))))


def large_payments(
    tax: DataFrame, year: int = DEFAULT_YEAR, threshold: float = LARGEST_PAYMENT_THRESHOLD
) -> DataFrame:
    """Folio and amount of the payments of ``year`` above ``threshold`` (unordered)."""
    return filter_high_tax(tax, year, threshold).select("folio", "tax_paid")


def largest_payments_order() -> list[F.Column]:
    """Largest amount first; ties by folio ascending, NULL first."""
    return [F.col("tax_paid").desc(), F.col("folio").asc_nulls_first()]


def preview_rows(tax: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, for a quick look; the limit is the feature."""
    return tax.limit(n)


def sample_rows(tax: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Bernoulli sample: every row, each copy separately, kept with probability ``fraction``."""
    return tax.sample(withReplacement=False, fraction=fraction, seed=seed)


def count_records(tax: DataFrame, year: int | None = None) -> DataFrame:
    """``pid_count`` (rows with a parcel id, ``''`` counts) and ``row_count``.

    A global aggregate: one row even for empty input (0 and 0).
    """
    if year is not None:
        tax = tax.where(F.col("tax_assessment_year") == F.lit(year))
    return tax.agg(F.count("pid").alias("pid_count"), F.count(F.lit(1)).alias("row_count"))


def count_records_by_file(tax: DataFrame) -> DataFrame:
    """Per source file, rows with a parcel id and all rows."""
    return tax.groupBy("source_file").agg(
        F.count("pid").alias("pid_count"), F.count(F.lit(1)).alias("row_count")
    )


def missing_pid_by_year(tax: DataFrame) -> DataFrame:
    """Per assessment year (NULL as one group), rows lacking a parcel id out of all rows."""
    return tax.groupBy("tax_assessment_year").agg(
        F.count(F.when(F.col("pid").isNull(), F.lit(1))).alias("missing_pid"),
        F.count(F.lit(1)).alias("row_count"),
    )


def in_file_year(year: int) -> F.Column:
    """True for rows delivered in a file of ``year`` (name starts with the year)."""
    return F.col("source_file").startswith(str(year))


def union_years(tax: DataFrame, first: int = 2014, second: int = 2015) -> DataFrame:
    """All rows of the first year's files followed by all rows of the second's.

    A bag union: duplicates and rows present in both stay.  Each side's
    ``startswith`` filter is pushed into the scan.
    """
    return tax.where(in_file_year(first)).unionByName(tax.where(in_file_year(second)))


def union_count_audit(tax: DataFrame, first: int = 2014, second: int = 2015) -> DataFrame:
    """Counts of each year's files and of their union, from one scan.

    One global aggregate with conditional counts; the union row is the sum
    of the other two, which is what appending the two data sets gives.
    """
    a, b = in_file_year(first), in_file_year(second)
    has_pid = F.col("pid").isNotNull()
    counts = tax.where(a | b).agg(
        F.count(F.when(a & has_pid, 1)).alias("p1"),
        F.count(F.when(a, 1)).alias("r1"),
        F.count(F.when(b & has_pid, 1)).alias("p2"),
        F.count(F.when(b, 1)).alias("r2"),
    )
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit(str(first)).alias("source"), F.col("p1").alias("pid_count"), F.col("r1").alias("row_count")),
                F.struct(F.lit(str(second)).alias("source"), F.col("p2").alias("pid_count"), F.col("r2").alias("row_count")),
                F.struct(
                    F.lit("union").alias("source"),
                    (F.col("p1") + F.col("p2")).alias("pid_count"),
                    (F.col("r1") + F.col("r2")).alias("row_count"),
                ),
            )
        )
    )


def repeated_rows(tax: DataFrame) -> DataFrame:
    """Distinct rows occurring at least twice, with ``copies``.

    Grouping on every column treats NULL as equal to NULL; partial
    aggregation collapses copies before the shuffle.
    """
    cols = tax.columns
    return tax.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def late_roll_rows(tax: DataFrame) -> DataFrame:
    """Per file and assessment year, rows whose year is older than the file's year."""
    fy = file_year(F.col("source_file"))
    late = tax.where(F.col("tax_assessment_year").isNotNull() & (F.col("tax_assessment_year") < fy))
    return late.groupBy("source_file", "tax_assessment_year").agg(
        F.count(F.lit(1)).alias("late_rows"), F.min("received_at").alias("first_received")
    )
