"""Sums and lists per folio.

Sums use hash aggregation with a partial sum in every task before the
shuffle on folio, so a folio holding a large share of the rows costs one
partial row per task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrate.operators.ordering import top_k_with_position
from millrate.session import shared_dir

_ROW_INDEX_MASK = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in the low 33 bits


def repeatable_sum(amount: str) -> Column:
    """The sum of a double column, the same in whatever order the rows arrive.

    Amounts are added as decimals and the result becomes a double once.  An
    amount of 1e22 or more, or with more than six decimals, is added as a
    double instead, so several of those may differ in the last digit.
    """
    exact = F.col(amount).try_cast("decimal(28,6)")
    fits = F.coalesce(exact.cast("double") == F.col(amount), F.lit(False))
    fitting = F.sum(F.when(fits, exact)).cast("double")
    others = F.sum(F.when(~fits, F.col(amount)))
    return F.coalesce(fitting + others, fitting, others)


def total_by_folio(tax: DataFrame) -> DataFrame:
    """Total of the non-NULL amounts per folio over all years.

    NULL folios form one group; ``''``, ``\\N`` and padded folios are groups
    of their own.  A group whose amounts are all NULL totals NULL, all zero
    totals 0.0.
    """
    return tax.groupBy("folio").agg(F.sum("tax_paid").alias("total_tax_paid"))


def total_by_folio_strict(tax: DataFrame) -> DataFrame:
    """Total per folio over rows having both a folio and an amount; column ``total``."""
    valid = tax.where(F.col("folio").isNotNull() & F.col("tax_paid").isNotNull())
    return valid.groupBy("folio").agg(F.sum("tax_paid").alias("total"))


def folio_totals(tax: DataFrame) -> DataFrame:
    """Totals per non-NULL folio (a NULL folio never joins), for statements."""
    return total_by_folio(tax.where(F.col("folio").isNotNull()))


def yearly_totals_by_folio(tax: DataFrame) -> DataFrame:
    """Per folio and assessment year: total of non-NULL amounts and number of payment rows."""
    return tax.groupBy("folio", "tax_assessment_year").agg(
        F.sum("tax_paid").alias("total_tax_paid"), F.count(F.lit(1)).alias("payment_rows")
    )


def top_folios_by_total(tax: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` folios with the largest totals, ``rank`` 1 to k; ties by folio."""
    totals = folio_totals(tax).where(F.col("total_tax_paid").isNotNull())
    order = [F.col("total_tax_paid").desc(), F.col("folio").asc()]
    return top_k_with_position(totals, order, k, name="rank", start=1, dtype="int")


def group_by_folio(tax: DataFrame) -> DataFrame:
    """Each folio's payments as one sorted list of (tax_assessment_year, tax_paid).

    Equal (year, amount) payments of a folio are first counted in a partial
    aggregate, so repeated payments travel once through the shuffle; the list
    is then rebuilt with each payment repeated as often as it occurred,
    sorted by year then amount, NULLs first.  The list of a folio is built in
    one task, so its length is bounded only by that folio's rows.
    """
    runs = tax.groupBy("folio", "tax_assessment_year", "tax_paid").agg(F.count(F.lit(1)).alias("n"))
    lists = runs.groupBy("folio").agg(
        F.sort_array(F.collect_list(F.struct("tax_assessment_year", "tax_paid", "n"))).alias("runs"),
        F.sum("n").alias("n_payments"),
    )
    def payment(run):
        pair = F.struct(run["tax_assessment_year"].alias("tax_assessment_year"), run["tax_paid"].alias("tax_paid"))
        return F.array_repeat(pair, run["n"].cast("int"))

    return lists.select("folio", F.flatten(F.transform("runs", payment)).alias("payments"), "n_payments")


def group_by_folio_chunks(tax: DataFrame, chunk_size: int = 100000) -> DataFrame:
    """Each folio's sorted payments as a run of bounded lists.

    The same payments, in the same order, as :func:`group_by_folio`, but a
    folio's list is cut into chunks of at most ``chunk_size`` payments:
    one row per (folio, chunk) with ``chunk`` ordering the pieces.  The rows
    are sorted by (folio, year, amount) with a range exchange, which spreads
    a hot folio over many tasks; each task cuts its own run of a folio into
    chunks, so no task ever holds more than ``chunk_size`` payments of one
    list.  The sorted rows are checkpointed so chunk numbers survive retries.
    """
    shared_dir(tax.sparkSession)
    order = [
        F.col("folio").asc_nulls_first(),
        F.col("tax_assessment_year").asc_nulls_first(),
        F.col("tax_paid").asc_nulls_first(),
    ]
    # The row's place comes last, so equal payments of one folio are spread as well.
    rows = tax.select("folio", "tax_assessment_year", "tax_paid", F.monotonically_increasing_id().alias("_row"))
    ordered = rows.orderBy(*order, "_row").checkpoint(eager=True)
    index = F.monotonically_increasing_id()
    tagged = ordered.select(
        "folio",
        "tax_assessment_year",
        "tax_paid",
        F.spark_partition_id().alias("_part"),
        F.floor(index.bitwiseAND(F.lit(_ROW_INDEX_MASK)) / F.lit(chunk_size)).alias("_piece"),
    )
    chunks = tagged.groupBy("folio", "_part", "_piece").agg(
        F.sort_array(F.collect_list(F.struct("tax_assessment_year", "tax_paid"))).alias("payments")
    )
    return chunks.select(
        "folio",
        (F.col("_part").cast("long") * F.lit(1 << 33) + F.col("_piece")).alias("chunk"),
        "payments",
        F.size("payments").cast("long").alias("n_payments"),
    )


def yearly_change_by_folio(tax: DataFrame) -> DataFrame:
    """Per folio and assessment year: the year's total, the folio's previous
    year with payments, that year's total, and the change between them.

    Rows lacking a folio or a year are left out.  The window runs over the
    yearly totals (a few rows per folio), not over the payments, so a hot
    folio costs one small window partition.
    """
    yearly = (
        tax.where(F.col("folio").isNotNull() & F.col("tax_assessment_year").isNotNull())
        .groupBy("folio", "tax_assessment_year")
        .agg(F.sum("tax_paid").alias("total_tax_paid"))
    )
    w = Window.partitionBy("folio").orderBy("tax_assessment_year")
    return yearly.select(
        "folio",
        "tax_assessment_year",
        "total_tax_paid",
        F.lag("tax_assessment_year").over(w).alias("previous_year"),
        F.lag("total_tax_paid").over(w).alias("previous_total"),
    ).withColumn("change", F.col("total_tax_paid") - F.col("previous_total"))


def tax_by_zone_and_year(tax: DataFrame) -> DataFrame:
    """Per zone category and assessment year (NULL as a group): payment rows,
    total paid and distinct paying folios.

    Distinct folios are counted after a partial (zone, year, folio)
    aggregate, so a hot folio is one row per task before the shuffle.
    """
    per_folio = tax.groupBy("zone_category", "tax_assessment_year", "folio").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("tax_paid").alias("_paid")
    )
    return per_folio.groupBy("zone_category", "tax_assessment_year").agg(
        F.sum("_rows").alias("payment_rows"),
        F.sum("_paid").alias("total_tax_paid"),
        F.count("folio").alias("folios"),
    )
