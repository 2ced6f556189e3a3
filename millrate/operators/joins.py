"""Joins of addresses to payments and totals.

Inner equi-join on folio is the only join.  Keys match exactly (case,
spaces and ``''`` count) and NULL never matches.  Statements sum before they
join, so the hot folio is one row by the time it meets its address; the
pairwise payment join salts hot folios instead (see :mod:`.skew`).  No side
is broadcast by hint: both grow with the number of folios, and adaptive
execution broadcasts a side only once its measured size is below the
session's threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrate.operators.aggregates import folio_totals
from millrate.operators.relational import DEFAULT_YEAR, HIGH_TAX_THRESHOLD, filter_high_tax
from millrate.operators.skew import salted_join

JOIN_TYPES = ("inner",)


def check_join_type(join_type: str | None) -> str:
    """Normalise a join type named in any case; only ``inner`` exists."""
    name = "inner" if join_type is None else str(join_type).lower()
    if name not in JOIN_TYPES:
        raise ValueError(f"unsupported join type {join_type!r}: only 'inner' is available")
    return name


def join_inner(
    address: DataFrame,
    tax: DataFrame,
    join_type: str = "inner",
    hot_share: float = 0.01,
    rows_per_task: int = 2_000_000,
) -> DataFrame:
    """Each address row paired with each payment row of the same folio.

    m addresses and n payments of a folio give m x n rows.  The join type is
    checked before any data is read.  Folios above ``hot_share`` of the
    payment rows are salted so their pairs are produced by many tasks.
    """
    check_join_type(join_type)
    payments = tax.select("folio", "tax_paid").where(F.col("folio").isNotNull())
    addresses = address.select("folio", "street_name", "postal_code").where(F.col("folio").isNotNull())
    return salted_join(payments, addresses, "folio", share=hot_share, rows_per_task=rows_per_task).select(
        "folio", "street_name", "postal_code", "tax_paid"
    )


def join_address_totals(address: DataFrame, tax: DataFrame) -> DataFrame:
    """The statement: each address row with its folio's total over all years."""
    totals = folio_totals(tax)
    return address.select("folio", "street_name", "postal_code").join(totals, "folio").select(
        "folio", "street_name", "postal_code", "total_tax_paid"
    )


def join_keep_keys(address: DataFrame, tax: DataFrame) -> DataFrame:
    """The statement with the totals' key kept as ``totals_folio``."""
    totals = folio_totals(tax).withColumnRenamed("folio", "totals_folio")
    a = address.select("folio", "street_name", "postal_code")
    return a.join(totals, a["folio"] == totals["totals_folio"]).select(
        "folio", "street_name", "postal_code", "totals_folio", "total_tax_paid"
    )


def high_tax_with_address(
    tax: DataFrame,
    address: DataFrame,
    year: int = DEFAULT_YEAR,
    threshold: float = HIGH_TAX_THRESHOLD,
    hot_share: float = 0.01,
    rows_per_task: int = 2_000_000,
) -> DataFrame:
    """Large payments of a year, each paired with every address row of its folio.

    A folio making a large share of the large payments is salted, as in
    :func:`join_inner`.
    """
    payments = filter_high_tax(tax, year, threshold).select("folio", "tax_paid").where(F.col("folio").isNotNull())
    a = address.select("folio", "street_name", "postal_code").where(F.col("folio").isNotNull())
    return salted_join(payments, a, "folio", share=hot_share, rows_per_task=rows_per_task).select(
        "folio", "street_name", "postal_code", "tax_paid"
    )


def unmatched_folios(tax: DataFrame, address: DataFrame) -> DataFrame:
    """Distinct paying folios with no address (``no_address``) and addressed folios with no tax row (``no_tax``).

    Each side is reduced to its distinct folios (partial aggregation first)
    and the two sets meet in one full outer join on folio.
    """
    paying = tax.select("folio").where(F.col("folio").isNotNull()).distinct().withColumn("_paid", F.lit(True))
    addressed = address.select("folio").where(F.col("folio").isNotNull()).distinct().withColumn("_addr", F.lit(True))
    both = paying.join(addressed, "folio", "full_outer")
    side = F.when(F.col("_addr").isNull(), F.lit("no_address")).when(F.col("_paid").isNull(), F.lit("no_tax"))
    return both.select("folio", side.alias("side")).where(F.col("side").isNotNull())


def folios_with_many_addresses(address: DataFrame) -> DataFrame:
    """Folios with two or more distinct (street, postal code) pairs, NULL equal to NULL."""
    pairs = (
        address.where(F.col("folio").isNotNull())
        .groupBy("folio", "street_name", "postal_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        pairs.groupBy("folio")
        .agg(F.count(F.lit(1)).alias("address_count"), F.sum("n").alias("row_count"))
        .where(F.col("address_count") >= 2)
    )
