"""Data-quality views: key anomalies and how the three text readings differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrate.functions.parsing import (
    decimal_sql,
    field_sql,
    fields_sql,
    lenient_text_sql,
    strip_cr_sql,
    warehouse_text_sql,
)
from millrate.sources.dialects import strict_ok_sql

_TWELVE_DIGITS = r"\A[0-9]{12}\z"


def folio_kind(folio: F.Column) -> F.Column:
    """Why a folio cannot match cleanly: null, empty, marker (``\\N``), padded
    (twelve digits once outer spaces are trimmed) or other; NULL for a clean
    twelve-digit folio."""
    clean = folio.rlike(_TWELVE_DIGITS)
    return (
        F.when(folio.isNull(), "null")
        .when(folio == "", "empty")
        .when(folio == "\\N", "marker")
        .when(~clean & F.trim(folio).rlike(_TWELVE_DIGITS), "padded")
        .when(~clean, "other")
    )


def folio_key_anomalies(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts per table and folio kind, for folios that are not twelve plain digits."""
    parts = [
        df.select(F.lit(name).alias("table_name"), folio_kind(F.col("folio")).alias("kind"))
        for name, df in tables.items()
    ]
    kinds = parts[0]
    for p in parts[1:]:
        kinds = kinds.unionByName(p)
    return kinds.where(F.col("kind").isNotNull()).groupBy("table_name", "kind").agg(
        F.count(F.lit(1)).alias("rows")
    )


def dialect_readings(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "byte_offset")) -> DataFrame:
    """Folio and amount of every non-blank tax line under the three readings.

    One projection computes all three from the same split, so no join is
    needed to line them up.
    """
    staged = lines.select(*keep, F.expr(strip_cr_sql("line")).alias("_line")).where(F.col("_line") != "")
    split = staged.select(*keep, F.expr(fields_sql("_line")).alias("_f"))
    ok = F.expr(strict_ok_sql("_f"))
    folio = F.expr(field_sql("_f", 2))
    amount = F.expr(decimal_sql(field_sql("_f", 9)))
    reading = F.struct(
        ok.alias("strict_ok"),
        F.when(ok, folio).alias("strict_folio"),
        F.when(ok, amount).alias("strict_tax_paid"),
        F.expr(lenient_text_sql(field_sql("_f", 2))).alias("lenient_folio"),
        amount.alias("lenient_tax_paid"),
        F.expr(warehouse_text_sql(field_sql("_f", 2))).alias("warehouse_folio"),
        amount.alias("warehouse_tax_paid"),
    )
    # Generating the readings (one row per line) keeps a later filter on
    # them above this step, so each line is split and parsed once.
    return split.select(*keep, F.inline(F.array(reading)))


def dialect_differences(lines: DataFrame) -> DataFrame:
    """Lines where strict, lenient and warehouse readings disagree, or strict rejects the line."""
    r = dialect_readings(lines)
    same = (
        F.col("strict_folio").eqNullSafe(F.col("lenient_folio"))
        & F.col("lenient_folio").eqNullSafe(F.col("warehouse_folio"))
        & F.col("strict_tax_paid").eqNullSafe(F.col("lenient_tax_paid"))
        & F.col("lenient_tax_paid").eqNullSafe(F.col("warehouse_tax_paid"))
    )
    return r.where(~F.col("strict_ok") | ~same)
