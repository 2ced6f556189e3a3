"""Where the three routes to a statement disagree.

The same delivered files give a statement three ways: the strict job
chain (totals job, then statement job), the lenient postal report and the
warehouse query.  They agree on clean data and differ on empty fields,
``\\N`` markers and bad lines.  Each statement is reduced to one row per
address (folio, street, postal code, NULL equal to NULL) with its number of
rows and its total, the three are lined up with full outer joins, and the
addresses where presence, row count or total differ are listed.

The strict chain stops at a bad line.  Here it reads line by line instead, so
a rejected line shows up as a difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrate import tables as tb
from millrate.operators.joins import join_address_totals
from millrate.plans.text_jobs import postal_report
from millrate.sources import dialects
from millrate.sources.files import select_files

KEY = ["folio", "street_name", "postal_code"]
ROUTES = ("strict", "lenient", "warehouse")


def _per_address(statement: DataFrame, route: str) -> DataFrame:
    return statement.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias(f"{route}_rows"), F.max("total_tax_paid").alias(f"{route}_total")
    )


def _same_total(a: str, b: str, tolerance: float) -> F.Column:
    x, y = F.col(a), F.col(b)
    close = F.abs(x - y) <= F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(x), F.abs(y))
    return x.eqNullSafe(y) | F.coalesce(close, F.lit(False))


def reconcile(strict: DataFrame, lenient: DataFrame, warehouse: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Addresses whose statement rows differ between the routes.

    Columns: the address key, then per route the row count (0 when absent)
    and the total.  Totals within a relative ``tolerance`` count as equal,
    since sums of doubles depend on the order of addition.
    """
    parts = [_per_address(df, r) for df, r in zip((strict, lenient, warehouse), ROUTES)]
    joined = parts[0]
    for p in parts[1:]:
        cond = [joined[k].eqNullSafe(p[k]) for k in KEY]
        joined = joined.join(p, cond, "full_outer").select(
            *[F.coalesce(joined[k], p[k]).alias(k) for k in KEY],
            *[c for c in joined.columns if c not in KEY],
            *[c for c in p.columns if c not in KEY],
        )
    filled = joined.select(
        *KEY,
        *[x for r in ROUTES for x in (F.coalesce(F.col(f"{r}_rows"), F.lit(0)).alias(f"{r}_rows"), F.col(f"{r}_total"))],
    )
    agree = (
        (F.col("strict_rows") == F.col("lenient_rows"))
        & (F.col("lenient_rows") == F.col("warehouse_rows"))
        & _same_total("strict_total", "lenient_total", tolerance)
        & _same_total("lenient_total", "warehouse_total", tolerance)
    )
    return filled.where(~agree)


def compare_routes(tax_lines: DataFrame, address_lines: DataFrame, totals_lines: DataFrame) -> DataFrame:
    """:func:`reconcile` over the same lines, with what earlier runs saved for the folio.

    ``saved_rows`` and ``saved_total`` (the largest) give the folio's readable
    saved totals.  They come from other periods, so they don't decide which
    addresses are listed.
    """
    paid = dialects.payments_strict(tax_lines, fail=False).where("strict_ok")
    totals = paid.groupBy("folio").agg(F.sum("tax_paid").alias("total_tax_paid"))
    strict = dialects.address_strict(address_lines, fail=False).join(totals, "folio")
    lenient = postal_report(tax_lines, address_lines)
    warehouse = join_address_totals(
        dialects.read_address(address_lines, dialects.WAREHOUSE, ","), dialects.read_tax(tax_lines, dialects.WAREHOUSE)
    )
    saved = dialects.totals_strict(totals_lines, strip_cr=True, fail=False).groupBy("folio").agg(
        F.count("*").alias("saved_rows"), F.max("total_tax_paid").alias("saved_total")
    )
    return reconcile(strict, lenient, warehouse).join(saved, "folio", "left").fillna(0, ["saved_rows"])


def route_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the three routes disagree over all roll lines and comma-delimited address files."""
    addresses = select_files(tb.load(spark, tables_dir, tb.ADDRESS_LINES), "Address*.csv")
    totals = tb.load(spark, tables_dir, tb.SAVED_TOTALS_LINES)
    return compare_routes(tb.load(spark, tables_dir, tb.TAX_ROLL_LINES), addresses, totals)
