"""Approximate answers from mergeable sketches.

Each sketch has a bounded size and is built per task, so the rows are never
shuffled: an HLL sketch per year for distinct folios, a KLL sketch per year
for payment percentiles, and a frequent-items sketch for folios holding a
large share of the rows.  Sketches are merged in two levels (see
:func:`merge_spread`): first within groups of tasks, then across the groups,
so no single task merges one sketch from every task of a large scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrate.operators.skew import heavy_keys, merge_spread

QUANTILES = (0.5, 0.9, 0.99)
HLL_LG_K = 14  # 2^14 buckets: relative standard error about 0.8 %
KLL_K = 1000  # normalised rank error about 0.3 %


def approx_distinct_folios_by_year(tax: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-NULL folios per non-NULL assessment year.

    ``lg_k`` sets the HLL sketch size (2^lg_k buckets); NULL folios are not
    counted, and a year whose folios are all NULL estimates 0.
    """
    rows = tax.where(F.col("tax_assessment_year").isNotNull())
    folio = F.concat(F.lit("="), "folio")  # the sketch leaves out empty text
    partial = rows.groupBy("tax_assessment_year", merge_spread()).agg(F.hll_sketch_agg(folio, lg_k).alias("s"))
    merged = partial.groupBy("tax_assessment_year").agg(F.hll_union_agg("s").alias("s"))
    return merged.select("tax_assessment_year", F.hll_sketch_estimate("s").cast("double").alias("distinct_folios"))


def approx_tax_quantiles_by_year(tax: DataFrame, k: int = KLL_K) -> DataFrame:
    """Median, 90th and 99th percentile of single payments per assessment year.

    Each value is a payment of that year; its rank is within the KLL
    sketch's error (about 0.3 % with the default ``k``) of the asked
    quantile.
    """
    rows = tax.where(F.col("tax_assessment_year").isNotNull() & F.col("tax_paid").isNotNull())
    partial = rows.groupBy("tax_assessment_year", merge_spread()).agg(
        F.kll_sketch_agg_double("tax_paid", k).alias("s")
    )
    merged = partial.groupBy("tax_assessment_year").agg(F.kll_merge_agg_double("s").alias("s"))
    q = F.kll_sketch_get_quantile_double("s", F.array(*[F.lit(x) for x in QUANTILES]))
    return merged.select(
        "tax_assessment_year",
        q[0].alias("p50"),
        q[1].alias("p90"),
        q[2].alias("p99"),
    )


def approx_top_folios(tax: DataFrame, share: float = 0.01) -> DataFrame:
    """Folios holding an unusually large share of the rows, with estimated row counts.

    Every folio above ``share`` of the non-NULL-folio rows is reported, none
    below half of it, and each estimate is within ``share / 8`` of the rows.
    """
    return heavy_keys(tax, "folio", share).select("folio", "approx_rows")
