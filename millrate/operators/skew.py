"""Finding hot keys and joining around them.

A roll can hold one folio with a large share of all rows (a strata building
paying for every unit).  Grouped sums are safe, because partial aggregation
collapses the hot folio in every task before the shuffle.  A join that must
emit one row per pair is not: every row of the hot folio would land in one
task.  These helpers find the few keys above a share of the rows with a
mergeable frequent-items sketch, whose result has a proven size bound, and
spread those keys over several tasks by salting.  Keys below that share
but still large in absolute terms are left to adaptive execution, whose
skew-join handling splits an oversized shuffle partition at run time.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sketch_capacity(share: float) -> int:
    """Items a frequent-items sketch must track so its count error stays below share/8 of the rows."""
    return max(10000, int(math.ceil(64.0 / share)))


MERGE_FAN = 64


def merge_spread(fan: int = MERGE_FAN) -> Column:
    """Group key that spreads a sketch merge over ``fan`` tasks.

    Each scan task's partial sketch goes to one of ``fan`` groups (its
    partition number modulo ``fan``), which merge in parallel; a second
    aggregation then merges at most ``fan`` sketches.  No single task ever
    merges one sketch from every task of a large scan.
    """
    return F.pmod(F.spark_partition_id(), F.lit(fan)).alias("_spread")


def heavy_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least about ``share`` of the non-NULL rows of ``df``.

    Each task folds its rows into a frequent-items sketch of bounded size;
    the sketches are merged in two levels (see :func:`merge_spread`).  At
    most ``ceil(2 / share)`` keys come back, so the result may be collected
    or broadcast.  Columns: the key, ``approx_rows`` (the sketch's estimate,
    within ``share / 8`` of the rows) and ``n`` (the number of non-NULL
    keys).
    """
    k = int(math.ceil(2.0 / share))
    capacity = sketch_capacity(share)
    partial = df.where(F.col(key).isNotNull()).groupBy(merge_spread()).agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k_accumulate(`{key}`, {capacity})").alias("s"),
    )
    # Grouped by a constant rather than a global aggregate: with no non-NULL
    # key there is then no group at all, instead of a merge over no sketch.
    merged = partial.groupBy(F.lit(0).alias("_all")).agg(
        F.sum("n").alias("n"), F.expr(f"approx_top_k_combine(s, {capacity})").alias("s")
    )
    items = merged.select("n", F.explode(F.expr(f"approx_top_k_estimate(s, {k})")).alias("t"))
    return items.select(
        F.col("t.item").alias(key), F.col("t.count").cast("double").alias("approx_rows"), "n"
    ).where(F.col("approx_rows") >= F.lit(0.75 * share) * F.col("n"))


def hot_key_buckets(df: DataFrame, key: str, share: float, rows_per_task: int) -> dict:
    """Hot keys of ``df`` with the number of tasks each should be spread over.

    At most ``ceil(2 / share)`` keys come back (the sketch's bound), each
    with ``ceil(estimated rows / rows_per_task)`` buckets, so the split grows
    with the data and a key never gives one task much more than
    ``rows_per_task`` rows.
    """
    rows = heavy_keys(df, key, share).select(key, "approx_rows").collect()
    return {r[key]: max(1, int(math.ceil(r["approx_rows"] / rows_per_task))) for r in rows}


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    share: float = 0.01,
    rows_per_task: int = 2_000_000,
) -> DataFrame:
    """Inner equi-join on ``key`` that spreads hot keys of ``big`` over several tasks.

    The hot keys and their bucket counts (a short list, see
    :func:`hot_key_buckets`) are found first.  Rows of ``big`` with a hot
    key get a salt in ``[0, buckets)`` from their place in the input, so equal
    rows are spread too; a task that runs again reads the same rows in the same
    places.  Rows of ``small`` with a hot key are repeated once per
    salt.  Other keys keep salt 0 and join as usual; with no key needing
    more than one bucket the join is a plain equi-join.  NULL keys never
    match.  The result has the key, then the columns of ``small``, then
    those of ``big``.
    """
    big_cols = [c for c in big.columns if c != key]
    small_cols = [c for c in small.columns if c != key]
    buckets = {k: n for k, n in hot_key_buckets(big, key, share, rows_per_task).items() if n > 1}
    if not buckets:
        return small.join(big, key).select(key, *small_cols, *big_cols)
    pairs = [x for k, n in buckets.items() for x in (F.lit(k), F.lit(n))]
    count = F.coalesce(F.element_at(F.create_map(*pairs), F.col(key)), F.lit(1))
    salt = F.pmod(F.monotonically_increasing_id(), count.cast("long")).cast("int")
    b = big.select(key, *big_cols, salt.alias("_salt"))
    s = small.select(key, *small_cols, F.explode(F.sequence(F.lit(0), count - 1)).alias("_salt"))
    return s.join(b, [key, "_salt"]).select(key, *small_cols, *big_cols)
