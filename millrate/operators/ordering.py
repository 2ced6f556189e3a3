"""Global orders with a 0-based position, and top-k.

A global sort is a range exchange: Spark samples the sort keys, splits the
key space into ranges of similar size and sorts each range in its own task,
so the order holds across partitions (and across written part files).  A
position is then the number of rows in earlier partitions plus the row's
index in its own partition; the running-sum window sees one count per
partition, never the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrate.session import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Rows of ``df`` sorted by ``order`` with their 0-based place in that order.

    The sorted rows are checkpointed to the shared checkpoint folder so both
    the per-partition counts and the numbered rows see the same partitions,
    even if a task is retried or adaptive execution replans.
    """
    shared_dir(df.sparkSession)
    cols = df.columns
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.select(
        *cols,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_id"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single-partition window over it is bounded.
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_off")
    )
    numbered = tagged.join(F.broadcast(offsets), "_part")
    index = F.col("_id") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    return numbered.select((F.col("_off") + index).alias(name), *cols)


def top_k_with_position(
    df: DataFrame, order: Sequence[Column], k: int, name: str = "position", start: int = 0, dtype: str = "long"
) -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from ``start``.

    Planned as a per-partition top-k merged into one small result, so only
    ``k`` rows per partition move; the numbering window sees at most ``k``.
    """
    top = df.orderBy(*order).limit(k)
    cols = df.columns
    return top.select(
        (F.row_number().over(Window.orderBy(*order)) - 1 + start).cast(dtype).alias(name), *cols
    )
