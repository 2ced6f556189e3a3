"""Bring every block of queries together with every block of candidates, in a bounded number of copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A block of queries is copied at most so often, and a block of candidates so often.
QUERY_COPIES, CANDIDATE_COPIES = 256, 8
#: Blocks of candidates that a block of queries meets in one task, where there are enough.
MET_TOGETHER = 4


def _dealt(n: int) -> Column:
    """A whole number below ``n`` for each block, by its rows."""
    return F.pmod(F.xxhash64("places"), F.lit(n)).cast("int")


def _copied(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def meet(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pairs of blocks with equal ``dims``: the queries' columns start with ``q_``.

    Blocks are dealt to the cells of a grid.  Its size follows from the number
    of blocks, not from the number of shuffle partitions.  Within a task the
    pairs of one block of queries follow each other where Spark merges sorted
    rows, so a search can go on with what it has found so far.
    """
    columns = min(1 + candidates.count() // MET_TOGETHER, QUERY_COPIES)
    lines = min(max(queries.count(), 1), CANDIDATE_COPIES)
    q = queries.withColumns({"line": _dealt(lines), "stripe": _copied(columns)})
    q = q.select("line", "stripe", "dims", *(F.col(c).alias(f"q_{c}") for c in queries.columns if c != "dims"))
    x = candidates.withColumns({"stripe": _dealt(columns), "line": _copied(lines)})
    return q.hint("merge").join(x, ["line", "stripe", "dims"]).drop("line", "stripe")
