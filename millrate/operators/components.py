"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrate.session import saved

#: With more links than this, least neighbours are joined over a shuffle, not sent to every task.
MOST_SENT = 10_000


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, its component's least node, for each node of ``edges`` (a, b) that isn't the least.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its least neighbour, then its smaller ones.  The number of
    steps grows with the logarithm of the longest path, and a node with very
    many neighbours is only ever grouped by partial minima.
    """

    def state_of(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        table = saved(spark, pairs.where("a > b").distinct(), "components")
        return table, tuple(table.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())

    def least(pairs: DataFrame, links: int) -> DataFrame:
        found = saved(spark, pairs.groupBy("a").agg(F.min("b").alias("least")), "neighbours")
        # Spark judges a table by its compressed files, which are far smaller than its rows in memory.
        return found.hint("merge") if links > MOST_SENT else found

    table, state = state_of(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        both = table.union(table.select("b", "a"))
        to = both.join(least(both, state[0]), "a")
        large = to.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        table, (links, _) = state_of(large)
        to = table.join(least(table, links), "a")
        small = to.select(F.col("b").alias("a"), F.col("least").alias("b")).union(to.select("a", "least"))
        table, after = state_of(small)
        if after == state:
            break
        state = after
    return table.select(F.col("a").alias("node"), F.col("b").alias("label"))
