"""Row identity and intermediate tables shared by the text operators.

The operators take tables whose ids may be missing or repeated.  Each row is
therefore told apart by its place in the input, not by its id.  The input
must read the same way each time: a table in files, or a checkpointed one.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrate.session import saved

ROW = "_row_place"
#: Whole texts go to Python in batches of at most so many rows.
BATCH_ROWS = 500
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def placed(table: DataFrame, **columns) -> DataFrame:
    """``ROW`` (a long, unique per row) and the given expressions over ``table``."""
    return table.select(F.monotonically_increasing_id().alias(ROW), *(c.alias(n) for n, c in columns.items()))


def written(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """``table`` as a Parquet table in the shared working folder: later steps read it, not its lineage."""
    return saved(spark, table, name)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Tables written meanwhile send Python at most ``BATCH_ROWS`` rows at a time.

    A batch is held by Spark and by Python, and Python reads the next one before
    it lets go of the last, so large batches of texts take several times their size.
    """
    usual = spark.conf.get(_BATCH_SETTING)
    if 0 < int(usual) <= BATCH_ROWS:
        yield
        return
    spark.conf.set(_BATCH_SETTING, BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, usual)


def with_places(table: DataFrame) -> DataFrame:
    """``ROW`` beside each whole row as the struct ``row``, so that no column name can clash."""
    return placed(table, row=F.struct(*(table[f"`{c}`"] for c in table.columns)))


def keep_rows(table: DataFrame, places: DataFrame) -> DataFrame:
    """The rows of ``table`` whose place is in ``places`` (column ``ROW``), with the table's own columns."""
    return with_places(table).join(places.select(ROW), ROW, "left_semi").select("row.*")
