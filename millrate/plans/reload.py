"""Replacing whole delivery years inside the typed roll table.

The typed roll is stored as Parquet partitioned by ``file_year``, the first
four characters of the file a row came in.  A new delivery (the lines of
one or more files) is read leniently and written with dynamic partition
overwrite: exactly the partitions of the delivered years are replaced, every
other year's files are left untouched, and applying the same delivery again
gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrate.schemas import ROLL_COLUMNS
from millrate.sources import dialects

PARTITION = "file_year"
#: Marks the row that stands for a delivered year, so that a year without rows is replaced too.
MARK = "delivery_mark"


def _with_year(rows: DataFrame) -> DataFrame:
    return rows.withColumns({MARK: F.lit(False), PARTITION: F.substring("source_file", 1, 4)})


def create_roll_table(roll: DataFrame, path: str) -> None:
    """Write the current typed roll as a table partitioned by file year; refuses an existing table."""
    _with_year(roll.select(*ROLL_COLUMNS)).write.mode("errorifexists").partitionBy(PARTITION).parquet(path)


def delivered_rows(lines: DataFrame) -> DataFrame:
    """Typed roll rows of delivered lines: lenient reading, file name as source_file."""
    parsed = dialects.read_tax(lines, dialects.LENIENT, keep=("file_name", "received_at"))
    return parsed.withColumnRenamed("file_name", "source_file").select(*ROLL_COLUMNS)


def reload_years(delivery_lines: DataFrame, path: str) -> None:
    """Replace the partitions of the delivered files' years with the delivered rows."""
    rows = _with_year(delivered_rows(delivery_lines))
    years = delivery_lines.select(F.substring("file_name", 1, 4).alias(PARTITION)).distinct().withColumn(MARK, F.lit(True))
    rows = rows.unionByName(years, allowMissingColumns=True)
    # No shuffle by year: one year's delivery may be a large share of the
    # data, so each task writes its own rows into the partitions they hit.
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(path)
    )


def read_roll_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(~F.col(MARK)).select(*ROLL_COLUMNS)
