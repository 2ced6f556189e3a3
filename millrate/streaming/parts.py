"""Tables that a stream writes one part at a time, each batch to its own ``batch=<id>`` folder.

A batch that runs again after a failure replaces its own parts, so every batch
counts once.  A batch reads only its own part and earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrate.session import path_exists


def write_part(rows: DataFrame, table: str, batch_id: int, partition_by: str | None = None) -> None:
    writer = rows.write.mode("overwrite")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(f"{table}/batch={batch_id}")


def read_parts(spark: SparkSession, table: str, schema: str, last: int | None = None) -> DataFrame:
    """All parts up to batch ``last``, with their ``batch``; no rows before the first batch."""
    schema = f"{schema}, batch long"
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(table)
    return rows if last is None else rows.where(F.col("batch") <= last)
