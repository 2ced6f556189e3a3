"""Validating roll lines without failing: good lines typed, bad lines set aside.

Every line gets one status: ``blank``, ``too_few_fields``,
``missing_amount``, ``bad_amount`` or ``ok`` (the lines the strict reading
accepts).  Good lines go to a typed table, the others with their file,
offset, text and status to a quarantine table.  Each output is one narrow
scan-and-write (no shuffle); both are written in replace mode, so a rerun
gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrate.schemas import TAX_COLUMNS
from millrate.sources import dialects

_KEEP = ("file_name", "byte_offset", "received_at")


def classify(lines: DataFrame) -> DataFrame:
    """Every line with its status and lenient typed fields."""
    return dialects.tax_line_status(lines, keep=_KEEP)


def run_quarantine(lines: DataFrame, good_path: str, quarantine_path: str) -> None:
    """Write good lines as typed rows and the rest, with a reason, to quarantine."""
    rows = classify(lines)
    good = rows.where(F.col("status") == dialects.OK).select("file_name", "byte_offset", "received_at", *TAX_COLUMNS)
    bad = rows.where(F.col("status") != dialects.OK).select("file_name", "byte_offset", "line", "status")
    good.write.mode("overwrite").parquet(good_path)
    bad.write.mode("overwrite").parquet(quarantine_path)


def statuses(spark: SparkSession, good_path: str, quarantine_path: str) -> DataFrame:
    """The two written tables read back as one status per line."""
    good = spark.read.parquet(good_path).select("file_name", "byte_offset", F.lit(dialects.OK).alias("status"))
    bad = spark.read.parquet(quarantine_path).select("file_name", "byte_offset", "status")
    return good.unionByName(bad)
