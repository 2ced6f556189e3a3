"""Totals saved by earlier runs, checked against and extended by the roll files.

A ledger run saved one total per folio and recorded the files it read.  Roll
lines are read strictly (third field and a decimal tenth field); bad lines are
left out.  Lines are summed per file and folio first, so a file that many runs
read is summed once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrate import tables as tb
from millrate.session import fresh_dir
from millrate.sources import dialects

_PAID_LINES_SQL = r"""
SELECT file_name, f[3] AS folio, CAST(trim(f[10], E' \t\n\r\f') AS DOUBLE) AS tax_paid
FROM (SELECT file_name, string_split(CASE WHEN line LIKE E'%\r' THEN line[:-2] ELSE line END, ',') AS f FROM tax_roll_lines)
WHERE len(f) >= 10 AND regexp_full_match(f[10], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
"""

SAVED_TOTALS_DRIFT_SQL = f"""
WITH paid AS ({_PAID_LINES_SQL}),
now AS (SELECT run_id, folio, sum(tax_paid) AS recomputed_total FROM paid JOIN ledger_run_files USING (file_name) GROUP BY ALL)
SELECT run_id, folio, total_tax_paid AS saved_total, recomputed_total
FROM ledger_run_totals FULL JOIN now USING (run_id, folio)
WHERE coalesce(abs(total_tax_paid - recomputed_total) >= 0.005, true)
"""


def totals_drift(lines: DataFrame, run_files: DataFrame, run_totals: DataFrame) -> DataFrame:
    """Folios whose saved total is half a cent or more off the total of the run's files today.

    A folio with only one of the two totals is listed with the other as NULL.
    """
    paid = dialects.payments_strict(lines, keep=["file_name"], fail=False).where("strict_ok")
    by_file = paid.groupBy("file_name", "folio").agg(F.sum("tax_paid").alias("paid"))
    now = by_file.join(run_files, "file_name").groupBy("run_id", "folio").agg(F.sum("paid").alias("recomputed_total"))
    saved = run_totals.select("run_id", "folio", F.col("total_tax_paid").alias("saved_total"))
    same = F.abs(F.col("saved_total") - F.col("recomputed_total")) < 0.005
    return saved.join(now, ["run_id", "folio"], "full_outer").where(~F.coalesce(same, F.lit(False)))


def saved_totals_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger run, the folios whose saved total no longer matches the roll files it read."""
    names = (tb.TAX_ROLL_LINES, tb.LEDGER_RUN_FILES, tb.LEDGER_RUN_TOTALS)
    return totals_drift(*(tb.load(spark, tables_dir, n) for n in names))


@dataclass(frozen=True)
class SavedRun:
    """A run saved by :func:`extend_latest_run`: its number, and the folders of its tables."""

    run_id: int
    totals: str
    files: str
    bad_lines: str


def extend_latest_run(lines: DataFrame, run_files: DataFrame, run_totals: DataFrame, out: str) -> SavedRun:
    """Add the files that the latest run has not read to its totals and save the result as the next run.

    Writes three tables into the new folder ``out``: ``totals`` (run_id, folio,
    total_tax_paid), ``files`` (run_id, file_name; those of the latest run and
    the new ones) and ``bad_lines`` (file_name, byte_offset, line; of the new
    files).  Without any earlier run, all files are new and the run is number 1.
    """
    base = run_files.agg(F.max("run_id")).first()[0] or 0
    run = SavedRun(base + 1, f"{out}/totals", f"{out}/files", f"{out}/bad_lines")
    read = run_files.where(F.col("run_id") == base).select("file_name")
    new_lines = lines.join(read, "file_name", "left_anti")
    parsed = dialects.payments_strict(new_lines, keep=["file_name", "byte_offset", "line"], fail=False)
    parsed.where(~F.col("strict_ok")).select("file_name", "byte_offset", "line").write.parquet(run.bad_lines)

    paid = parsed.where("strict_ok").groupBy("folio").agg(F.sum("tax_paid").alias("total_tax_paid"))
    saved = run_totals.where(F.col("run_id") == base).select("folio", "total_tax_paid")
    totals = saved.unionByName(paid).groupBy("folio").agg(F.sum("total_tax_paid").alias("total_tax_paid"))
    number = F.lit(run.run_id).cast("long").alias("run_id")
    totals.select(number, "folio", "total_tax_paid").write.parquet(run.totals)
    # Written last: a run counts as saved once its files are recorded.
    read.union(new_lines.select("file_name").distinct()).select(number, "file_name").write.parquet(run.files)
    return run


EXTENDED_TOTALS_SQL = f"""
WITH base AS (SELECT * FROM ledger_run_files WHERE run_id = (SELECT max(run_id) FROM ledger_run_files)),
parts AS (
  SELECT folio, total_tax_paid FROM ledger_run_totals WHERE run_id = (SELECT max(run_id) FROM ledger_run_files)
  UNION ALL
  SELECT folio, tax_paid FROM ({_PAID_LINES_SQL}) WHERE file_name NOT IN (SELECT file_name FROM base))
SELECT folio, sum(total_tax_paid) AS total_tax_paid FROM parts GROUP BY folio
"""


def extended_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest ledger run's totals brought up to date with the files it has not read, saved and read back."""
    names = (tb.TAX_ROLL_LINES, tb.LEDGER_RUN_FILES, tb.LEDGER_RUN_TOTALS)
    run = extend_latest_run(*(tb.load(spark, tables_dir, n) for n in names), fresh_dir(spark, "ledger-run"))
    return spark.read.parquet(run.totals).select("folio", "total_tax_paid")
