"""Structured Streaming jobs over arriving roll files.

A collector lands each delivered roll file as Parquet line records
(``file_name``, ``byte_offset``, ``line``, ``received_at``) in a landing
folder.  The jobs read that folder as a file stream; Spark records in the
checkpoint which landing files each micro-batch took, so a stopped job
resumes where it left off.

* Append-only outputs (ingested lines, alerts, late-line flags) use the
  Parquet file sink, whose commit log makes every batch land exactly once.
* Running aggregates (totals per folio, counts per file, the statement)
  keep their state in the checkpoint and emit, per batch, the rows whose
  value changed (update mode).  Each batch is written to its own
  ``batch=<id>`` partition with overwrite, so a replayed batch replaces its
  own output; the current value of a key is its row in the latest batch.
  Partial aggregation runs before the state shuffle, so a hot folio is one
  partial row per task.  ``compact_*`` writes the current state as a
  snapshot beside the change table; reads then cost that snapshot plus the
  batches written since.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from millrate.functions.parsing import file_year
from millrate.operators.relational import DEFAULT_YEAR, HIGH_TAX_THRESHOLD
from millrate.schemas import LINE_SCHEMA, TAX_COLUMNS, TAX_SCHEMA
from millrate.session import list_dirs, path_exists
from millrate.sources import dialects

BATCH = "batch"
_LINE_KEY = ["file_name", "byte_offset"]
INGEST_FILES = 1000
# The ingested table: file name (its partition column, kept as text even when
# a name looks like a number), offset, then the ten typed roll columns.
INGESTED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("byte_offset", T.LongType())] + list(TAX_SCHEMA.fields)
)


def line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed line records as a stream, oldest landing files first."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _typed(lines: DataFrame) -> DataFrame:
    return dialects.read_tax(lines, dialects.LENIENT, keep=("file_name", "byte_offset", "received_at"))


def _start(writer, checkpoint: str, available_now: bool, interval: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


# Ingest ---------------------------------------------------------------------


def _append_new_lines(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = _typed(batch).dropDuplicates(_LINE_KEY)
        if path_exists(spark, target):
            # Lines already in the table (a replayed batch, or a file
            # delivered again) are skipped, so the append is idempotent.
            # The table is partitioned by file name, so only the partitions
            # of this batch's files are read: the batch names a handful of
            # files, however large the table has grown.
            files = [r.file_name for r in batch.select("file_name").distinct().collect()]
            seen = spark.read.schema(INGESTED_SCHEMA).parquet(target).where(F.col("file_name").isin(files)).select(*_LINE_KEY)
            rows = rows.join(seen, _LINE_KEY, "left_anti")
        rows.select("file_name", "byte_offset", *TAX_COLUMNS).write.mode("append").partitionBy("file_name").parquet(target)

    return write


def start_ingest(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = INGEST_FILES,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each arriving line, read leniently, to a typed table exactly once.

    The table is partitioned by file name; lines already present (same file
    and offset) are never appended again.
    A batch takes at most ``files_per_batch`` landing files, which bounds the
    list of file names that picks the partitions to check.
    """
    stream = line_stream(spark, landing, files_per_batch)
    return _start(stream.writeStream.foreachBatch(_append_new_lines(target)), checkpoint, available_now, interval)


def ingested(spark: SparkSession, target: str) -> DataFrame:
    """The ingested table: one row per line, keyed by file name and offset."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(target).select("file_name", "byte_offset", *TAX_COLUMNS)


# Running aggregates -----------------------------------------------------------


def _write_changes(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{BATCH}={batch_id}")

    return write


def _start_changes(aggregated: DataFrame, target: str, checkpoint: str, available_now: bool, interval: str | None):
    writer = aggregated.writeStream.outputMode("update").foreachBatch(_write_changes(target))
    return _start(writer, checkpoint, available_now, interval)


def snapshot_root(target: str) -> str:
    """Folder beside a change table that holds its compacted snapshots."""
    return f"{target.rstrip('/')}-snapshots"


def _newest_snapshot(spark: SparkSession, target: str) -> int | None:
    root = snapshot_root(target)
    if not path_exists(spark, root):
        return None
    done = [n for n in list_dirs(spark, root) if n.startswith("upto=") and path_exists(spark, f"{root}/{n}/_SUCCESS")]
    if not done:
        return None
    return max(int(n[len("upto=") :].split("-", 1)[0]) for n in done)


def _snapshot_path(spark: SparkSession, target: str, upto: int) -> str:
    root = snapshot_root(target)
    names = sorted(n for n in list_dirs(spark, root) if n.startswith(f"upto={upto}-") and path_exists(spark, f"{root}/{n}/_SUCCESS"))
    return f"{root}/{names[0]}"


def _changes(spark: SparkSession, target: str) -> DataFrame:
    """Rows of the newest snapshot (as its batch) plus the batches written after it.

    The ``batch`` partition filter prunes the older batch folders, so a read
    costs one snapshot and the batches since.
    """
    changes = spark.read.parquet(target)
    upto = _newest_snapshot(spark, target)
    if upto is None:
        return changes
    base = spark.read.parquet(_snapshot_path(spark, target, upto)).withColumn(BATCH, F.lit(upto))
    return changes.where(F.col(BATCH) > upto).unionByName(base)


def latest(spark: SparkSession, target: str, key: list[str], values: list[str]) -> DataFrame:
    """Current value per key (NULL keys included): its row from the latest batch that changed it."""
    newest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
    return _changes(spark, target).groupBy(*key).agg(newest).select(*key, *[F.col(f"_v.{v}").alias(v) for v in values])


def latest_rows(spark: SparkSession, target: str, key: str) -> DataFrame:
    """All rows of each non-NULL key from the latest batch that wrote that key."""
    changes = _changes(spark, target)
    newest = changes.groupBy(key).agg(F.max(BATCH).alias(BATCH))
    return changes.join(newest, [key, BATCH], "left_semi")


def compact(spark: SparkSession, target: str, current: DataFrame) -> int:
    """Write ``current`` (the state read through the change table) as a snapshot.

    The snapshot is named for the newest batch it covers; later reads start
    from the newest complete one.  Nothing is deleted: batch folders and
    older snapshots stay, so retention stays the owner's choice, and a
    snapshot that already covers the newest batch is not written again.
    Returns the batch the snapshot covers.
    """
    upto = int(spark.read.parquet(target).agg(F.max(BATCH)).first()[0])
    if _newest_snapshot(spark, target) == upto:
        return upto
    current.write.mode("errorifexists").parquet(f"{snapshot_root(target)}/upto={upto}-{uuid.uuid4().hex[:8]}")
    return upto


def compact_totals(spark: SparkSession, target: str) -> int:
    """Snapshot the running totals per folio."""
    return compact(spark, target, current_totals(spark, target))


def compact_file_counts(spark: SparkSession, target: str) -> int:
    """Snapshot the running counts per file."""
    return compact(spark, target, current_file_counts(spark, target))


def compact_statement(spark: SparkSession, target: str) -> int:
    """Snapshot the running statement."""
    return compact(spark, target, current_statement(spark, target))


def start_total_by_folio(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the total of non-NULL amounts per folio (NULL folio one group) current."""
    totals = _typed(line_stream(spark, landing, files_per_batch)).groupBy("folio").agg(
        F.sum("tax_paid").alias("total_tax_paid")
    )
    return _start_changes(totals, target, checkpoint, available_now, interval)


def current_totals(spark: SparkSession, target: str) -> DataFrame:
    return latest(spark, target, ["folio"], ["total_tax_paid"])


def start_file_counts(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep, per roll file, the rows with a parcel id and all rows current."""
    counts = _typed(line_stream(spark, landing, files_per_batch)).groupBy("file_name").agg(
        F.count("pid").alias("pid_count"), F.count(F.lit(1)).alias("row_count")
    )
    return _start_changes(counts, target, checkpoint, available_now, interval)


def current_file_counts(spark: SparkSession, target: str) -> DataFrame:
    return latest(spark, target, ["file_name"], ["pid_count", "row_count"])


ADDRESS_BUCKETS = 1024


def folio_bucket(buckets: int = ADDRESS_BUCKETS) -> F.Column:
    """Hash bucket of a folio, the partition column of a bucketed address table."""
    return F.pmod(F.xxhash64("folio"), F.lit(buckets)).cast("int")


def bucket_addresses(
    address: DataFrame, path: str, rows_per_bucket: int = 1_000_000, max_buckets: int = ADDRESS_BUCKETS
) -> int:
    """Store the address rows that can join (non-NULL folio) partitioned by folio bucket.

    A statement batch then reads only the buckets of the folios it changed:
    the changed totals are small and broadcast, and dynamic partition
    pruning turns their buckets into a partition filter on this table.  The
    number of buckets follows the table's size (about ``rows_per_bucket``
    rows each, at most ``max_buckets``); it is returned and must be passed
    to :func:`start_statement`.
    """
    rows = address.select("folio", "street_name", "postal_code").where(F.col("folio").isNotNull())
    buckets = max(1, min(max_buckets, math.ceil(rows.count() / rows_per_bucket)))
    rows.withColumn("folio_bucket", folio_bucket(buckets)).write.mode("errorifexists").partitionBy("folio_bucket").parquet(path)
    return buckets


def _write_statement_changes(target: str, address_path: str, buckets: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        addresses = spark.read.parquet(address_path)
        changed = batch.where(F.col("folio").isNotNull()).withColumn("folio_bucket", folio_bucket(buckets))
        rows = addresses.join(changed, ["folio_bucket", "folio"]).select("folio", "street_name", "postal_code", "total_tax_paid")
        rows.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{BATCH}={batch_id}")

    return write


def start_statement(
    spark: SparkSession,
    landing: str,
    address_path: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
    buckets: int = ADDRESS_BUCKETS,
) -> StreamingQuery:
    """Keep the statement current: each batch rewrites the rows of the folios whose total changed.

    ``address_path`` holds the fixed address table as written by
    :func:`bucket_addresses` with the same ``buckets``.
    """
    totals = _typed(line_stream(spark, landing, files_per_batch)).groupBy("folio").agg(
        F.sum("tax_paid").alias("total_tax_paid")
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(_write_statement_changes(target, address_path, buckets))
    return _start(writer, checkpoint, available_now, interval)


def current_statement(spark: SparkSession, target: str) -> DataFrame:
    """Statement rows of each folio from the latest batch that changed its total."""
    return latest_rows(spark, target, "folio").select("folio", "street_name", "postal_code", "total_tax_paid")


# Alerts and flags -----------------------------------------------------------


def start_high_tax_alerts(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    year: int = DEFAULT_YEAR,
    threshold: float = HIGH_TAX_THRESHOLD,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one alert per arriving line of ``year`` paying above ``threshold``."""
    rows = _typed(line_stream(spark, landing, files_per_batch))
    alerts = rows.where(
        (F.col("tax_assessment_year") == F.lit(year)) & (F.col("tax_paid") > F.lit(float(threshold)))
    ).select("file_name", "byte_offset", "folio", "tax_paid", "received_at")
    writer = alerts.writeStream.format("parquet").option("path", target).outputMode("append")
    return _start(writer, checkpoint, available_now, interval)


def start_late_rows(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a flag for each arriving line whose year is older than its file's year.

    No watermark: a line is flagged however late it arrives.
    """
    rows = _typed(line_stream(spark, landing, files_per_batch)).withColumn("file_year", file_year(F.col("file_name")))
    late = rows.where(
        F.col("tax_assessment_year").isNotNull()
        & F.col("file_year").isNotNull()
        & (F.col("tax_assessment_year") < F.col("file_year"))
    ).select("file_name", "byte_offset", "folio", "tax_assessment_year", "file_year")
    writer = late.writeStream.format("parquet").option("path", target).outputMode("append")
    return _start(writer, checkpoint, available_now, interval)


def appended(spark: SparkSession, target: str) -> DataFrame:
    """Rows committed by a file sink (its commit log hides partial batches)."""
    return spark.read.parquet(target)
