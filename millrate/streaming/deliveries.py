"""Folio totals over supplementary roll files that may be delivered again, corrected, withdrawn or cut short.

Lines arrive as (delivery_id, byte_offset, line).  A register of deliveries
says which file each one is and how many lines it should have.  Of each file,
only the latest complete delivery counts.

Each batch adds up its lines by delivery and folio, then finds the deliveries
that count now.  Where a file's delivery changed, the sums of the new one are
added to the totals and those of the old one taken back.  Amounts are added as
decimals, so what is taken back leaves nothing behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrate.sources import dialects
from millrate.streaming.parts import read_parts, write_part

DELIVERY_LINES = "delivery_id long, byte_offset long, line string"
_AMOUNT = "decimal(28,6)"
_SUMS = "delivery_id long, folio string, total decimal(38,6), amounts long, payment_rows long, bucket int"
_COUNTS = "delivery_id long, lines long"
_STANDING = "file_name string, delivery_id long"
_CHANGES = "folio string, total decimal(38,6), amounts long, payment_rows long"
#: Sums are stored by delivery in this many folders, so that one delivery is found without reading all.
BUCKETS = 64


def _received(spark: SparkSession, target: str, last: int | None = None) -> DataFrame:
    return read_parts(spark, f"{target}/counts", _COUNTS, last).groupBy("delivery_id").agg(F.sum("lines").alias("received_lines"))


def _counting(register: DataFrame, received: DataFrame) -> DataFrame:
    """The delivery that counts for each file: the latest one whose lines have all arrived."""
    known = register.join(received, "delivery_id", "left").where(F.coalesce("received_lines", F.lit(0)) == F.col("line_count"))
    return known.groupBy("file_name").agg(F.max(F.struct("delivered_at", "delivery_id"))["delivery_id"].alias("delivery_id"))


def _add_batch(register_path: str, target: str):
    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_part(batch.groupBy("delivery_id").agg(F.count("*").alias("lines")), f"{target}/counts", batch_id)
        paid = dialects.read_tax(batch, dialects.LENIENT, keep=("delivery_id",)).groupBy("delivery_id", "folio").agg(
            F.sum(F.col("tax_paid").cast(_AMOUNT)).alias("total"), F.count("tax_paid").alias("amounts"), F.count("*").alias("payment_rows")
        )
        bucket = F.pmod("delivery_id", F.lit(BUCKETS)).cast("int")
        write_part(paid.withColumn("bucket", bucket), f"{target}/sums", batch_id, "bucket")

        now = _counting(spark.read.parquet(register_path), _received(spark, target, batch_id))
        write_part(now, f"{target}/standing", batch_id)
        standing = read_parts(spark, f"{target}/standing", _STANDING, batch_id)
        before = standing.where(F.col("batch") < batch_id)
        latest = before.agg(F.max("batch")).first()[0]
        before = before.where(F.col("batch") == F.lit(latest)).select("delivery_id", F.lit(-1).alias("sign"))
        now = standing.where(F.col("batch") == batch_id).select("delivery_id", F.lit(1).alias("sign"))
        changed = now.union(before).groupBy("delivery_id").agg(F.sum("sign").alias("sign")).where("sign != 0").withColumn("bucket", bucket)
        sums = read_parts(spark, f"{target}/sums", _SUMS, batch_id).join(changed, ["bucket", "delivery_id"])
        change = sums.groupBy("folio").agg(*(F.sum(F.col(c) * F.col("sign")).cast(k).alias(c) for c, k in (("total", "decimal(38,6)"), ("amounts", "long"), ("payment_rows", "long"))))
        write_part(change, f"{target}/changes", batch_id)

    return add


def start_supplement_totals(
    spark: SparkSession, landing: str, register_path: str, target: str, checkpoint: str, files_per_batch: int = 1000
) -> StreamingQuery:
    """Take in all delivered lines that have landed, and bring the totals in ``target`` up to date.

    The register is read anew for each batch.  It may announce deliveries whose
    lines come later, and a delivery of no lines withdraws its file.
    """
    lines = spark.readStream.schema(DELIVERY_LINES).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    writer = lines.writeStream.foreachBatch(_add_batch(register_path, target))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def supplement_totals(spark: SparkSession, target: str) -> DataFrame:
    """Total and payment rows of each folio over the deliveries that count."""
    sums = read_parts(spark, f"{target}/changes", _CHANGES).groupBy("folio").agg(
        F.sum("total").alias("total"), F.sum("amounts").alias("amounts"), F.sum("payment_rows").alias("payment_rows")
    )
    total = F.when(F.col("amounts") > 0, F.col("total").cast("double"))
    return sums.where("payment_rows > 0").select("folio", total.alias("total_tax_paid"), "payment_rows")


def incomplete_deliveries(spark: SparkSession, register_path: str, target: str) -> DataFrame:
    """Deliveries with other than their declared number of lines, and those that the register lacks."""
    register = spark.read.parquet(register_path).select("delivery_id", "file_name", "line_count")
    both = register.join(_received(spark, target), "delivery_id", "full").withColumn("received_lines", F.coalesce("received_lines", F.lit(0)))
    return both.where("NOT line_count <=> received_lines").select("delivery_id", "file_name", F.col("line_count").alias("declared_lines"), "received_lines")
