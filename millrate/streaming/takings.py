"""Hourly takings of the counter offices, each hour closed once.

Slips arrive in the order in which they were uploaded.  An hour stays open for
48 hours after its end.  The first slip uploaded after that shows that no slip
can come in time any more, and the hour's takings are written.  Whether a slip
is late depends on its own times only, never on other slips.

Each batch adds its slips in time up by office and hour, so an office with very
many slips is one row from each task.  Closing reads only the hours that close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrate.streaming.parts import read_parts, write_part

SLIPS = "slip_id long, office string, amount double, paid_at timestamp, uploaded_at timestamp"
_OPEN = "office string, hour_start timestamp, slips long, takings decimal(38,6), amounts long, closes_on date"
_TAKINGS = "office string, hour_start timestamp, slips long, takings double"
OPEN_HOURS = 48


def _closes(hour_start: str = "hour_start"):
    """When an hour closes; added in seconds, so that no change of clocks matters."""
    return F.timestamp_seconds(F.unix_seconds(F.col(hour_start)) + 3600 * (1 + OPEN_HOURS))


def _close_hours(spark: SparkSession, target: str, batch_id: int, after, until) -> None:
    """Write the takings of the hours that close from ``after`` to before ``until``; None means no limit."""
    hours = read_parts(spark, f"{target}/open", _OPEN, batch_id)
    for limit, on, closes in ((after, F.col("closes_on") >= F.to_date(F.lit(after)), _closes() >= F.lit(after)), (until, F.col("closes_on") <= F.to_date(F.lit(until)), _closes() < F.lit(until))):
        if limit is not None:
            hours = hours.where(on & closes)
    takings = F.when(F.sum("amounts") > 0, F.sum("takings").cast("double"))
    closed = hours.groupBy("office", "hour_start").agg(F.sum("slips").alias("slips"), takings.alias("takings"))
    write_part(closed, f"{target}/takings", batch_id)


def _reached(spark: SparkSession, target: str, last: int):
    return read_parts(spark, f"{target}/reached", "uploaded_at timestamp", last).agg(F.max("uploaded_at")).first()[0]


def _add_batch(target: str):
    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hour = F.timestamp_seconds(F.floor(F.unix_seconds("paid_at") / 3600) * 3600)
        slips = batch.withColumn("hour_start", hour)
        in_time = F.col("uploaded_at") <= _closes()
        write_part(slips.where(~in_time), f"{target}/late", batch_id)
        sums = slips.where(in_time).groupBy("office", "hour_start").agg(
            F.count("*").alias("slips"), F.sum(F.col("amount").cast("decimal(28,6)")).alias("takings"), F.count("amount").alias("amounts")
        )
        write_part(sums.withColumn("closes_on", F.to_date(_closes())), f"{target}/open", batch_id, "closes_on")
        write_part(batch.agg(F.max("uploaded_at").alias("uploaded_at")), f"{target}/reached", batch_id)
        _close_hours(spark, target, batch_id, _reached(spark, target, batch_id - 1), _reached(spark, target, batch_id))

    return add


def start_counter_takings(
    spark: SparkSession, landing: str, target: str, checkpoint: str, files_per_batch: int = 1000
) -> StreamingQuery:
    """Take in all slips that have landed and write the takings of the hours that closed meanwhile."""
    slips = spark.readStream.schema(SLIPS).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    writer = slips.writeStream.foreachBatch(_add_batch(target))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def close_remaining_hours(spark: SparkSession, target: str) -> None:
    """Close every hour still open, once no more slips will come."""
    last = read_parts(spark, f"{target}/reached", "uploaded_at timestamp").agg(F.max("batch")).first()[0]
    if last is not None:
        _close_hours(spark, target, last + 1, _reached(spark, target, last), None)


def closed_takings(spark: SparkSession, target: str) -> DataFrame:
    """Slips and takings of each office and closed hour."""
    return read_parts(spark, f"{target}/takings", _TAKINGS).drop("batch").select("office", "hour_start", "slips", "takings")


def late_slips(spark: SparkSession, target: str) -> DataFrame:
    """Slips uploaded after their hour had closed."""
    return read_parts(spark, f"{target}/late", SLIPS).drop("batch")
