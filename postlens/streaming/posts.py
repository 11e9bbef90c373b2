"""Streaming versions of de-duplication, monthly totals and daily counts.

The export arrives as Parquet files in ascending line order. Each job keeps its
progress and state in a checkpoint folder, so it can be stopped and restarted
at any point without emitting a line twice or skipping one.

* ``dedupe_stream`` keeps the first line with a valid date per ``post_id`` in a
  Parquet sink. The first line of each post lives in the state store; within one
  micro-batch the smallest ``line_no`` wins.
* ``monthly_engagement_stream`` reads that sink as a stream and keeps running
  monthly totals in its state (there are at most twelve keys per year).
* ``daily_posts_stream`` counts posts per upload day with a two-day watermark,
  so state for days past the watermark is dropped and later lines may be.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from postlens.functions import parse_timestamp, year_month
from postlens.schema import CATEGORY_COLUMNS, ENGAGEMENT_PARTS, NUMERIC_COLUMNS, ORDER
from postlens.session import file_system
from postlens.sources.export import EXPORT_TEXT_SCHEMA, type_export

DEDUPED_SCHEMA = StructType(
    [StructField(ORDER, LongType()), StructField("post_id", StringType()),
     StructField("upload_date", TimestampNTZType())]
    + [StructField(c, StringType()) for c in CATEGORY_COLUMNS]
    + [StructField(c, DoubleType()) for c in NUMERIC_COLUMNS])


def read_export_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """The export files under ``source_dir`` as a typed stream; without a number of files
    per batch, a batch takes all that have arrived."""
    reader = spark.readStream.schema(EXPORT_TEXT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return type_export(reader.parquet(source_dir))


def _once_writer(spark: SparkSession, sink_dir: str):
    """A foreachBatch sink that adds each micro-batch to a Parquet folder exactly once.

    A batch is written aside, then its files move in under names made of batch and
    partition. A replayed batch gives the same rows per partition, so names that
    exist are left alone, and streams that read the folder see no file twice. Each
    partition is one file, whatever the session's limit of rows per file.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        aside = f"{sink_dir}/_batches/{uuid.uuid4().hex}"
        batch.write.option("maxRecordsPerFile", 0).parquet(aside)
        fs, folder = file_system(spark, aside)
        for status in fs.listStatus(folder):
            source = status.getPath()
            if source.getName().startswith("part-"):
                partition = source.getName().split("-")[1]
                _, target = file_system(spark, f"{sink_dir}/batch-{batch_id:08d}-{partition}.parquet")
                if not fs.exists(target) and not fs.rename(source, target):
                    raise OSError(f"cannot move {source} to {target}")
        time.sleep(0.002)  # the next batch starts in a later millisecond, which tells them apart

    return write


def dedupe_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                  available_now: bool = True, files_per_batch: int | None = 1) -> StreamingQuery:
    """Start the de-duplicating stream from ``source_dir`` into the Parquet folder
    ``sink_dir``, each line exactly once.

    A running aggregate holds each post's first line and the times of the first and
    the latest batch that had the post; a post is new where the two are equal. A
    batch's time is part of the stream's log, so a replay gives the same rows.
    """
    typed = read_export_stream(spark, source_dir, files_per_batch)
    valid = (typed.withColumn("upload_date", parse_timestamp("upload_date"))
             .where(F.col("upload_date").isNotNull()).withColumn("_batch", F.current_timestamp()))
    names = DEDUPED_SCHEMA.fieldNames()
    line = F.struct(*[n for n in names if n != "post_id"])  # starts with the line number
    firsts = (valid.groupBy("post_id")
              .agg(F.min(line).alias("_line"), F.min("_batch").alias("_first"), F.max("_batch").alias("_latest"))
              .where("_first = _latest").select("post_id", "_line.*").select(*names))
    writer = (firsts.writeStream.foreachBatch(_once_writer(spark, sink_dir))
              .option("checkpointLocation", checkpoint_dir).outputMode("update"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _epoch_writer(path: str):
    """A foreachBatch sink writing each micro-batch as partition ``_epoch=N``; a
    replayed batch overwrites its own partition, so replays never double count."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn("_epoch", F.lit(epoch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_epoch").parquet(path))
    return write


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest row per key from an epoch-partitioned update log."""
    log = spark.read.parquet(path)
    latest = log.groupBy(*keys).agg(F.max("_epoch").alias("_epoch"))
    return log.join(latest, [*keys, "_epoch"], "inner").drop("_epoch")


def _counts_present(cols):
    """Sum of the interaction counts where a NULL count adds nothing (no fill)."""
    expr = F.coalesce(F.col(cols[0]), F.lit(0.0))
    for c in cols[1:]:
        expr = expr + F.coalesce(F.col(c), F.lit(0.0))
    return expr


def monthly_engagement_stream(spark: SparkSession, deduped_dir: str, result_dir: str,
                              checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running posts and engagement per month over the de-duplicated stream."""
    posts = spark.readStream.schema(DEDUPED_SCHEMA).parquet(deduped_dir)
    monthly = (posts.withColumn("year_month", year_month("upload_date"))
               .groupBy("year_month")
               .agg(F.count(F.lit(1)).alias("posts"),
                    F.sum(_counts_present(ENGAGEMENT_PARTS)).alias("total_engagement")))
    writer = (monthly.writeStream.outputMode("update").foreachBatch(_epoch_writer(result_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_posts_stream(spark: SparkSession, deduped_dir: str, result_dir: str,
                       checkpoint_dir: str, lateness: str = "2 days",
                       available_now: bool = True) -> StreamingQuery:
    """Posts per upload day with a watermark of ``lateness``.

    The event time is the upload time, and a day's count stays open until the
    whole day lies more than ``lateness`` before the latest time seen.
    """
    posts = spark.readStream.schema(DEDUPED_SCHEMA).parquet(deduped_dir)
    # The zone-less upload time is read as UTC, so that days start at its midnight.
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    uploaded = F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col("upload_date")))
    day = F.date_from_unix_date((F.unix_seconds("_day.start") / 86400).cast("int"))
    daily = (posts.withColumn("_time", uploaded)
             .withWatermark("_time", lateness)
             .groupBy(F.window("_time", "1 day").alias("_day"))
             .agg(F.count(F.lit(1)).alias("posts"))
             .select(day.alias("upload_day"), "posts"))
    writer = (daily.writeStream.outputMode("update").foreachBatch(_epoch_writer(result_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
