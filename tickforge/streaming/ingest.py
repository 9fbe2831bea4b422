"""Live ingest: feed lines to the raw landing area and to the candle builder.

Every query here has its own checkpoint, so a restart resumes where it
stopped. The landing writer is at-least-once (a replayed micro-batch lands
again with the same ``seq``, which compaction removes); the file sinks are
exactly-once.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickforge.config import PARQUET_CODEC
from tickforge.operators.ticks import clean_ticks
from tickforge.schemas import FEED, MESSAGE, PARTITION_COLUMNS, RAW_COLUMNS
from tickforge.sources.feed import decode_feed
from tickforge.sources.sinks import one_task_each

LANDING_INTERVAL = "60 seconds"
ROWS_PER_FILE = 2_000_000

# Rows of the candle builder's inbox: the decoded message and where it came from.
INBOX = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("broker", T.StringType())] + MESSAGE.fields
)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, asked of the file system that holds it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(where) and files.getFileStatus(where).isFile()


def stream_source(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving at ``path``.

    ``path`` is a folder of files, whatever its name, or a single file (its folder is
    watched with a filter on that file name). The schema is declared, never inferred.
    """
    reader = spark.readStream.schema(schema)
    if _is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def feed_stream(spark: SparkSession, path: str) -> DataFrame:
    """Raw feed lines (seq, broker, received_at, value) as a stream."""
    return stream_source(spark, path, FEED)


def trigger(writer, interval: str | None):
    """``interval`` None drains what is there now and stops (a backfill or a
    final flush); otherwise a processing-time trigger."""
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def land_batch(batch: DataFrame, landing_root: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Append one micro-batch of decoded price messages to the landing area.

    Rows are stamped with the write time; ``ingest_date`` is its UTC date and
    ``file_name`` its ``YYYYMMDD_HHMMSS.parquet`` stamp. There is one file per broker, instrument and
    batch, or several for a backlog of more than ``rows_per_file`` rows.
    An empty batch writes nothing.
    """
    # The rows are counted before they are written; the feed is decoded once.
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    if batch.isEmpty():
        batch.unpersist()
        return
    stamped = (
        batch.withColumn("written_at", F.current_timestamp())
        .withColumn("ingest_date", F.to_date(F.col("written_at")))
        .withColumn("file_name", F.concat(F.date_format(F.col("written_at"), "yyyyMMdd_HHmmss"), F.lit(".parquet")))
    )
    columns = ["seq", *RAW_COLUMNS, "broker", "ingest_date", "file_name", "written_at"]
    (
        one_task_each(stamped.select(*columns), ["broker", "instrument"], rows_per_file)
        .write.mode("append")
        .option("compression", PARQUET_CODEC)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(landing_root)
    )
    batch.unpersist()


def land_raw_ticks(
    decoded: DataFrame,
    landing_root: str,
    checkpoint: str,
    interval: str | None = LANDING_INTERVAL,
) -> StreamingQuery:
    """Stream decoded price messages into the landing area unchanged,
    non-tradeable ones included, one micro-batch per ``interval``."""
    writer = decoded.writeStream.foreachBatch(lambda df, _: land_batch(df, landing_root)).option(
        "checkpointLocation", checkpoint
    )
    return trigger(writer, interval).start()


def stream_feed_ticks(
    lines: DataFrame,
    out_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Decode and clean feed lines into typed ticks continuously.

    The Parquet sink commits each micro-batch once, so a restart from the
    checkpoint neither loses nor repeats a ``seq``.
    """
    ticks = clean_ticks(decode_feed(lines), keep=("seq", "broker"))
    writer = (
        ticks.writeStream.format("parquet")
        .option("compression", PARQUET_CODEC)
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return trigger(writer, interval).start()


def start_ingest(
    lines: DataFrame,
    landing_root: str,
    inbox_path: str,
    checkpoint_root: str,
    interval: str | None = LANDING_INTERVAL,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Fan out the feed: every price message reaches both the raw landing area
    and the candle builder's inbox.

    The feed is decoded once per branch from the same replayable source; each
    branch has its own checkpoint, so after a restart each resumes on its own
    and neither loses a message. The inbox is an exactly-once Parquet table
    that the live candle builder reads as a stream.
    """
    decoded = decode_feed(lines)
    landing = land_raw_ticks(decoded, landing_root, f"{checkpoint_root}/landing", interval)
    inbox_writer = (
        decoded.select(*INBOX.fieldNames())
        .writeStream.format("parquet")
        .option("compression", PARQUET_CODEC)
        .option("path", inbox_path)
        .option("checkpointLocation", f"{checkpoint_root}/inbox")
        .outputMode("append")
    )
    inbox = trigger(inbox_writer, interval).start()
    return landing, inbox
