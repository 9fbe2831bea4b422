"""Serving tables kept by streams: the candle in progress and the recent-candle cache.

Each micro-batch writes a full snapshot of the table under its batch id,
computed from the previous snapshot and the batch. A replayed batch therefore
recomputes and rewrites the same snapshot, so it leaves the table unchanged,
and readers always read the newest complete snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickforge.config import RECENT_TTL_HOURS
from tickforge.functions.market_time import hours
from tickforge.functions.quotes import arrival_key
from tickforge.operators.serving import latest_per_key
from tickforge.operators.ticks import clean_ticks, one_row_per_tick
from tickforge.schemas import CANDLE_COLUMNS, PRICE_SIDES
from tickforge.sources.sinks import exists, subfolders, write_table
from tickforge.streaming.arrival import CANDLE_SCHEMA
from tickforge.streaming.ingest import trigger

SNAPSHOT = "snapshot_batch"
# Snapshots that stay, so that readers of the last few can finish.
KEPT = 5


def _snapshot_path(root: str, batch_id: int) -> str:
    return f"{root}/{SNAPSHOT}={batch_id:012d}"


def latest_snapshot(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest complete snapshot under ``root`` (of a batch before ``before`` if given)."""
    # A batch that failed half-way leaves no mark of success.
    paths = [p for p in subfolders(spark, root) if exists(spark, f"{p}/_SUCCESS")]
    if before is not None:
        paths = [p for p in paths if p < _snapshot_path(root, before)]
    return spark.read.parquet(paths[-1]) if paths else None


class SnapshotWriter:
    """Writes a stream's snapshots under ``root``; of those written by this run, only the last few stay."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.own = spark, root, []

    def write(self, table: DataFrame, batch_id: int) -> None:
        path = _snapshot_path(self.root, batch_id)
        write_table(table, path)
        self.own.append(path)
        if len(self.own) > KEPT:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(self.own.pop(0))
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)


def _partial_candles(ticks: DataFrame) -> DataFrame:
    """Running candles of a batch of ticks, with the ordering keys of their
    first and last tick so that later batches can extend them."""
    order = arrival_key(F.col("tick_time"), F.col("seq"))
    aggs = []
    for side in PRICE_SIDES:
        aggs += [
            F.min_by(side, order).alias(f"{side}_open"),
            F.max(side).alias(f"{side}_high"),
            F.min(side).alias(f"{side}_low"),
            F.max_by(side, order).alias(f"{side}_close"),
        ]
    return (
        one_row_per_tick(ticks)
        .withColumn("bucket", F.date_trunc("minute", F.col("tick_time")))
        .groupBy("instrument", "bucket")
        .agg(*aggs, F.count(F.lit(1)).alias("tick_count"), F.min(order).alias("_first"), F.max(order).alias("_last"))
    )


def _merge_candles(parts: DataFrame) -> DataFrame:
    """Combine partial candles of the same instrument and minute."""
    aggs = []
    for side in PRICE_SIDES:
        aggs += [
            F.min_by(f"{side}_open", "_first").alias(f"{side}_open"),
            F.max(f"{side}_high").alias(f"{side}_high"),
            F.min(f"{side}_low").alias(f"{side}_low"),
            F.max_by(f"{side}_close", "_last").alias(f"{side}_close"),
        ]
    return parts.groupBy("instrument", "bucket").agg(
        *aggs, F.sum("tick_count").alias("tick_count"), F.min("_first").alias("_first"), F.max("_last").alias("_last")
    )


def update_current(previous: DataFrame | None, batch_ticks: DataFrame) -> DataFrame:
    """The candle in progress per instrument after one more batch of clean ticks.

    A tick continues the stored candle when it falls in the same minute;
    ticks of older minutes do not change the candle in progress.
    """
    parts = _partial_candles(batch_ticks)
    if previous is not None:
        parts = parts.unionByName(previous.drop("written_at"))
    merged = _merge_candles(parts)
    return latest_per_key(merged, ["instrument"], "bucket")


def track_current_candles(
    raw: DataFrame,
    root: str,
    checkpoint: str,
    interval: str | None = None,
    lateness: str | None = "1 day",
) -> StreamingQuery:
    """Keep each instrument's candle in progress as a table of snapshots under ``root``.

    Copies of a tick delivered in different batches are dropped by streaming
    deduplication on (``seq``, ``tick_time``), whose state the watermark
    bounds. The watermark follows the write time, one clock for all instruments,
    so a quiet instrument's ticks are never late because others are ahead.
    ``lateness`` None is for sources that deliver each tick once; it needs no such state.
    """
    spark = raw.sparkSession
    if lateness is None:
        ticks = clean_ticks(raw, keep=("seq",))
    else:
        ticks = (
            clean_ticks(raw.withWatermark("written_at", lateness), keep=("seq", "written_at"))
            .dropDuplicatesWithinWatermark(["seq", "tick_time"])
        )

    snapshots = SnapshotWriter(spark, root)

    def step(batch: DataFrame, batch_id: int) -> None:
        previous = latest_snapshot(spark, root, before=batch_id)
        snapshots.write(update_current(previous, batch).withColumn("written_at", F.current_timestamp()), batch_id)

    writer = ticks.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return trigger(writer, interval).start()


def read_current_candles(spark: SparkSession, root: str) -> DataFrame:
    """The newest snapshot; an empty table before the first tick."""
    snapshot = latest_snapshot(spark, root)
    if snapshot is None:
        return spark.createDataFrame([], CANDLE_SCHEMA)
    return snapshot.select(*CANDLE_COLUMNS)


def update_recent(previous: DataFrame | None, batch: DataFrame, ttl_hours: int = RECENT_TTL_HOURS) -> DataFrame:
    """The recent-candle cache after upserting one batch of completed candles:
    last write wins per (instrument, bucket), and entries older than
    ``ttl_hours`` before the newest write expire."""
    rows = batch.select(*CANDLE_COLUMNS, "written_at")
    if previous is not None:
        rows = rows.unionByName(previous.select(*CANDLE_COLUMNS, "written_at"))
    latest = latest_per_key(rows, ["instrument", "bucket"], "written_at")
    # A scalar subquery: computed once, then applied as a constant.
    cutoff = rows.agg(F.max("written_at")).scalar() - hours(ttl_hours)
    return latest.filter(F.col("written_at") > cutoff).select(*CANDLE_COLUMNS, "written_at")


def track_recent_candles(
    candles: DataFrame,
    root: str,
    checkpoint: str,
    interval: str | None = None,
    ttl_hours: int = RECENT_TTL_HOURS,
) -> StreamingQuery:
    """Upsert a stream of completed candles into the recent-candle cache kept as
    snapshots under ``root``. Candles straight from the live builder have no
    ``written_at`` yet; theirs is the time of the micro-batch that brings them."""
    spark = candles.sparkSession
    if "written_at" not in candles.columns:
        candles = candles.withColumn("written_at", F.current_timestamp())

    snapshots = SnapshotWriter(spark, root)

    def step(batch: DataFrame, batch_id: int) -> None:
        previous = latest_snapshot(spark, root, before=batch_id)
        snapshots.write(update_recent(previous, batch, ttl_hours), batch_id)

    writer = candles.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return trigger(writer, interval).start()


def read_recent_candles(spark: SparkSession, root: str) -> DataFrame:
    """The newest snapshot; an empty table before the first candle."""
    snapshot = latest_snapshot(spark, root)
    if snapshot is None:
        return spark.createDataFrame([], T.StructType([*CANDLE_SCHEMA, T.StructField("written_at", T.TimestampType())]))
    return snapshot.select(*CANDLE_COLUMNS, "written_at")
