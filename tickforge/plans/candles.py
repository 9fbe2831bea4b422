"""Candle jobs: one-minute candles from ticks or the feed, and longer timeframes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.config import prepare_session, run_dir
from tickforge.operators import candles, compaction
from tickforge.operators.ticks import clean_ticks
from tickforge.sources.feed import decode_feed
from tickforge.sources.lake import (
    read_feed,
    read_landed,
    read_m1_raw,
    read_raw_ticks,
    table_path,
)
from tickforge.sources.sinks import materialize, table_location, write_table

TIMEFRAMES = ("M5", "M15", "H1", "H4", "D1")


def m1_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return candles.stage_m1(read_m1_raw(spark, table_path(data_dir, "m1_candles")))


def build_m1_candles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute candles by event time from landed raw ticks; rows sharing a
    seq are one tick delivered more than once."""
    prepare_session(spark)
    ticks = clean_ticks(read_landed(spark, table_path(data_dir, "landed_ticks")))
    return candles.build_candles(ticks, one_tick_per_seq=True)


def feed_to_m1_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw feed in batch: decode, clean, build one-minute candles.
    Every kept line is a tick, so a message delivered twice counts twice."""
    prepare_session(spark)
    ticks = clean_ticks(decode_feed(read_feed(spark, table_path(data_dir, "quote_feed"))))
    return candles.build_candles(ticks)


def tick_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compacted ticks plus newly landed ones, as distinct raw rows."""
    bronze = read_raw_ticks(spark, table_path(data_dir, "bronze_ticks"))
    landed = read_landed(spark, table_path(data_dir, "landed_ticks"))
    return compaction.tick_history(bronze, landed)


def tick_history_m1_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one-minute candles from the full tick history, all brokers pooled."""
    prepare_session(spark)
    return candles.build_candles(clean_ticks(tick_history(spark, data_dir), keep=()))


def rebuild_m1_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the one-minute store: minutes with archived ticks are built anew,
    candles split by late ticks are joined. The repaired store is written in
    time order per instrument, in the layout that the derived tables read."""
    from_ticks = tick_history_m1_job(spark, data_dir)
    repaired = candles.repair_m1(read_m1_raw(spark, table_path(data_dir, "m1_candles")), from_ticks)
    stored = repaired.withColumn("written_at", F.current_timestamp())
    stored = stored.repartitionByRange("instrument", "bucket").sortWithinPartitions("instrument", "bucket")
    return materialize(spark, stored, f"{run_dir(spark, 'repaired-m1')}/m1").drop("written_at")


def resample_m5_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """M5 candles straight from M1."""
    return candles.resample(m1_standard(spark, data_dir), "5 minutes")


def resample_m15_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """M15 candles straight from M1."""
    return candles.resample(m1_standard(spark, data_dir), "15 minutes")


def resample_h1_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """H1 candles straight from M1."""
    return candles.resample(m1_standard(spark, data_dir), "1 hour")


def resample_h4_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-hour candles on the New York close, labelled with wall time as UTC."""
    return candles.resample_aligned(candles.adjust_candles(m1_standard(spark, data_dir)), "4 hours", "wall")


def resample_h4_instant_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-hour candles on the New York close, labelled with the true instant."""
    return candles.resample_aligned(candles.adjust_candles(m1_standard(spark, data_dir)), "4 hours", "instant")


def resample_d1_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily candles per New York trading date."""
    return candles.resample_daily(candles.adjust_candles(m1_standard(spark, data_dir)))


def build_timeframes(spark: SparkSession, m1: DataFrame, root: str) -> DataFrame:
    """Write M5..D1 from standard M1 in one pass; each timeframe lands in its
    own folder ``<root>/silver/ohlc/timeframe=<name>``. Returns the written rows."""
    path = table_location(root, "ohlc")
    built = candles.all_timeframes(candles.adjust_candles(m1))
    # Range partitioning writes each timeframe's candles in instrument and time
    # order, a few files per timeframe, and splits a large timeframe over tasks.
    clustered = built.repartitionByRange("timeframe", "instrument", "candle_open").sortWithinPartitions(
        "timeframe", "instrument", "candle_open"
    )
    write_table(clustered, path, partition_by=["timeframe"])
    written = spark.read.parquet(path)
    return written.select(
        "timeframe", *[c for c in written.columns if c != "timeframe"]
    )


def read_timeframe(spark: SparkSession, root: str, timeframe: str) -> DataFrame:
    """One timeframe table written by ``build_timeframes``."""
    df = spark.read.parquet(f"{table_location(root, 'ohlc')}/timeframe={timeframe}").drop("month")
    if timeframe == "D1":
        df = df.withColumn("candle_open", F.col("candle_open").cast("timestamp_ntz"))
    return df


def all_timeframes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every longer timeframe from M1 in one job, tagged with its timeframe."""
    m1 = m1_standard(spark, data_dir)
    return build_timeframes(spark, m1, run_dir(spark, "timeframes"))
