"""Live one-minute candles by event time, and the M1 store writer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickforge.config import PARQUET_CODEC
from tickforge.functions.ohlc import ohlc_from_values
from tickforge.functions.quotes import arrival_key
from tickforge.operators.ticks import clean_ticks
from tickforge.schemas import CANDLE_COLUMNS

ALLOWED_LATENESS = "10 minutes"
FLUSH_INTERVAL = "15 minutes"


def live_m1_candles(raw: DataFrame, lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """Streaming one-minute candles per instrument, by event time.

    The watermark is the largest tick time seen minus ``lateness`` (shared by
    all instruments). A minute is emitted once, when the watermark passes its
    end, and never changes; ticks later than that are dropped. Rows sharing a
    ``seq`` are one tick: repeats are removed with state that the watermark
    expires, so state stays bounded by the lateness window.
    """
    ticks = (
        clean_ticks(raw, keep=("seq",))
        .withWatermark("tick_time", lateness)
        .dropDuplicates(["seq", "tick_time"])
    )
    order = arrival_key(F.col("tick_time"), F.col("seq"))
    aggs = (
        ohlc_from_values(F.col("bid"), order, "bid_")
        + ohlc_from_values(F.col("ask"), order, "ask_")
        + ohlc_from_values(F.col("mid"), order, "mid_")
    )
    return (
        ticks.groupBy("instrument", F.window(F.col("tick_time"), "1 minute"))
        .agg(*aggs, F.count(F.lit(1)).alias("tick_count"))
        .withColumn("bucket", F.col("window.start"))
        .select(*CANDLE_COLUMNS)
    )


def write_m1_stream(
    candles: DataFrame,
    m1_root: str,
    checkpoint: str,
    interval: str | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Append completed candles to the M1 store as zstd Parquet per instrument.

    With a processing-time ``interval`` the flushes fall on clock multiples of
    it (:00, :15, :30, :45 for 15 minutes). ``interval=None`` drains every
    pending candle and stops, which is how a shutdown flushes. The sink and
    checkpoint make each micro-batch land exactly once across restarts.
    """
    # Completed candles are few (one per instrument and minute), so gathering
    # each instrument's candles of a day into one task gives one file per
    # instrument and flush instead of one per instrument and upstream task. A
    # backfill of many days is still written by many tasks.
    writer = (
        candles.select(*CANDLE_COLUMNS)
        .repartition("instrument", F.to_date("bucket"))
        .writeStream.format("parquet")
        .option("compression", PARQUET_CODEC)
        .option("path", m1_root)
        .option("checkpointLocation", checkpoint)
        .partitionBy("instrument")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
    return writer.start()
