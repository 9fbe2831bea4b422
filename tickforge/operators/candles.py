"""Candles: ticks to one-minute candles, and one-minute candles to longer ones.

Every rollup is a plain ``groupBy`` with ``min_by``/``max_by``/``max``/``min``,
so Spark aggregates map-side before the shuffle and the shuffle carries at
most one partial candle per key and input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.config import CLOSE_HOUR, MARKET_TZ, shared_dir
from tickforge.functions.market_time import (
    floor_time,
    floor_wall_time,
    hours,
    shifted_wall_time,
    wall_to_instant,
)
from tickforge.functions.ohlc import candle_order, ohlc_from_values, standard_rollup
from tickforge.functions.quotes import arrival_key
from tickforge.operators.ticks import one_row_per_tick
from tickforge.schemas import CANDLE_COLUMNS, SIDE_PRICES, STANDARD_COLUMNS, STANDARD_PRICES


def _tick_candle_aggs(order) -> list:
    return (
        ohlc_from_values(F.col("bid"), order, "bid_")
        + ohlc_from_values(F.col("ask"), order, "ask_")
        + ohlc_from_values(F.col("mid"), order, "mid_")
    )


def build_candles(
    ticks: DataFrame,
    width: str = "1 minute",
    one_tick_per_seq: bool = False,
) -> DataFrame:
    """Per instrument and ``width`` bucket of ``tick_time`` (aligned to the epoch):
    bid, ask and mid open/high/low/close and ``tick_count``.

    Open and close come from the earliest and latest tick by (``tick_time``,
    ``seq``); without a ``seq`` column, ticks tied at one instant may supply
    either. Mid high and low are extremes of per-tick mids. Buckets without
    ticks give no row; the last bucket of each instrument is included.

    With ``one_tick_per_seq`` rows sharing a ``seq`` are copies of one tick
    (a replayed delivery). Copies are removed by grouping on ``seq``, which
    Spark partially aggregates before its shuffle, so even a tick copied
    many times never reaches one task whole; the candles are then built with
    their own map-side partial aggregation, so a busy minute reaches its task
    as at most one partial candle per input partition.
    """
    has_seq = "seq" in ticks.columns
    if one_tick_per_seq and has_seq:
        ticks = one_row_per_tick(ticks)
    bucket = (
        F.date_trunc("minute", F.col("tick_time"))
        if width == "1 minute"
        else F.window(F.col("tick_time"), width).start
    )
    bucketed = ticks.withColumn("bucket", bucket)
    order = arrival_key(F.col("tick_time"), F.col("seq") if has_seq else None)
    bucketed = bucketed.withColumn("_order", order)
    return (
        bucketed.groupBy("instrument", "bucket")
        .agg(*_tick_candle_aggs(F.col("_order")), F.count(F.lit(1)).alias("tick_count"))
        .select(*CANDLE_COLUMNS)
    )


def _extra(df: DataFrame) -> list[str]:
    """The flush time, when present, rides along as a tie-breaker for rollups."""
    return ["written_at"] if "written_at" in df.columns else []


def join_split_candles(m1: DataFrame) -> DataFrame:
    """One candle per instrument and minute from a store where late ticks reopened some.

    Rows equal in every column count once. The earliest written part gives the
    opens, the latest one the closes; ticks add up. A minute stored once keeps its values.
    """
    written = F.coalesce(F.col("written_at"), F.timestamp_seconds(F.lit(0)))
    sides = ("bid", "ask", "mid")
    parts = m1.select(*CANDLE_COLUMNS, "written_at").distinct()
    joined = parts.groupBy("instrument", "bucket").agg(
        F.min_by(F.struct(*(f"{s}_open" for s in sides)), written).alias("_first"),
        F.max_by(F.struct(*(f"{s}_close" for s in sides)), written).alias("_last"),
        *(F.max(f"{s}_high").alias(f"{s}_high") for s in sides),
        *(F.min(f"{s}_low").alias(f"{s}_low") for s in sides),
        F.sum("tick_count").alias("tick_count"),
    )
    return joined.select("*", "_first.*", "_last.*").select(*CANDLE_COLUMNS)


def repair_m1(m1: DataFrame, from_ticks: DataFrame) -> DataFrame:
    """One candle per minute that either input has, with its ``origin``: a candle
    built from ticks replaces what the store holds for its minute."""
    stored = join_split_candles(m1).join(from_ticks, ["instrument", "bucket"], "left_anti")
    return from_ticks.select(*CANDLE_COLUMNS, F.lit("ticks").alias("origin")).unionByName(
        stored.withColumn("origin", F.lit("store"))
    )


def stage_m1(m1: DataFrame) -> DataFrame:
    """Builder candles to standard names: ``bucket`` becomes ``candle_open`` and
    the mid prices ``open``..``close``. No dedup; ``tick_count`` is kept, and so
    is ``written_at`` when the input has it."""
    return m1.select(
        "instrument",
        F.col("bucket").alias("candle_open"),
        F.col("mid_open").alias("open"),
        F.col("mid_high").alias("high"),
        F.col("mid_low").alias("low"),
        F.col("mid_close").alias("close"),
        *[c for c in SIDE_PRICES if not c.startswith("mid_")],
        "tick_count",
        *_extra(m1),
    )


def adjust_candles(m1: DataFrame, tz: str = MARKET_TZ, close_hour: int = CLOSE_HOUR) -> DataFrame:
    """Standard M1 plus ``shifted_ny`` and ``trading_date`` of ``candle_open``;
    ``tick_count`` is dropped."""
    return m1.select(
        *STANDARD_COLUMNS,
        shifted_wall_time(F.col("candle_open"), tz, close_hour).alias("shifted_ny"),
        *_extra(m1),
    ).withColumn("trading_date", F.to_date(F.col("shifted_ny")))


def resample(m1: DataFrame, width: str) -> DataFrame:
    """OHLC rollup of standard candles into ``width`` buckets of ``candle_open``
    aligned to 00:00 UTC. Empty buckets give no row; partial ones stand."""
    return (
        m1.groupBy("instrument", F.window(F.col("candle_open"), width).start.alias("bucket"))
        .agg(*standard_rollup(candle_order(m1.columns)))
        .select("instrument", F.col("bucket").alias("candle_open"), *STANDARD_PRICES)
    )


def resample_aligned(
    adjusted: DataFrame,
    width: str = "4 hours",
    label: str = "wall",
    tz: str = MARKET_TZ,
    close_hour: int = CLOSE_HOUR,
) -> DataFrame:
    """OHLC rollup over ``width`` buckets of ``shifted_ny``, which line up with the
    New York close (17, 21, 01, 05, 09 and 13 o'clock for four hours).

    ``label="wall"`` labels a bucket with its New York wall time read as UTC;
    ``label="instant"`` with the true UTC instant of its start (the earlier one
    when the wall time occurs twice).
    """
    if label not in ("wall", "instant"):
        raise ValueError("label must be 'wall' or 'instant'")
    grouped = adjusted.groupBy(
        "instrument", F.window(F.col("shifted_ny"), width).start.alias("bucket")
    ).agg(*standard_rollup(candle_order(adjusted.columns)))
    wall = F.col("bucket") + hours(close_hour)
    start = wall if label == "wall" else wall_to_instant(wall, tz)
    return grouped.select("instrument", start.cast("timestamp").alias("candle_open"), *STANDARD_PRICES)


def resample_daily(adjusted: DataFrame, tz: str = MARKET_TZ, close_hour: int = CLOSE_HOUR) -> DataFrame:
    """OHLC rollup per New York trading date, labelled with the naive UTC time of
    the close that opened it (22:00 in winter, 21:00 in summer)."""
    grouped = adjusted.groupBy("instrument", "trading_date").agg(
        *standard_rollup(candle_order(adjusted.columns))
    )
    label = wall_to_instant(F.to_timestamp_ntz(F.col("trading_date")) + hours(close_hour), tz)
    return grouped.select("instrument", label.alias("candle_open"), *STANDARD_PRICES)


# Longer timeframes built from M1: name and bucket width in seconds.
UTC_TIMEFRAMES = (("M5", 5 * 60), ("M15", 15 * 60), ("H1", 60 * 60))
ALIGNED_TIMEFRAMES = (("H4", 4 * 60 * 60),)


def all_timeframes(
    adjusted: DataFrame,
    tz: str = MARKET_TZ,
    close_hour: int = CLOSE_HOUR,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """M5, M15, H1, H4 (wall label) and D1 candles from adjusted M1 in one pass.

    Each M1 row is tagged with its bucket in every timeframe and one grouped
    aggregation builds all of them, so M1 is scanned once and shuffled once
    (after map-side partial aggregation). D1 labels are returned as their UTC
    clock time in a ``timestamp`` column, like the others. Columns in ``keep``, which must be the same
    within every bucket (as what follows from the trading date is), come last.
    """
    labels = [
        F.struct(F.lit(name).alias("timeframe"), floor_time(F.col("candle_open"), width).alias("label"))
        for name, width in UTC_TIMEFRAMES
    ]
    labels += [
        F.struct(
            F.lit(name).alias("timeframe"),
            (floor_wall_time(F.col("shifted_ny"), width) + hours(close_hour)).cast("timestamp").alias("label"),
        )
        for name, width in ALIGNED_TIMEFRAMES
    ]
    daily = wall_to_instant(F.to_timestamp_ntz(F.col("trading_date")) + hours(close_hour), tz)
    labels.append(F.struct(F.lit("D1").alias("timeframe"), daily.cast("timestamp").alias("label")))
    tagged = adjusted.select(*STANDARD_COLUMNS, *_extra(adjusted), *keep, F.inline(F.array(*labels)))
    return (
        tagged.groupBy("timeframe", "instrument", "label", *keep)
        .agg(*standard_rollup(candle_order(adjusted.columns)))
        .select("timeframe", "instrument", F.col("label").alias("candle_open"), *STANDARD_PRICES, *keep)
    )


def arrival_candles(ticks: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Candles that follow arrival order, as a live builder folding ticks one by one.

    Ticks are taken in ``seq`` order; rows sharing a ``seq`` are one tick. Each run of
    ``arrival_runs`` but the instrument's last (still open) gives one candle, so a
    late tick can repeat a key.
    """
    runs = arrival_runs(one_row_per_tick(ticks), block_size=block_size)
    return runs.filter(F.col("run") < F.col("runs")).select(*CANDLE_COLUMNS)


def arrival_runs(ticks: DataFrame, by_file: bool = False, block_size: int = 1 << 20) -> DataFrame:
    """Candles of all runs of ticks that arrive one after the other in the same minute.

    Per instrument, ticks are taken in ``seq`` order (with ``by_file``, by ``file_name`` first).
    Any change of minute, even backwards for a late tick, begins a new run. Each row has the
    number of its ``run``, from 1, and how many ``runs`` its instrument has. Every tick must come once.

    No task ever holds an instrument's history. Ticks are cut into blocks of
    ``block_size`` consecutive offsets and runs are found inside each block
    with a window, giving one partial candle per run segment. Segments are far
    fewer than ticks; they are checkpointed to the shared folder, and a small
    per-block summary (first and last minute, segment count) stitches segments
    that continue across a block boundary into one run.
    """
    place = [F.floor(F.col("seq") / F.lit(block_size)).alias("offset")]
    one = ticks.select(
        "instrument",
        "seq",
        "bid",
        "ask",
        "mid",
        F.date_trunc("minute", F.col("tick_time")).alias("bucket"),
        F.struct(*([F.col("file_name")] if by_file else []), *place).alias("_block"),
    )
    in_block = Window.partitionBy("instrument", "_block").orderBy("seq")
    starts = F.when(F.lag("bucket").over(in_block) == F.col("bucket"), 0).otherwise(1)
    runs = one.withColumn("_starts", starts).withColumn(
        "_local", F.sum("_starts").over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    seq = F.col("seq")
    segments = runs.groupBy("instrument", "_block", "_local").agg(
        F.min("bucket").alias("bucket"),
        F.min("seq").alias("_first"),
        F.max("seq").alias("_last"),
        *_tick_candle_aggs(seq),
        F.count(F.lit(1)).alias("tick_count"),
    )
    shared_dir(ticks.sparkSession)
    segments = segments.checkpoint(eager=True)

    chain = Window.partitionBy("instrument").orderBy("_block")
    blocks = (
        segments.groupBy("instrument", "_block")
        .agg(
            F.min_by("bucket", "_first").alias("_first_bucket"),
            F.max_by("bucket", "_last").alias("_last_bucket"),
            F.count(F.lit(1)).alias("_segments"),
        )
        # A block's first segment continues the previous block's last run when
        # both are in the same minute.
        .withColumn(
            "_continues",
            F.when(F.lag("_last_bucket").over(chain) == F.col("_first_bucket"), 1).otherwise(0),
        )
        .withColumn("_starts_here", F.col("_segments") - F.col("_continues"))
        .withColumn(
            "_runs_before",
            F.coalesce(F.sum("_starts_here").over(chain.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .withColumn("_runs_total", F.sum("_starts_here").over(Window.partitionBy("instrument")))
        .select("instrument", "_block", "_continues", "_runs_before", "_runs_total")
    )
    numbered = (
        segments.join(blocks, ["instrument", "_block"])
        .withColumn("run", F.col("_runs_before") + F.col("_local") - F.col("_continues"))
    )
    first, last = F.struct("_block", "_first"), F.struct("_block", "_last")
    merged = [F.min("bucket").alias("bucket")]
    for side in ("bid", "ask", "mid"):
        merged += [
            F.min_by(f"{side}_open", first).alias(f"{side}_open"),
            F.max(f"{side}_high").alias(f"{side}_high"),
            F.min(f"{side}_low").alias(f"{side}_low"),
            F.max_by(f"{side}_close", last).alias(f"{side}_close"),
        ]
    merged.append(F.sum("tick_count").alias("tick_count"))
    merged.append(F.first("_runs_total").alias("runs"))
    return numbered.groupBy("instrument", "run").agg(*merged).select(*CANDLE_COLUMNS, "run", "runs")
