"""Trading sessions: session candles, their statistics, breakouts and regimes.

Sessions are fixed UTC clock ranges (daylight saving is ignored), so membership
is a per-row expression rather than a join. All windows here are keyed by
instrument (and session) and ordered by trading date, so a window partition
holds a few rows per calendar day of one instrument: its size grows with the
length of history, never with tick volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.config import ATR_PERIODS, REGIME_HIGH, REGIME_LOW, SESSION_ORDER, SESSIONS
from tickforge.functions.market_time import minute_of_day
from tickforge.functions.ohlc import candle_order
from tickforge.schemas import SESSION_CANDLE_COLUMNS, SESSION_PATTERN_COLUMNS, SESSION_STATS_COLUMNS

Session = tuple[str, int, int]



def _same():
    """The same session of one instrument, in date order."""
    return Window.partitionBy("instrument", "session_name").orderBy("trading_date")


def _chain():
    """All ordered sessions of one instrument, in date and session order."""
    return Window.partitionBy("instrument").orderBy("trading_date", "session_order")


def _by_atr():
    """The same session of one instrument, by ATR."""
    return Window.partitionBy("instrument", "session_name").orderBy("atr_5")


def assign_sessions(m1: DataFrame, sessions: Sequence[Session] = SESSIONS) -> DataFrame:
    """One row per (candle, session) whose UTC hours contain ``candle_open``.

    ``sessions`` holds (name, start minute, end minute), start included and end
    excluded. A candle falls in zero to three of the default sessions;
    22:00-23:59 UTC is in none. Repeated candles give repeated pairs.
    """
    minute = minute_of_day(F.col("candle_open"))
    names = F.array_compact(
        F.array(*[F.when((minute >= start) & (minute < end), F.lit(name)) for name, start, end in sessions])
    )
    return m1.select(
        "instrument",
        "candle_open",
        F.explode(names).alias("session_name"),
        "open",
        "high",
        "low",
        "close",
        *(["written_at"] if "written_at" in m1.columns else []),
    )


def session_candles(pairs: DataFrame) -> DataFrame:
    """Mid OHLC per instrument, UTC calendar date of ``candle_open`` and session.

    Among repeated candles at the first or last minute, the first-written one
    supplies the open and the last-written one the close (see ``candle_order``).
    """
    order = candle_order(pairs.columns)
    return (
        pairs.groupBy(
            "instrument",
            F.to_date(F.col("candle_open")).alias("trading_date"),
            "session_name",
        )
        .agg(
            F.min_by("open", order).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", order).alias("close"),
        )
        .select(*SESSION_CANDLE_COLUMNS)
    )


def with_prev_close(candles: DataFrame) -> DataFrame:
    """``prev_close``: close of the same session on the previous date present."""
    return candles.withColumn("prev_close", F.lag("close").over(_same()))


def with_range_metrics(candles: DataFrame) -> DataFrame:
    """Range, range as a percentage of open, true range and close position.

    ``true_range`` is the largest non-null of the range and the distances from
    ``prev_close`` to high and low, so a first row's true range is its range.
    Divisions by zero give null.
    """
    rng = F.col("high") - F.col("low")
    return (
        candles.withColumn("session_range", rng)
        .withColumn("session_range_pct", F.try_divide(F.col("session_range"), F.col("open")) * F.lit(100.0))
        .withColumn(
            "true_range",
            F.greatest(
                F.col("session_range"),
                F.abs(F.col("high") - F.col("prev_close")),
                F.abs(F.col("low") - F.col("prev_close")),
            ),
        )
        .withColumn("close_vs_range", F.try_divide(F.col("close") - F.col("low"), F.col("session_range")))
    )


def with_atr(candles: DataFrame, periods: int = ATR_PERIODS) -> DataFrame:
    """``atr_5``: plain mean of ``true_range`` over this row and up to
    ``periods - 1`` earlier rows of the same instrument and session."""
    return candles.withColumn(
        "atr_5", F.avg("true_range").over(_same().rowsBetween(-(periods - 1), Window.currentRow))
    )


def session_stats(candles: DataFrame, periods: int = ATR_PERIODS) -> DataFrame:
    """The session statistics table for all four sessions."""
    return (
        candles.transform(with_prev_close)
        .transform(with_range_metrics)
        .transform(lambda df: with_atr(df, periods))
        .select(*SESSION_STATS_COLUMNS)
    )


def order_sessions(stats: DataFrame, order: Sequence[tuple[str, int]] = SESSION_ORDER) -> DataFrame:
    """Attach ``session_order`` to the ordered sessions and drop the others
    (the overlap session), together with ``prev_close`` and ``session_range_pct``."""
    rank = None
    for name, position in order:
        cond = F.col("session_name") == F.lit(name)
        rank = F.when(cond, F.lit(position)) if rank is None else rank.when(cond, F.lit(position))
    return (
        stats.withColumn("session_order", rank.cast("int"))
        .filter(F.col("session_order").isNotNull())
        .select(
            "instrument",
            "trading_date",
            "session_name",
            "session_order",
            "open",
            "high",
            "low",
            "close",
            "session_range",
            "true_range",
            "atr_5",
            "close_vs_range",
        )
    )


def with_prev_session(ordered: DataFrame) -> DataFrame:
    """Close, high and low of the preceding session present for the instrument;
    Tokyo follows the previous date's last session."""
    return (
        ordered.withColumn("prev_session_close", F.lag("close").over(_chain()))
        .withColumn("prev_session_high", F.lag("high").over(_chain()))
        .withColumn("prev_session_low", F.lag("low").over(_chain()))
    )


def with_breakouts(df: DataFrame) -> DataFrame:
    """Strict breakouts of the previous session's high and low; null when there
    is no previous session (never false instead)."""
    return df.withColumn("broke_prev_high", F.col("high") > F.col("prev_session_high")).withColumn(
        "broke_prev_low", F.col("low") < F.col("prev_session_low")
    )


def with_atr_rank(df: DataFrame) -> DataFrame:
    """``session_atr_rank``: (rank - 1) / (rows - 1) of ``atr_5`` within the
    instrument and session over all history (later rows included); ties share
    the lower rank and a lone row gets 0."""
    return df.withColumn("session_atr_rank", F.percent_rank().over(_by_atr()))


def with_vol_regime(df: DataFrame, low: float = REGIME_LOW, high: float = REGIME_HIGH) -> DataFrame:
    """``session_vol_regime``: low below ``low``, high above ``high``, else normal."""
    rank = F.col("session_atr_rank")
    return df.withColumn(
        "session_vol_regime",
        F.when(rank < F.lit(low), F.lit("low")).when(rank > F.lit(high), F.lit("high")).otherwise(F.lit("normal")),
    )


def session_patterns(stats: DataFrame) -> DataFrame:
    """Breakouts of the previous session's levels and the volatility regime of
    every ordered session."""
    # Every window below is keyed by the instrument (and maybe the session):
    # hashing by instrument once satisfies them all, so one shuffle serves
    # three windows. An instrument has a few rows per day, whatever its volume.
    return (
        order_sessions(stats)
        .repartition("instrument")
        .transform(with_prev_session)
        .transform(with_breakouts)
        .transform(with_atr_rank)
        .transform(with_vol_regime)
        .select(*SESSION_PATTERN_COLUMNS)
    )


def breakout_returns(m1: DataFrame) -> DataFrame:
    """What a trade in the direction of each session breakout earned by the end of
    the instrument's next session.

    A long trade buys at the ask and sells at the bid, a short one the other way
    round, each at its session's last candle. A session that broke both levels
    gives two rows. Without a next session, or with an entry price of 0, the return is null.
    """
    quotes = m1.select("instrument", "candle_open", "ask_close", "bid_close")
    last = (
        assign_sessions(m1)
        .groupBy("instrument", F.to_date("candle_open").alias("trading_date"), "session_name")
        .agg(F.max("candle_open").alias("candle_open"))
        .join(quotes, ["instrument", "candle_open"])
        .drop("candle_open")
    )
    ordered = order_sessions(session_stats(session_candles(assign_sessions(m1))))
    signals = with_breakouts(with_prev_session(ordered)).join(last, ["instrument", "trading_date", "session_name"])
    signals = signals.withColumn("_next_bid", F.lead("bid_close").over(_chain())).withColumn(
        "_next_ask", F.lead("ask_close").over(_chain())
    )

    def trade(signal: str, direction: str, entry: str, exit_: str):
        fields = F.struct(
            F.lit(direction).alias("direction"), F.col(entry).alias("entry_price"), F.col(exit_).alias("exit_price")
        )
        return F.when(F.col(signal), fields)

    trades = F.array_compact(
        F.array(
            trade("broke_prev_high", "long", "ask_close", "_next_bid"),
            trade("broke_prev_low", "short", "bid_close", "_next_ask"),
        )
    )
    gain = F.try_divide(F.col("exit_price") - F.col("entry_price"), F.col("entry_price"))
    return signals.select("instrument", "trading_date", "session_name", F.inline(trades)).withColumn(
        "trade_return", F.when(F.col("direction") == "long", gain).otherwise(-gain)
    )
