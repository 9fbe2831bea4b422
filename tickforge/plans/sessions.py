"""Session gold tables: session candles, statistics and patterns.

``build_session_tables`` is the production job: it writes each gold table
once, reads the written copy for the next step, and runs the quality checks
on what it wrote. The ``*_job`` functions answer one question each from a
folder of source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.config import SESSION_ORDER, SESSIONS, prepare_session, run_dir
from tickforge.operators import quality, sessions
from tickforge.operators.candles import build_candles, stage_m1
from tickforge.operators.ticks import clean_ticks
from tickforge.schemas import KEYS, SESSION_CANDLE_COLUMNS, SESSION_PATTERN_COLUMNS, SESSION_STATS_COLUMNS
from tickforge.plans.candles import tick_history_m1_job
from tickforge.sources.lake import read_landed, read_m1_raw, table_path
from tickforge.sources.sinks import materialize, table_location


def session_checks(candles: DataFrame, stats: DataFrame, patterns: DataFrame) -> DataFrame:
    """Failing-row counts of every gold check, one row per table and check
    (zeros included); each table is checked in one pass plus its key check."""
    rank = F.col("session_atr_rank")
    return (
        quality.check_counts(
            candles,
            "session_candles",
            {
                "ohlc_invariants": quality.any_condition(quality.ohlc_conditions()),
                "accepted_session_name": quality.outside("session_name", [s[0] for s in SESSIONS]),
            },
            KEYS["session_candles"],
            SESSION_CANDLE_COLUMNS,
        )
        .unionByName(
            quality.check_counts(
                stats,
                "session_stats",
                {"derived_metrics": quality.any_condition(quality.session_stats_checks())},
                KEYS["session_stats"],
                [c for c in SESSION_STATS_COLUMNS if c not in ("prev_close", "close_vs_range")],
            )
        )
        .unionByName(
            quality.check_counts(
                patterns,
                "session_patterns",
                {
                    "derived_metrics": (rank < 0) | (rank > 1),
                    "accepted_session_name": quality.outside("session_name", [s[0] for s in SESSION_ORDER]),
                    "accepted_session_order": quality.outside("session_order", [s[1] for s in SESSION_ORDER]),
                    "accepted_vol_regime": quality.outside("session_vol_regime", ["low", "normal", "high"]),
                },
                KEYS["session_patterns"],
                [c for c in SESSION_PATTERN_COLUMNS if c != "close_vs_range" and not c.startswith(("prev_", "broke_"))],
            )
        )
    )


def build_session_tables(spark: SparkSession, m1: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write session candles, stats and patterns under ``root/gold`` from
    standard M1 candles, then check them; returns the written tables and the
    check report (also written)."""
    built = sessions.session_candles(sessions.assign_sessions(m1))
    return build_session_marts(spark, materialize(spark, built, table_location(root, "session_candles")), root)


def build_session_marts(spark: SparkSession, candles: DataFrame, root: str) -> dict[str, DataFrame]:
    """The part of ``build_session_tables`` that follows the written session candles. Ranks
    and averages look over all history, so these small tables are always made anew."""
    stats = materialize(spark, sessions.session_stats(candles), table_location(root, "session_stats"))
    patterns = materialize(spark, sessions.session_patterns(stats), table_location(root, "session_patterns"))
    report = materialize(spark, session_checks(candles, stats, patterns), f"{root}/quality/session_checks")
    return {
        "session_candles": candles,
        "session_stats": stats,
        "session_patterns": patterns,
        "session_checks": report,
    }


def _m1(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return stage_m1(read_m1_raw(spark, table_path(data_dir, "m1_candles")))


def _candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_candles(sessions.assign_sessions(_m1(spark, data_dir)))


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_stats(_candles(spark, data_dir))


def session_patterns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sessions broke the previous session's high or low, and in what
    volatility regime: the gold build over the one-minute candle store."""
    tables = build_session_tables(spark, _m1(spark, data_dir), run_dir(spark, "session-gold"))
    return tables["session_patterns"]


def tick_session_patterns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same patterns end to end from landed raw ticks: M1 is built by event
    time, written once, and reused for the session tables."""
    prepare_session(spark)
    root = run_dir(spark, "tick-session-gold")
    ticks = clean_ticks(read_landed(spark, table_path(data_dir, "landed_ticks")))
    m1 = materialize(spark, build_candles(ticks, one_tick_per_seq=True), f"{root}/silver/m1")
    return build_session_tables(spark, stage_m1(m1), root)["session_patterns"]


def assign_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (one-minute candle, session) pair whose fixed UTC hours contain it."""
    pairs = sessions.assign_sessions(_m1(spark, data_dir))
    return pairs.select("instrument", "candle_open", "session_name", "open", "high", "low", "close")


def session_candles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mid OHLC per instrument, UTC date and session."""
    return _candles(spark, data_dir)


def prev_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session candles with the close of the same session on the previous date."""
    return sessions.with_prev_close(_candles(spark, data_dir))


def range_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range, range percentage, true range and close position per session candle."""
    df = sessions.with_range_metrics(sessions.with_prev_close(_candles(spark, data_dir)))
    return df.select(
        "instrument", "trading_date", "session_name", "open", "high", "low", "close",
        "session_range", "prev_close", "session_range_pct", "true_range", "close_vs_range",
    )


def atr_5_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-period average true range per instrument and session."""
    df = sessions.with_atr(sessions.with_range_metrics(sessions.with_prev_close(_candles(spark, data_dir))))
    return df.select(
        "instrument", "trading_date", "session_name", "open", "high", "low", "close", "true_range", "atr_5"
    )


def session_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session statistics gold table, written and checked."""
    root = run_dir(spark, "session-stats")
    stats = materialize(spark, _stats(spark, data_dir), f"{root}/gold/session_stats")
    materialize(
        spark,
        quality.session_stats_violations(stats),
        f"{root}/quality/session_stats_violations",
    )
    return stats


def order_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session stats of the three main sessions with their within-day order."""
    return sessions.order_sessions(_stats(spark, data_dir))


def prev_session_levels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close, high and low of the preceding session, across day boundaries."""
    df = sessions.with_prev_session(sessions.order_sessions(_stats(spark, data_dir)))
    return df.select(
        "instrument", "trading_date", "session_name", "session_order", "high", "low", "close",
        "prev_session_close", "prev_session_high", "prev_session_low",
    )


def session_breakouts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose high or low broke the preceding session's levels."""
    df = sessions.with_breakouts(sessions.with_prev_session(sessions.order_sessions(_stats(spark, data_dir))))
    return df.select(
        "instrument", "trading_date", "session_name", "session_order", "high", "low",
        "prev_session_high", "prev_session_low", "broke_prev_high", "broke_prev_low",
    )


def atr_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's ATR ranked against all history of its instrument and session."""
    df = sessions.with_atr_rank(sessions.order_sessions(_stats(spark, data_dir)))
    return df.select("instrument", "trading_date", "session_name", "session_order", "atr_5", "session_atr_rank")


def vol_regime_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, normal or high volatility per session from its ATR rank."""
    df = sessions.with_vol_regime(sessions.with_atr_rank(sessions.order_sessions(_stats(spark, data_dir))))
    return df.select(
        "instrument", "trading_date", "session_name", "session_order", "session_atr_rank", "session_vol_regime"
    )


def breakout_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the breakout signal on the full tick history: one row per trade, spread included."""
    m1 = materialize(spark, tick_history_m1_job(spark, data_dir), f"{run_dir(spark, 'breakout-returns')}/m1")
    return sessions.breakout_returns(stage_m1(m1))
