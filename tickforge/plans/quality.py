"""Quality-check jobs over the source and derived tables.

Each job returns the offending rows of one check (empty means pass), except
``null_summary_job``, which counts nulls per required column in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.config import SESSION_ORDER, SESSIONS, TICK_STATUSES, prepare_session, run_dir
from tickforge.operators import quality, sessions
from tickforge.operators.candles import adjust_candles, all_timeframes
from tickforge.operators.ticks import TRADEABLE, adjust_ticks, clean_ticks, union_sources
from tickforge.plans.candles import build_timeframes, m1_standard
from tickforge.plans.sessions import build_session_tables
from tickforge.schemas import KEYS, STANDARD_COLUMNS, TICK_COLUMNS
from tickforge.sources import lake
from tickforge.sources.lake import table_path
from tickforge.sources.sinks import materialize, table_location


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return lake.read_raw_ticks(spark, table_path(data_dir, "bronze_ticks"))


def m1_candle_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute candles that break an OHLC invariant or have ask below bid."""
    return quality.candle_violations(m1_standard(spark, data_dir)).select(*STANDARD_COLUMNS)


def timeframe_candle_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offending candles of all six timeframes with how many invariants they break.

    M1 is read once: the M1 check and the five longer timeframes come from the
    same scan.
    """
    m1 = m1_standard(spark, data_dir)
    candles = m1.select(F.lit("M1").alias("timeframe"), *STANDARD_COLUMNS).unionByName(
        all_timeframes(adjust_candles(m1))
    )
    return quality.candle_violation_counts(candles).select(
        "timeframe", "instrument", "candle_open", "n_conditions"
    )


def _session_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_candles(sessions.assign_sessions(m1_standard(spark, data_dir)))


def session_candle_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session candles that break a mid-price OHLC invariant."""
    return quality.session_candle_violations(_session_candles(spark, data_dir))


def session_stats_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session stats with impossible ranges, ATRs or close positions."""
    return quality.session_stats_violations(sessions.session_stats(_session_candles(spark, data_dir)))


def session_pattern_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session patterns whose ATR rank lies outside [0, 1]."""
    stats = sessions.session_stats(_session_candles(spark, data_dir))
    return quality.session_pattern_violations(sessions.session_patterns(stats))


def unexpected_session_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the session tables outside their accepted sets, counted per value."""
    candles = materialize(spark, _session_candles(spark, data_dir), f"{run_dir(spark, 'session-values')}/session_candles")
    patterns = sessions.session_patterns(sessions.session_stats(candles))
    names, orders = ([s[i] for s in SESSION_ORDER] for i in (0, 1))
    accepted = {"session_name": names, "session_order": orders, "session_vol_regime": ["low", "normal", "high"]}
    return quality.unexpected_value_counts(candles, "session_candles", {"session_name": [s[0] for s in SESSIONS]}).unionByName(
        quality.unexpected_value_counts(patterns, "session_patterns", accepted)
    )


def _tradeable(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze(spark, data_dir).filter(F.col("status") == F.lit(TRADEABLE))


def tick_null_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tradeable compacted ticks whose staged time, bid, ask or mid would be null."""
    raw = _tradeable(spark, data_dir)
    required = quality.staged_tick_required(raw)
    checked = {name: required[name] for name in ("tick_time", "bid", "ask", "mid")}
    return quality.null_violations(raw, checked, ["broker", "instrument", "time"])


def null_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per required staged tick column, in one pass."""
    raw = _tradeable(spark, data_dir)
    return quality.null_summary(raw, quality.staged_tick_required(raw))


def duplicate_tick_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(instrument, tick_time) keys that repeat among clean compacted ticks."""
    ticks = clean_ticks(_bronze(spark, data_dir), keep=())
    return quality.duplicate_keys(ticks, ["instrument", "tick_time"])


def duplicate_m1_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(instrument, minute) keys that repeat in the one-minute candle store."""
    m1 = lake.read_m1(spark, table_path(data_dir, "m1_candles"))
    prepare_session(spark)
    return quality.duplicate_keys(m1.withColumnRenamed("bucket", "candle_open"), ["instrument", "candle_open"])


def unexpected_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ticks whose status is neither tradeable nor non-tradeable."""
    return quality.unexpected_values(
        _bronze(spark, data_dir), "status", TICK_STATUSES, keep=("broker", "instrument", "time")
    )


def crossed_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean compacted ticks whose ask is below the bid."""
    ticks = clean_ticks(_bronze(spark, data_dir), keep=("broker",))
    return quality.crossed_quotes(ticks).select("broker", "instrument", "tick_time", "bid", "ask")


def m1_checks(m1: DataFrame) -> DataFrame:
    """Failing-row counts of the checks on standard M1, zeros included."""
    invariants = {"ohlc_invariants": quality.any_condition(quality.candle_conditions())}
    return quality.check_counts(m1, "ohlc_m1", invariants, KEYS["m1"], [*STANDARD_COLUMNS, "tick_count"])


def candle_checks(adjusted: DataFrame, timeframes: DataFrame) -> DataFrame:
    """Failing-row counts of the checks on the tables made from M1: its adjusted
    form and every longer timeframe. Zero counts are kept."""
    names = [f"ohlc_{t}" for t in ("m5", "m15", "h1", "h4", "d1")]
    longer = timeframes.withColumn("table_name", F.concat(F.lit("ohlc_"), F.lower("timeframe")))
    invariants = {"ohlc_invariants": quality.any_condition(quality.candle_conditions())}
    return quality.check_counts(longer, names, invariants, KEYS["candles"], STANDARD_COLUMNS).unionByName(
        quality.check_counts(
            adjusted, "m1_ny_adjusted", {}, KEYS["m1"], [*STANDARD_COLUMNS, "shifted_ny", "trading_date"]
        )
    )


def tick_checks(ticks: DataFrame) -> DataFrame:
    """Failing-row counts of the checks on clean ticks of every broker. A key is
    unique within its broker."""
    checks = {
        "accepted_status": quality.outside("status", [TRADEABLE]),
        "crossed_quotes": F.col("ask") < F.col("bid"),
    }
    return quality.check_counts(ticks, "ticks", checks, ["broker", *KEYS["ticks"]], TICK_COLUMNS)


def derived_tick_checks(tagged: DataFrame, adjusted: DataFrame) -> DataFrame:
    """Failing-row counts of the checks on source-tagged ticks and their adjusted form."""
    prices = ["instrument", "tick_time", "bid", "ask", "mid", "source"]
    return quality.check_counts(
        tagged, "ticks_all_sources", {}, KEYS["ticks_all_sources"], [*TICK_COLUMNS, "source"]
    ).unionByName(
        quality.check_counts(
            adjusted, "ticks_ny_adjusted", {}, KEYS["ticks_all_sources"], [*prices, "shifted_ny", "trading_date"]
        )
    )


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing-row counts of every build check over all derived tables: required
    values, unique keys, accepted values, crossed quotes, candle invariants and
    session metric bounds. One row per table and check. Tables that several
    checks read are written once."""
    root = run_dir(spark, "quality-report")
    m1 = materialize(spark, m1_standard(spark, data_dir), table_location(root, "m1"))
    ticks = materialize(spark, clean_ticks(_bronze(spark, data_dir), keep=("broker",)), table_location(root, "ticks"))
    tagged = union_sources(ticks)
    return (
        m1_checks(m1)
        .unionByName(candle_checks(adjust_candles(m1), build_timeframes(spark, m1, root)))
        .unionByName(build_session_tables(spark, m1, root)["session_checks"])
        .unionByName(tick_checks(ticks))
        .unionByName(derived_tick_checks(tagged, adjust_ticks(tagged, keep_source=True)))
    )
