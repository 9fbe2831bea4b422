"""Each check flags what it must and passes what it must."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.builders import candle_row, iso, landed, landed_row, m1
from tickforge.operators import quality
from tickforge.operators.candles import stage_m1
from tickforge.operators.ticks import clean_ticks


def test_null_violations_and_summary(spark):
    raw = landed(
        spark,
        [
            landed_row(1, iso("10:00:00"), "1", "2"),
            landed_row(2, iso("10:00:01"), None, "2", bids=[]),
            landed_row(3, None, "1", "2"),
        ],
    )
    required = quality.staged_tick_required(raw)
    checked = {k: required[k] for k in ("tick_time", "bid", "ask", "mid")}
    got = sorted((r.time or "", r.null_column) for r in quality.null_violations(raw, checked, ["time"]).collect())
    assert got == [("", "tick_time"), (iso("10:00:01"), "bid"), (iso("10:00:01"), "mid")]
    summary = {r.column_name: r.null_count for r in quality.null_summary(raw, required).collect()}
    assert summary == {"instrument": 0, "tick_time": 1, "bid": 1, "ask": 0, "mid": 1, "status": 0}


def test_duplicate_keys(spark):
    df = spark.createDataFrame(
        [("A", 1), ("A", 1), ("B", 1), ("A", 2)], "instrument string, minute int"
    )
    (row,) = quality.duplicate_keys(df, ["instrument", "minute"]).collect()
    assert (row.instrument, row.minute, row.n) == ("A", 1, 2)


def test_unexpected_values(spark):
    df = spark.createDataFrame([("tokyo",), ("london_ny_overlap",), (None,)], "session_name string")
    got = quality.unexpected_values(df, "session_name", ["tokyo", "london", "new_york"]).collect()
    assert [r.session_name for r in got] == ["london_ny_overlap"]


def test_crossed_quotes(spark):
    raw = landed(
        spark, [landed_row(1, iso("10:00:00"), "101", "100"), landed_row(2, iso("10:00:01"), "100", "100")]
    )
    got = quality.crossed_quotes(clean_ticks(raw)).collect()
    assert [(r.bid, r.ask) for r in got] == [(101.0, 100.0)]


def _candle(**prices):
    base = dict(open=1.0, high=1.0, low=1.0, close=1.0)
    row = {}
    for pre in ("", "bid_", "ask_"):
        for k, v in base.items():
            row[f"{pre}{k}"] = v
    row.update(prices)
    return row


def test_each_candle_condition_is_flagged_and_a_flat_candle_passes(spark):
    cases = [_candle()]
    for pre in ("", "bid_", "ask_"):
        cases += [
            _candle(**{f"{pre}high": 0.5}),
            _candle(**{f"{pre}high": 0.9, f"{pre}low": 0.8, f"{pre}open": 0.95}),
            _candle(**{f"{pre}high": 0.9, f"{pre}low": 0.8, f"{pre}close": 0.95}),
            _candle(**{f"{pre}low": 1.1, f"{pre}high": 1.2, f"{pre}open": 1.05}),
            _candle(**{f"{pre}low": 1.1, f"{pre}high": 1.2, f"{pre}close": 1.05}),
        ]
    for part in ("open", "high", "low", "close"):
        cases.append(_candle(**{f"ask_{part}": 0.99 if part != "high" else 1.0, f"bid_{part}": 1.0 if part != "high" else 1.01}))
    cases.append(_candle(open=None))
    rows = [dict(instrument="X", candle_open=dt.datetime(2026, 1, 14, 10, i), **c) for i, c in enumerate(cases)]
    df = spark.createDataFrame(rows)
    flagged = quality.candle_violation_counts(df).collect()
    flagged_minutes = sorted(r.candle_open.minute for r in flagged)
    assert 0 not in flagged_minutes and len(cases) - 1 not in flagged_minutes
    assert len(flagged) == 19


def test_session_stats_and_pattern_checks(spark):
    stats = spark.createDataFrame(
        [
            ("X", dt.date(2026, 1, 5), "tokyo", 2.0, 1.0, 0.5, 1.0),
            ("X", dt.date(2026, 1, 6), "tokyo", 2.0, 2.0, 1.5, 1.0),
            ("X", dt.date(2026, 1, 7), "tokyo", 2.0, 2.0, 0.0, 1.0),
            ("X", dt.date(2026, 1, 8), "tokyo", 2.0, 2.0, 1.0, 1.0),
            ("X", dt.date(2026, 1, 9), "tokyo", 2.0, 2.0, None, 1.0),
        ],
        "instrument string, trading_date date, session_name string, session_range double, true_range double, close_vs_range double, atr_5 double",
    )
    got = sorted(r.trading_date.day for r in quality.session_stats_violations(stats).collect())
    assert got == [5, 6]
    ranks = spark.createDataFrame(
        [(d, r) for d, r in enumerate([-0.1, 1.1, 0.0, 1.0, None])],
        "day int, session_atr_rank double",
    ).select(
        F.lit("X").alias("instrument"), F.col("day").alias("trading_date"), F.lit("tokyo").alias("session_name"), "session_atr_rank"
    )
    assert sorted(r.session_atr_rank for r in quality.session_pattern_violations(ranks).collect()) == [-0.1, 1.1]


def test_m1_repeated_key_is_reported(spark):
    rows = [
        candle_row("EUR_USD", "2026-01-14 10:00", 1.0, 1.0, 1.0, 1.0),
        candle_row("EUR_USD", "2026-01-14 10:00", 1.0, 1.0, 1.0, 1.0, written="2026-01-14 10:30"),
        candle_row("GBP_USD", "2026-01-14 10:00", 1.0, 1.0, 1.0, 1.0),
    ]
    dups = quality.duplicate_keys(stage_m1(m1(spark, rows)), ["instrument", "candle_open"]).collect()
    assert [(r.instrument, r.n) for r in dups] == [("EUR_USD", 2)]


def test_quality_report_agrees_with_each_check(spark):
    from tests.conftest import data_dir
    from tickforge.plans import quality as jobs

    folder = data_dir("odd")
    report = {(r.table_name, r.check_name): r.failures for r in jobs.quality_report_job(spark, folder).collect()}
    assert report[("ohlc_m1", "ohlc_invariants")] == jobs.m1_candle_violations_job(spark, folder).count()
    by_timeframe = {
        r.timeframe: r["count"]
        for r in jobs.timeframe_candle_violations_job(spark, folder).groupBy("timeframe").count().collect()
    }
    for tf in ("M1", "M5", "M15", "H1", "H4", "D1"):
        assert report[(f"ohlc_{tf.lower()}", "ohlc_invariants")] == by_timeframe.get(tf, 0)
    assert report[("ohlc_m1", "unique_key")] == jobs.duplicate_m1_keys_job(spark, folder).count()
    assert report[("session_stats", "derived_metrics")] == jobs.session_stats_violations_job(spark, folder).count()
    assert report[("session_patterns", "derived_metrics")] == jobs.session_pattern_violations_job(spark, folder).count()
    assert report[("session_candles", "ohlc_invariants")] == jobs.session_candle_violations_job(spark, folder).count()
    accepted = sum(v for (t, c), v in report.items() if c.startswith("accepted_") and t != "ticks")
    unexpected = jobs.unexpected_session_values_job(spark, folder).agg(F.sum("n")).first()[0] or 0
    assert accepted == unexpected


def test_failed_checks_are_reported_or_stop_the_build(spark, scratch):
    import os

    import pytest

    from tickforge.streaming.refresh import FailedChecks, build_derived_tables

    rows = m1(spark, [candle_row("EUR_USD", f"2026-01-14 10:0{i}", 1.0, 2.0, 0.5, 1.5) for i in range(3)])
    rows = rows.withColumn("mid_high", F.when(F.minute("bucket") != 1, F.col("mid_high")))
    rows.unionByName(rows.where(F.minute("bucket") == 2)).write.parquet(f"{scratch}/m1")
    tables = build_derived_tables(spark, f"{scratch}/m1", f"{scratch}/all")
    failing = {(r.table_name, r.check_name): r.failures for r in tables["candle_checks"].where("failures > 0").collect()}
    assert failing == {
        ("ohlc_m1", "not_null_high"): 1,
        ("ohlc_m1", "unique_key"): 1,
        ("m1_ny_adjusted", "not_null_high"): 1,
        ("m1_ny_adjusted", "unique_key"): 1,
    }
    with pytest.raises(FailedChecks, match="ohlc_m1.not_null_high: 1"):
        build_derived_tables(spark, f"{scratch}/m1", f"{scratch}/none", stop_on_failure=True)
    assert os.listdir(f"{scratch}/none/silver") == ["m1"]


def test_each_tick_table_reports_broken_rows(spark):
    from tickforge.operators.ticks import adjust_ticks, union_sources
    from tickforge.plans.quality import derived_tick_checks, tick_checks

    columns = "broker string, instrument string, tick_time timestamp, bid double, ask double, mid double, status string"
    values = [("a", "X", 2.0, 1.0, 1.5, "tradeable"), ("b", "X", 1.0, 2.0, None, "odd"), ("b", "X", 1.0, 2.0, 1.5, "tradeable")]
    at = dt.datetime(2026, 1, 14, 10)
    ticks = spark.createDataFrame([(b, i, at, *rest) for b, i, *rest in values], columns)
    tagged = union_sources(ticks)
    report = tick_checks(ticks).unionByName(derived_tick_checks(tagged, adjust_ticks(tagged, keep_source=True)))
    assert {(r.table_name, r.check_name) for r in report.where("failures = 1").collect()} == {
        ("ticks", "accepted_status"), ("ticks", "crossed_quotes"), ("ticks", "not_null_mid"), ("ticks", "unique_key"),
        ("ticks_all_sources", "not_null_mid"), ("ticks_all_sources", "unique_key"),
        ("ticks_ny_adjusted", "not_null_mid"), ("ticks_ny_adjusted", "unique_key"),
    }
