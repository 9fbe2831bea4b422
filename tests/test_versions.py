"""Candle versions: late and replayed ticks, order of files, restarts. All quotes are made up for the tests."""

from __future__ import annotations

import pytest

from tests.builders import iso, landed, landed_row, ts
from tests.compare import diff_frames
from tests.conftest import data_dir
from tickforge.operators.versions import candles_as_of
from tickforge.plans.candles import build_m1_candles_job
from tickforge.schemas import LANDED
from tickforge.streaming.ingest import stream_source
from tickforge.streaming.jobs import candle_versions_job
from tickforge.streaming.versions import read_candle_versions, track_candle_versions


def _tick(seq: int, time: str, price: int, written: str):
    return (*landed_row(seq, iso(time), price, price)[:-1], ts(f"2026-01-14 {written}"))


FILES = [
    [_tick(1, "10:00:10", 5, "10:01:00"), _tick(2, "10:00:50", 7, "10:01:00"), _tick(3, "10:01:05", 8, "10:01:00")],
    # A tick of the first minute that comes two hours late, and a replayed one.
    [_tick(4, "10:00:01", 2, "12:00:00"), _tick(2, "10:00:50", 7, "12:00:00")],
    [_tick(3, "10:01:05", 8, "13:00:00")],
]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_late_ticks_add_a_version_whatever_comes_first(spark, scratch, order):
    for i in order:
        landed(spark, FILES[i]).coalesce(1).write.mode("append").parquet(f"{scratch}/landed")
        raw = stream_source(spark, f"{scratch}/landed", LANDED)
        track_candle_versions(raw, f"{scratch}/store", f"{scratch}/checkpoint").awaitTermination()
    versions = read_candle_versions(spark, f"{scratch}/store")
    found = {(r.bucket.minute, r.known_from.hour, r.known_until and r.known_until.hour, r.bid_open, r.bid_low, r.bid_close, r.tick_count) for r in versions.collect()}
    assert versions.count() == 3
    assert found == {(0, 10, 12, 5.0, 5.0, 7.0, 2), (0, 12, None, 2.0, 2.0, 7.0, 3), (1, 10, None, 8.0, 8.0, 8.0, 1)}
    known = candles_as_of(versions, ts("2026-01-14 11:00:00")).collect()
    assert sorted((r.bucket.minute, r.tick_count) for r in known) == [(0, 2), (1, 1)]
    assert candles_as_of(versions, ts("2026-01-14 10:00:59")).count() == 0


def test_newest_versions_equal_a_batch_build(spark):
    newest = candles_as_of(candle_versions_job(spark, data_dir()))
    assert diff_frames(newest.toPandas(), build_m1_candles_job(spark, data_dir()).toPandas()) == []


def test_no_ticks_give_no_versions(spark, scratch):
    landed(spark, []).write.parquet(f"{scratch}/landed")
    raw = stream_source(spark, f"{scratch}/landed", LANDED)
    track_candle_versions(raw, f"{scratch}/store", f"{scratch}/checkpoint").awaitTermination()
    assert read_candle_versions(spark, f"{scratch}/store").count() == 0
