"""Serving tables and their key / string-map export."""

from __future__ import annotations

from tests.builders import candle_row, m1
from tickforge.operators import serving
from tickforge.schemas import CANDLE_COLUMNS, SIDE_PRICES


def _candles(spark):
    return m1(
        spark,
        [
            candle_row("EUR_USD", "2026-01-14 10:00", 1.1, 1.2, 1.0, 1.15, spread=0.0002, ticks=3, written="2026-01-14 10:15"),
            candle_row("EUR_USD", "2026-01-14 10:00", 1.1, 1.3, 1.0, 1.25, spread=0.0002, ticks=4, written="2026-01-14 10:30"),
            candle_row("EUR_USD", "2026-01-12 09:00", 0.00012, 0.00013, 0.00011, 0.00012, ticks=1, written="2026-01-12 09:15"),
            candle_row("GBP_USD", "2026-01-14 10:05", 1.3, 1.3, 1.3, 1.3, written="2026-01-14 10:15"),
        ],
    )


def test_records_have_keys_and_exact_numbers(spark):
    latest = serving.latest_per_key(_candles(spark), ["instrument", "bucket"], "written_at").select(*CANDLE_COLUMNS)
    records = {r.record_key: r.fields for r in serving.serving_records(latest, "alderfx").collect()}
    assert sorted(records) == [
        "candle:alderfx:EUR_USD:m1:1768208400",
        "candle:alderfx:EUR_USD:m1:1768384800",
        "candle:alderfx:GBP_USD:m1:1768385100",
    ]
    fields = records["candle:alderfx:EUR_USD:m1:1768384800"]
    assert len(fields) == 15 and fields["bucket"] == "2026-01-14T10:00:00+00:00"
    assert float(fields["mid_high"]) == 1.3 and int(fields["tick_count"]) == 4
    small = records["candle:alderfx:EUR_USD:m1:1768208400"]
    assert float(small["mid_open"]) == 0.00012
    for name in SIDE_PRICES:
        float(small[name])


def test_current_record_uses_fixed_key(spark):
    current = serving.current_candles(_candles(spark).drop("written_at"))
    keys = sorted(r.record_key for r in serving.serving_records(current, "alderfx", current=True).collect())
    assert keys == ["candle:alderfx:EUR_USD:m1:current", "candle:alderfx:GBP_USD:m1:current"]


def test_cache_expiry_and_index(spark):
    cache = serving.recent_candles(_candles(spark))
    kept = sorted((r.instrument, r.bucket.day, r.tick_count) for r in cache.collect())
    assert kept == [("EUR_USD", 14, 4), ("GBP_USD", 14, 1)]
    index = sorted((r.index_key, r.member, r.position) for r in serving.candle_index(cache, "alderfx").collect())
    assert index == [
        ("candle_index:alderfx:EUR_USD:m1", 1768384800, 1),
        ("candle_index:alderfx:GBP_USD:m1", 1768385100, 1),
    ]


def test_index_positions_follow_time_across_days(spark):
    rows = [
        candle_row("EUR_USD", f"2026-01-{d:02d} {h:02d}:00", 1.0, 1.0, 1.0, 1.0, written="2026-01-15 00:00")
        for d in (13, 14, 12)
        for h in (23, 0, 12)
    ]
    index = serving.candle_index(m1(spark, rows), "b").orderBy("member").collect()
    assert [r.position for r in index] == list(range(1, 10))


def test_records_match_the_latest_write_of_every_minute(spark):
    import pandas as pd

    from tests.conftest import data_dir
    from tickforge.plans.serving import serving_records_job

    for scale in ("sf0.001", "odd"):
        folder = data_dir(scale)
        raw = pd.read_parquet(f"{folder}/m1_candles.parquet")
        latest = raw.sort_values("written_at").groupby(["instrument", "bucket"]).tail(1)
        expected = {
            f"candle:alderfx:{r.instrument}:m1:{int(r.bucket.timestamp())}": r for r in latest.itertuples()
        }
        got = {r.record_key: r.fields for r in serving_records_job(spark, folder).collect()}
        assert sorted(got) == sorted(expected)
        for key, fields in got.items():
            row = expected[key]
            assert fields["bucket"] == row.bucket.strftime("%Y-%m-%dT%H:%M:%S+00:00")
            assert int(fields["tick_count"]) == row.tick_count
            tied = raw[(raw.instrument == row.instrument) & (raw.bucket == row.bucket) & (raw.written_at == row.written_at)]
            assert any(all(float(fields[c]) == getattr(t, c) for c in SIDE_PRICES) for t in tied.itertuples())
