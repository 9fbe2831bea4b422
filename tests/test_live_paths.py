"""Live paths over tables stored as folders, several brokers and lakes without history."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.builders import candle_row, feed, iso, landed, landed_row, m1, price_message
from tickforge.functions.quotes import parse_price
from tickforge.operators import candles, compaction
from tickforge.schemas import BRONZE_COLUMNS, COMPACTION_REQUEST, LANDED
from tickforge.sources.feed import decode_feed
from tickforge.sources.lake import read_raw_ticks
from tickforge.streaming import ingest
from tickforge.streaming.arrival import read_arrival_candles, track_arrival_candles
from tickforge.streaming.candles import live_m1_candles
from tickforge.streaming.serving import KEPT, read_current_candles, read_recent_candles, track_current_candles, track_recent_candles


def _write_in_order(spark, path, groups):
    for i, rows in enumerate(groups):
        landed(spark, rows).coalesce(1).write.mode("append").parquet(path)
        newest = max((os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")), key=os.path.getmtime)
        os.utime(newest, (1_700_000_000 + i, 1_700_000_000 + i))


def test_streams_read_folders_named_like_files(spark, scratch):
    rows = feed(spark, [(i, price_message()) for i in range(6)])
    rows.repartition(3).write.parquet(f"{scratch}/quote_feed.parquet")
    stream = ingest.feed_stream(spark, f"{scratch}/quote_feed.parquet")
    ingest.stream_feed_ticks(stream, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/out").collect()) == list(range(6))


def test_candles_without_flush_time_keep_open_and_close(spark):
    rows = m1(spark, [candle_row("EUR_USD", f"2026-01-14 10:0{i}", i + 1, i + 1, i + 1, i + 1) for i in range(3)])
    rows = rows.withColumn("written_at", F.lit(None).cast("timestamp"))
    (m5,) = candles.resample(candles.stage_m1(rows), "5 minutes").collect()
    assert (m5.open, m5.close) == (1.0, 3.0)


def test_arrival_candles_count_both_brokers_ticks(spark, scratch):
    first = [landed_row(1, iso("10:00:01"), 100, 102), landed_row(4, iso("10:00:04"), 101, 103)]
    second = [landed_row(2, iso("10:00:02"), 99, 101, broker="other"), landed_row(4, iso("10:00:04"), 101, 103), landed_row(5, iso("10:01:00"), 1, 2)]
    _write_in_order(spark, f"{scratch}/ticks", [first, second])
    stream = ingest.stream_source(spark, f"{scratch}/ticks", LANDED, max_files_per_trigger=1)
    track_arrival_candles(stream, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    (candle,) = read_arrival_candles(spark, f"{scratch}/out").collect()
    assert (candle.tick_count, candle.bid_low) == (3, 99.0)


def test_quiet_instrument_moves_on_and_old_snapshots_go(spark, scratch):
    batches = [[landed_row(1, iso("11:00:00"), 1, 2, instrument="XAU_USD")]]
    batches += [[landed_row(10 + i, iso(f"12:{i:02d}:00"), 1, 2)] for i in range(KEPT + 1)]
    batches += [[landed_row(50, iso("11:30:00"), 3, 4, instrument="XAU_USD")]]
    _write_in_order(spark, f"{scratch}/ticks", batches)
    stream = ingest.stream_source(spark, f"{scratch}/ticks", LANDED, max_files_per_trigger=1)
    track_current_candles(stream, f"{scratch}/current", f"{scratch}/ck").awaitTermination()
    found = {r.instrument: r.bid_open for r in read_current_candles(spark, f"{scratch}/current").collect()}
    assert found == {"XAU_USD": 3.0, "EUR_USD": 1.0}
    assert len([f for f in os.listdir(f"{scratch}/current") if f.startswith("snapshot")]) <= KEPT


def test_no_tick_yet_is_an_empty_table(spark, scratch):
    assert read_current_candles(spark, f"{scratch}/nothing").count() == 0


def test_first_compaction_needs_no_history(spark, scratch):
    rows = landed(spark, [landed_row(1, iso("10:00:01"), 1, 2), landed_row(2, iso("10:00:02"), 1, 2)])
    one = rows.first()
    request = spark.createDataFrame([(1, one.broker, one.instrument, one.ingest_date, False, one.written_at)], COMPACTION_REQUEST)
    result = compaction.compact_ticks(spark, f"{scratch}/bronze", rows, request)
    assert result.report.first().row_count == 2
    assert read_raw_ticks(spark, result.bronze_path).select(*BRONZE_COLUMNS).count() == 2


def test_feed_lines_hold_exactly_one_object(spark):
    good = price_message()
    # Made-up broken lines.
    lines = [(1, good), (2, f"{good} {good}"), (3, good + "}"), (4, good.replace('"', "'")), (5, f"{good},{good}"), (6, f" {good}\n")]
    assert sorted(r.seq for r in decode_feed(feed(spark, lines)).collect()) == [1, 6]


def test_prices_are_decimal_numbers(spark):
    texts = ["1.5", "1.5d", "0x1p3", "1e-3", "NaN", "-2", "x", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_price(F.col("t")).alias("p")).collect()
    assert [r.p for r in rows] == [1.5, None, None, 0.001, None, -2.0, None, None]


def test_live_candles_reach_the_recent_cache_across_a_restart(spark, scratch):
    minutes = [[landed_row(10 * m + i, iso(f"10:{m:02d}:0{i}"), m + i, m + i + 1) for i in range(3)] for m in range(20)]

    def run():
        stream = ingest.stream_source(spark, f"{scratch}/ticks", LANDED)
        track_recent_candles(live_m1_candles(stream), f"{scratch}/recent", f"{scratch}/ck").awaitTermination()
        return {r.bucket.minute: (r.tick_count, r.bid_open) for r in read_recent_candles(spark, f"{scratch}/recent").collect()}

    # The restart falls inside minute 12, and its file repeats a tick.
    _write_in_order(spark, f"{scratch}/ticks", [sum(minutes[:12], []) + minutes[12][:1]])
    first = run()
    _write_in_order(spark, f"{scratch}/ticks", [minutes[12] + sum(minutes[13:], []), [landed_row(900, iso("11:00:00"), 1, 2)]])
    second = run()
    assert 0 < len(first) < 12 and first.items() <= second.items()
    assert second == {m: (3, float(m)) for m in range(20)}


def test_fan_out_resumes_without_loss_or_repeats(spark, scratch):
    def run():
        lines = ingest.feed_stream(spark, f"{scratch}/feed")
        for query in ingest.start_ingest(lines, f"{scratch}/landing", f"{scratch}/inbox", f"{scratch}/ck", None):
            query.awaitTermination()

    for rows in ([1, 2, 3], [4, 5]):
        feed(spark, [(i, price_message()) for i in rows]).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        run()
    landed_rows = spark.read.schema(LANDED).parquet(f"{scratch}/landing").collect()
    received = spark.read.schema(ingest.INBOX).parquet(f"{scratch}/inbox").collect()
    assert sorted(r.seq for r in landed_rows) == sorted(r.seq for r in received) == [1, 2, 3, 4, 5]
