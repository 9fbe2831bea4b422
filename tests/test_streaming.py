"""Streams run from files over several micro-batches and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.builders import candle_row, feed, iso, landed, landed_row, m1, price_message
from tickforge.operators import candles
from tickforge.operators.ticks import clean_ticks
from tickforge.schemas import CANDLE_COLUMNS, FEED, LANDED, M1_RAW
from tickforge.sources.feed import decode_feed
from tickforge.streaming import candles as live
from tickforge.config import settings
from tickforge.streaming import ingest
from tickforge.streaming.arrival import read_arrival_candles, track_arrival_candles
from tickforge.streaming.refresh import refresh_derived_tables


def _append(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def test_m1_store_survives_restart(spark, scratch):
    src, store, ck = f"{scratch}/src", f"{scratch}/m1", f"{scratch}/ck"
    first = [candle_row("EUR_USD", f"2026-01-14 10:0{i}", 1.0, 2.0, 0.5, 1.5) for i in range(3)]
    first.append(first[0])
    _append(m1(spark, first), src)
    stream = ingest.stream_source(spark, src, M1_RAW).select(*CANDLE_COLUMNS)
    live.write_m1_stream(stream, store, ck, interval=None).awaitTermination()
    _append(m1(spark, [candle_row("GBP_USD", "2026-01-14 10:00", 1.0, 1.0, 1.0, 1.0)]), src)
    stream = ingest.stream_source(spark, src, M1_RAW).select(*CANDLE_COLUMNS)
    live.write_m1_stream(stream, store, ck, interval=None).awaitTermination()
    stored = spark.read.parquet(store)
    assert stored.count() == 5
    assert sorted(os.listdir(store))[:2] == ["_spark_metadata", "instrument=EUR_USD"]


def test_feed_ticks_survive_restart(spark, scratch):
    src, out, ck = f"{scratch}/feed", f"{scratch}/ticks", f"{scratch}/ck"
    _append(feed(spark, [(1, price_message()), (2, "junk"), (3, price_message(status="invalid"))]), src)
    ingest.stream_feed_ticks(ingest.feed_stream(spark, src), out, ck).awaitTermination()
    _append(feed(spark, [(4, price_message()), (5, price_message())]), src)
    ingest.stream_feed_ticks(ingest.feed_stream(spark, src), out, ck).awaitTermination()
    assert sorted(r.seq for r in spark.read.parquet(out).collect()) == [1, 4, 5]


def test_landing_writes_every_message_and_nothing_for_empty_batches(spark, scratch):
    src, root, ck = f"{scratch}/feed", f"{scratch}/landing", f"{scratch}/ck"
    _append(feed(spark, [(1, price_message()), (2, price_message(status="non-tradeable"))]), src)
    _append(feed(spark, [(3, "")]), src)
    lines = ingest.stream_source(spark, src, FEED, max_files_per_trigger=1)
    ingest.land_raw_ticks(decode_feed(lines), root, ck, interval=None).awaitTermination()
    landed_rows = spark.read.schema(LANDED).parquet(root).collect()
    assert sorted(r.seq for r in landed_rows) == [1, 2]
    assert {r.file_name.endswith(".parquet") for r in landed_rows} == {True}
    assert all(r.ingest_date == r.written_at.date() for r in landed_rows)


def _tick_files(spark, src, chunks):
    for chunk in chunks:
        _append(landed(spark, chunk), src)


def test_event_time_candles_are_emitted_once_after_the_watermark(spark, scratch):
    src, store, ck = f"{scratch}/ticks", f"{scratch}/m1", f"{scratch}/ck"
    rows = [landed_row(i + 1, f"2026-01-14T10:{i:02d}:10Z", str(100 + i % 3), str(101 + i % 3)) for i in range(30)]
    rows.append(landed_row(5, "2026-01-14T10:04:10Z", "100", "101", file_name="again.parquet"))
    _tick_files(spark, src, [rows[:10], rows[10:20], rows[20:]])
    stream = ingest.stream_source(spark, src, LANDED, max_files_per_trigger=1)
    live.write_m1_stream(live.live_m1_candles(stream), store, ck, interval=None).awaitTermination()
    got = spark.read.parquet(store).select(*CANDLE_COLUMNS)
    expected = candles.build_candles(clean_ticks(landed(spark, rows)), one_tick_per_seq=True).filter(
        # Final watermark 10:29:10 - 10 min: minutes ending by 10:19:10 are out.
        F.col("bucket") + F.expr("INTERVAL 1 MINUTE") <= F.lit("2026-01-14 10:19:10").cast("timestamp")
    )
    assert sorted(got.collect()) == sorted(expected.collect())


def test_arrival_stream_matches_batch_over_several_batches(spark, scratch):
    src, ck = f"{scratch}/ticks", f"{scratch}/ck"
    order = [(1, "10:00:05"), (2, "10:00:20"), (3, "10:01:00"), (4, "10:00:30"), (5, "10:01:30"),
             (6, "10:02:00"), (7, "10:02:10"), (8, "10:05:00")]
    rows = [landed_row(seq, iso(t), str(100 + seq), str(102 + seq)) for seq, t in order]
    rows += [landed_row(100 + seq, iso(t), str(100 + seq), str(102 + seq), instrument="GBP_USD") for seq, t in order[:3]]
    _tick_files(spark, src, [rows[:2], rows[2:5], rows[5:] + [rows[3]]])
    stream = ingest.stream_source(spark, src, LANDED, max_files_per_trigger=1)
    track_arrival_candles(stream, f"{scratch}/out", ck, by_file=False).awaitTermination()
    got = read_arrival_candles(spark, f"{scratch}/out")
    expected = candles.arrival_candles(clean_ticks(landed(spark, rows)))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_refresh_rebuilds_only_for_new_files(spark, scratch):
    src, root, ck = f"{scratch}/m1src", f"{scratch}/derived", f"{scratch}/ck"
    _append(m1(spark, [candle_row("EUR_USD", "2026-01-14 01:00", 1.0, 2.0, 0.5, 1.5)]), src)
    refresh_derived_tables(spark, src, root, ck).awaitTermination()
    gold = f"{root}/gold/session_patterns"
    first = os.path.getmtime(gold)
    refresh_derived_tables(spark, src, root, ck).awaitTermination()
    assert os.path.getmtime(gold) == first
    _append(m1(spark, [candle_row("EUR_USD", "2026-01-15 01:00", 1.0, 2.0, 0.5, 1.5)]), src)
    refresh_derived_tables(spark, src, root, ck).awaitTermination()
    assert spark.read.parquet(gold).count() == 2
    checks = spark.read.parquet(f"{root}/quality/candle_checks")
    assert checks.filter(F.col("failures") > 0).count() == 0


def test_current_candle_table_across_batches(spark, scratch):
    from tickforge.operators.serving import current_candles
    from tickforge.streaming.serving import read_current_candles, track_current_candles

    src, root, ck = f"{scratch}/ticks", f"{scratch}/current", f"{scratch}/ck"
    rows = [
        landed_row(1, "2026-01-14T10:00:05Z", "100", "102"),
        landed_row(2, "2026-01-14T10:01:05Z", "101", "103"),
        landed_row(3, "2026-01-14T10:01:10Z", "99", "104"),
        landed_row(4, "2026-01-14T10:01:20Z", "98", "100", instrument="GBP_USD"),
        landed_row(5, "2026-01-14T10:01:30Z", "105", "106"),
    ]
    copy = landed_row(3, "2026-01-14T10:01:10Z", "99", "104", file_name="again.parquet")
    _tick_files(spark, src, [rows[:2], rows[2:4], [rows[4], copy]])
    stream = ingest.stream_source(spark, src, LANDED, max_files_per_trigger=1)
    track_current_candles(stream, root, ck).awaitTermination()
    got = read_current_candles(spark, root)
    expected = current_candles(candles.build_candles(clean_ticks(landed(spark, rows))))
    assert sorted(got.collect()) == sorted(expected.collect())
    eur = [r for r in got.collect() if r.instrument == "EUR_USD"][0]
    assert (eur.tick_count, eur.bid_open, eur.bid_close, eur.bid_low) == (3, 101.0, 105.0, 99.0)


def test_replayed_batch_leaves_current_candles_unchanged(spark):
    from tickforge.streaming.serving import update_current

    ticks = clean_ticks(landed(spark, [landed_row(1, "2026-01-14T10:00:05Z", "100", "102")]))
    first = update_current(None, ticks)
    more = clean_ticks(landed(spark, [landed_row(2, "2026-01-14T10:00:06Z", "101", "102")]))
    once = update_current(first, more).collect()
    again = update_current(first, more).collect()
    assert once == again and once[0].tick_count == 2


def test_recent_cache_across_batches(spark, scratch):
    from tickforge.operators.serving import recent_candles
    from tickforge.streaming.serving import read_recent_candles, track_recent_candles

    src, root, ck = f"{scratch}/m1", f"{scratch}/recent", f"{scratch}/ck"
    first = [
        candle_row("EUR_USD", "2026-01-12 10:00", 1.0, 1.0, 1.0, 1.0, written="2026-01-12 10:15"),
        candle_row("EUR_USD", "2026-01-14 10:00", 1.0, 1.0, 1.0, 1.0, written="2026-01-14 10:15"),
    ]
    second = [
        candle_row("EUR_USD", "2026-01-14 10:00", 2.0, 2.0, 2.0, 2.0, written="2026-01-14 10:30"),
        candle_row("GBP_USD", "2026-01-14 11:00", 3.0, 3.0, 3.0, 3.0, written="2026-01-14 11:15"),
    ]
    _append(m1(spark, first), src)
    _append(m1(spark, second), src)
    stream = ingest.stream_source(spark, src, M1_RAW, max_files_per_trigger=1)
    track_recent_candles(stream, root, ck).awaitTermination()
    got = read_recent_candles(spark, root)
    expected = recent_candles(m1(spark, first + second))
    assert sorted(got.collect()) == sorted(expected.collect())
    assert sorted((r.instrument, r.mid_open) for r in got.collect()) == [("EUR_USD", 2.0), ("GBP_USD", 3.0)]


def test_files_per_batch_and_restarts_change_no_arrival_candle(spark, scratch):
    import random

    draw = random.Random(6)
    files = []
    for n in range(8):
        # Some ticks come late, in a lower place than ticks of earlier files, and some come again.
        seqs = draw.sample(range(n * 10, n * 10 + 30), 12)
        times = {seq: iso(f"10:{(seq + seq % 7 // 6 * 3) % 60 // 12:02d}:{seq % 60:02d}") for seq in seqs}
        files.append([landed_row(seq, times[seq], 100 + seq, 102 + seq, instrument=["EUR_USD", "XAU_USD"][seq % 2], file_name=f"f{n}.parquet") for seq in seqs])
    first, folded = set(), {}
    for rows in files:
        for row in sorted(rows):
            if row[0] not in first:
                first.add(row[0])
                minute, bid = row[2][:16], float(row[3][0]["price"])
                runs = folded.setdefault(row[9], [])
                if runs and runs[-1][0] == minute:
                    runs[-1][2:] = [bid, runs[-1][3] + 1]
                else:
                    runs.append([minute, bid, bid, 1])
    expected = sorted((k, *run) for k, runs in folded.items() for run in runs[:-1])

    for name, per_batch in (("one", 1), ("three", 3), ("all", 100)):
        for part in (files[:5], files[5:]):
            # The second part arrives after the stream has stopped; it goes on from its checkpoint.
            _tick_files(spark, f"{scratch}/{name}", part)
            stream = ingest.stream_source(spark, f"{scratch}/{name}", LANDED, max_files_per_trigger=per_batch)
            track_arrival_candles(stream, f"{scratch}/{name}-out", f"{scratch}/{name}-ck").awaitTermination()
        found = read_arrival_candles(spark, f"{scratch}/{name}-out").collect()
        assert sorted((r.instrument, f"{r.bucket:%Y-%m-%dT%H:%M}", r.bid_open, r.bid_close, r.tick_count) for r in found) == expected, name


def test_a_backlog_is_written_by_several_tasks(spark, scratch):
    rows = decode_feed(feed(spark, [(i, price_message()) for i in range(400)]))
    for name, rows_per_file in (("small", 1000), ("backlog", 50)):
        # Rows this few would otherwise be brought together again.
        with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
            ingest.land_batch(rows, f"{scratch}/{name}", rows_per_file)
        assert spark.read.parquet(f"{scratch}/{name}").count() == 400
    files = {name: sum(f.endswith(".parquet") for _, _, found in os.walk(f"{scratch}/{name}") for f in found) for name in ("small", "backlog")}
    assert files["small"] == 1 and files["backlog"] > 2
