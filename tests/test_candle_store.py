"""The live candle store: what it serves, restarts, and expiry while nothing arrives."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from tests.builders import feed, price_message
from tests.conftest import data_dir
from tickforge.operators.ticks import clean_ticks
from tickforge.plans.candles import feed_to_m1_job
from tickforge.schemas import CANDLE_COLUMNS
from tickforge.sources.feed import decode_feed
from tickforge.sources.lake import read_feed
from tickforge.sources.sinks import subfolders
from tickforge.streaming import ingest
from tickforge.streaming.arrival import CANDLE_SCHEMA
from tickforge.streaming.jobs import live_candle_store_job
from tickforge.streaming.serving import latest_snapshot
from tickforge.streaming.store import read_candle_store, run_candle_store, serve_completed


def test_served_candles_equal_a_batch_replay(spark):
    lines = read_feed(spark, f"{data_dir()}/quote_feed.parquet")
    (newest,) = clean_ticks(decode_feed(lines)).agg(F.max("tick_time") - F.expr("INTERVAL 11 MINUTES")).first()
    built = feed_to_m1_job(spark, data_dir()).toPandas()
    last = built.groupby("instrument").bucket.transform("max")
    served = live_candle_store_job(spark, data_dir())
    assert served.columns == ["state", *CANDLE_COLUMNS, "written_at"]
    served = served.toPandas()
    for state, expected in (("completed", built[built.bucket <= newest]), ("current", built[built.bucket == last])):
        found = served[served.state == state]
        assert found.written_at.notna().all()
        assert set(found[CANDLE_COLUMNS].itertuples(index=False, name=None)) == set(expected.itertuples(index=False, name=None))


def _message(minute: int, price: int, instrument: str = "EUR_USD") -> str:
    level = [{"price": str(price), "liquidity": 1}]
    return price_message(time=f"2026-01-14T10:{minute:02d}:30.000000000Z", bids=level, asks=level, instrument=instrument)


def test_a_restart_loses_no_candle(spark, scratch):
    served = []
    for part in range(3):
        # Minute 19 is shared by the first two parts, minute 39 by the last two.
        lines = [(part * 100 + i, _message(part * 20 + i - 1, part * 100 + i)) for i in range(0 if part else 1, 21)]
        feed(spark, lines).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        run_candle_store(ingest.feed_stream(spark, f"{scratch}/feed"), f"{scratch}/store")
        served.append({(r.state, r.bucket.minute): (r.bid_open, r.bid_close, r.tick_count) for r in read_candle_store(spark, f"{scratch}/store").collect()})
    assert [max(m for s, m in found if s == "current") for found in served] == [19, 39, 59]
    completed = {m: v for (s, m), v in served[-1].items() if s == "completed"}
    assert sorted(completed) == list(range(49))
    assert completed[19] == (20.0, 100.0, 2) and completed[39] == (120.0, 200.0, 2)
    stored = spark.read.parquet(f"{scratch}/store/m1")
    assert stored.count() == stored.select("instrument", "bucket").distinct().count() == 49


def _minutes(spark, start: int, end: int):
    return spark.range(start, end).select(
        F.lit("EUR_USD").alias("instrument"), F.timestamp_seconds(F.col("id") * 60).alias("bucket"),
        *(F.lit(1.0).alias(c) for c in CANDLE_COLUMNS[2:-1]), F.lit(1).cast("long").alias("tick_count"),
    )


def test_candles_expire_while_nothing_arrives(spark, scratch):
    _minutes(spark, 0, 3).write.parquet(f"{scratch}/m1")
    candles = ingest.stream_source(spark, f"{scratch}/m1", CANDLE_SCHEMA)
    query = serve_completed(candles, f"{scratch}/served", f"{scratch}/checkpoint", "1 second", ttl_seconds=8)
    sizes, end = [], time.time() + 90
    while time.time() < end and (not sizes or sizes[-1] != 0):
        found = latest_snapshot(spark, f"{scratch}/served")
        if found is not None:
            sizes.append(found.count())
        time.sleep(0.5)
    query.stop()
    assert sizes[0] == 3 and sizes[-1] == 0


def test_candles_of_a_day_share_a_timer_and_expire_each_in_its_time(spark, scratch):
    _minutes(spark, 0, 3).write.parquet(f"{scratch}/m1")
    candles = ingest.stream_source(spark, f"{scratch}/m1", CANDLE_SCHEMA)
    query = serve_completed(candles, f"{scratch}/served", f"{scratch}/checkpoint", "1 second", ttl_seconds=20)
    timers, end = set(), time.time() + 150

    def wait_for(size: int) -> None:
        found = None
        while time.time() < end and (found is None or found.count() != size):
            time.sleep(0.5)
            found = latest_snapshot(spark, f"{scratch}/served")
            timers.update(s["numRowsTotal"] for p in query.recentProgress for s in p["stateOperators"])

    wait_for(3)
    time.sleep(10)
    # Minute 2 arrives again, so its time starts over.
    _minutes(spark, 2, 5).write.mode("append").parquet(f"{scratch}/m1")
    wait_for(0)
    query.stop()
    assert [spark.read.parquet(p).count() for p in subfolders(spark, f"{scratch}/served")] == [3, 5, 3, 0]
    assert max(timers) == 1
