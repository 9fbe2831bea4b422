"""Standing quotes do not depend on how time is cut into blocks."""

from __future__ import annotations

import datetime as dt
import random

from tickforge.operators.brokers import best_quotes, standing_quotes

START = dt.datetime(2026, 1, 14, 21, 59)


def ticks(spark):
    draw = random.Random(2)
    rows = [
        (draw.choice("abc"), draw.choice(["EUR_USD", "XAU_USD"]), START + dt.timedelta(seconds=draw.randint(0, 120)), float(draw.randint(1, 9)), float(draw.randint(5, 12)))
        for _ in range(300)
    ]
    return spark.createDataFrame(rows + rows[:20], "broker string, instrument string, tick_time timestamp, bid double, ask double")


def test_blocks_change_nothing(spark):
    rows = ticks(spark)
    small, large = (sorted(standing_quotes(rows, "abc", size).collect(), key=str) for size in (7, 10_000_000))
    assert small == large and len(small) == rows.select("instrument", "tick_time").distinct().count()
    # The trading day ends at 22:00 UTC in winter, and quotes with it.
    begins = {}
    for r in sorted(small, key=lambda r: r.tick_time):
        begins.setdefault((r.instrument, r.trading_date), r)
    assert len(begins) == 4 and all(sum(b is not None for b in r.bids) < 3 for r in begins.values())


def test_best_prices_by_hand(spark):
    at = lambda s: START - dt.timedelta(hours=5) + dt.timedelta(seconds=s)
    rows = [("a", "X", at(0), 1.0, 3.0), ("b", "X", at(1), 2.0, 4.0), ("a", "X", at(2), 2.0, 2.5), ("a", "X", at(2), 1.5, 2.4)]
    found = best_quotes(spark.createDataFrame(rows, "broker string, instrument string, tick_time timestamp, bid double, ask double"), ["a", "b"])
    assert [tuple(r)[2:] for r in found.orderBy("tick_time").collect()] == [(1.0, 3.0, "a", "a", 1), (2.0, 3.0, "b", "a", 2), (2.0, 2.4, "a", "a", 2)]
