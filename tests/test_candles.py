"""Candle building, arrival-order candles and New York alignment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.builders import book, candle_row, iso, landed, landed_row, m1, ts
from tickforge.operators import candles
from tickforge.operators.serving import current_candles
from tickforge.operators.ticks import clean_ticks

# Eight ticks of one instrument in arrival order; seq 6 arrives late.
LATE_TICKS = [
    (1, "10:00:05", 100, 102),
    (2, "10:00:20", 104, 105),
    (3, "10:00:40", 103, 108),
    (4, "10:00:59.999999999", 99, 100),
    (5, "10:01:00", 101, 102),
    (6, "10:00:30", 90, 91),
    (7, "10:01:30", 102, 103),
    (8, "10:05:00", 106, 106),
]


def late_ticks(spark):
    rows = [landed_row(seq, iso(t), str(b), str(a)) for seq, t, b, a in LATE_TICKS]
    return clean_ticks(landed(spark, rows))


def _mid(rows):
    return [(r.bucket.strftime("%H:%M"), r.mid_open, r.mid_high, r.mid_low, r.mid_close, r.tick_count) for r in rows]


def test_event_time_candles(spark):
    out = candles.build_candles(late_ticks(spark)).orderBy("bucket").collect()
    assert _mid(out) == [
        ("10:00", 101.0, 105.5, 90.5, 99.5, 5),
        ("10:01", 101.5, 102.5, 101.5, 102.5, 2),
        ("10:05", 106.0, 106.0, 106.0, 106.0, 1),
    ]
    # Mid high is the highest per-tick mid, not the mean of bid and ask highs (106).
    assert out[0].bid_high == 104.0 and out[0].ask_high == 108.0


def test_copies_of_a_tick_count_once(spark):
    rows = [landed_row(seq, iso(t), str(b), str(a)) for seq, t, b, a in LATE_TICKS]
    rows += [landed_row(1, iso("10:00:05"), "100", "102", file_name="20260114_100200.parquet")]
    out = candles.build_candles(clean_ticks(landed(spark, rows)), one_tick_per_seq=True)
    assert out.filter(F.col("bucket") == ts("2026-01-14 10:00:00")).first().tick_count == 5


def test_arrival_order_candles(spark):
    out = candles.arrival_candles(late_ticks(spark), block_size=2).collect()
    got = sorted(_mid(out), key=lambda r: (r[5], r[0], r[1]))
    assert sorted(got) == sorted(
        [
            ("10:00", 101.0, 105.5, 99.5, 99.5, 4),
            ("10:01", 101.5, 101.5, 101.5, 101.5, 1),
            ("10:00", 90.5, 90.5, 90.5, 90.5, 1),
            ("10:01", 102.5, 102.5, 102.5, 102.5, 1),
        ]
    )


def test_current_candle_is_latest_minute(spark):
    (row,) = current_candles(candles.build_candles(late_ticks(spark))).collect()
    assert row.bucket.strftime("%H:%M") == "10:05" and row.tick_count == 1


def fold_arrival(ticks):
    """Plain Python fold of (instrument, seq, minute, mid) ticks, one at a time."""
    open_by_inst, closed = {}, []
    for inst, seq, minute, mid in sorted(ticks, key=lambda t: t[1]):
        cur = open_by_inst.get(inst)
        if cur is not None and cur[0] != minute:
            closed.append((inst,) + tuple(cur))
            cur = None
        if cur is None:
            cur = [minute, mid, mid, mid, mid, 0]
        cur[2], cur[3], cur[4], cur[5] = max(cur[2], mid), min(cur[3], mid), mid, cur[5] + 1
        open_by_inst[inst] = cur
    return sorted(closed)


def test_arrival_candles_match_a_plain_fold(spark):
    """Random-order ticks of three instruments, with copies and tiny blocks."""
    import random

    rnd = random.Random(7)
    rows, plain = [], []
    for seq in range(1, 400):
        inst = rnd.choice(["A", "B", "C"])
        minute = rnd.choice([0, 0, 1, 1, 2, 3, 5])
        second = rnd.randint(0, 59)
        bid = rnd.randint(100, 120)
        t = f"2026-01-14T10:{minute:02d}:{second:02d}Z"
        rows.append(landed_row(seq, t, str(bid), str(bid + 2), instrument=inst))
        if seq % 11 == 0:
            rows.append(landed_row(seq, t, str(bid), str(bid + 2), instrument=inst, file_name="again.parquet"))
        plain.append((inst, seq, minute, bid + 1.0))
    ticks = clean_ticks(landed(spark, rows))
    for block in (3, 50, 1 << 20):
        out = candles.arrival_candles(ticks, block_size=block).collect()
        got = sorted(
            (r.instrument, r.bucket.minute, r.mid_open, r.mid_high, r.mid_low, r.mid_close, r.tick_count) for r in out
        )
        assert got == fold_arrival(plain)


def test_in_order_arrival_equals_event_time_without_last_minute(spark):
    rows = [
        landed_row(i + 1, f"2026-01-14T10:{i // 4:02d}:{(i % 4) * 10:02d}Z", str(100 + i % 3), str(102 + i % 5))
        for i in range(40)
    ]
    ticks = clean_ticks(landed(spark, rows))
    event = candles.build_candles(ticks).filter(F.col("bucket") < ts("2026-01-14 10:09:00"))
    arrival = candles.arrival_candles(ticks, block_size=7)
    assert sorted(event.collect()) == sorted(arrival.collect())


# UTC input -> shifted New York time, trading date, H4 wall label, H4 instant label, D1 label.
NEW_YORK_CASES = [
    ("2026-01-14 21:59", "2026-01-13 23:59", "2026-01-13", "2026-01-14 13:00", "2026-01-14 18:00", "2026-01-13 22:00"),
    ("2026-01-14 22:00", "2026-01-14 00:00", "2026-01-14", "2026-01-14 17:00", "2026-01-14 22:00", "2026-01-14 22:00"),
    ("2026-07-15 21:00", "2026-07-15 00:00", "2026-07-15", "2026-07-15 17:00", "2026-07-15 21:00", "2026-07-15 21:00"),
    ("2026-03-08 07:00", "2026-03-07 10:00", "2026-03-07", "2026-03-08 01:00", "2026-03-08 06:00", "2026-03-07 22:00"),
    ("2026-03-08 09:00", "2026-03-07 12:00", "2026-03-07", "2026-03-08 05:00", "2026-03-08 09:00", "2026-03-07 22:00"),
    ("2026-11-01 05:30", "2026-10-31 08:30", "2026-10-31", "2026-11-01 01:00", "2026-11-01 05:00", "2026-10-31 21:00"),
    ("2026-11-01 06:30", "2026-10-31 08:30", "2026-10-31", "2026-11-01 01:00", "2026-11-01 05:00", "2026-10-31 21:00"),
]


def _fmt(value) -> str:
    return value.strftime("%Y-%m-%d %H:%M")


def test_new_york_alignment(spark):
    for i, (utc, shifted, date, wall, instant, daily) in enumerate(NEW_YORK_CASES):
        std = candles.stage_m1(m1(spark, [candle_row(f"I{i}", utc, 1.0, 1.0, 1.0, 1.0)]))
        (adj,) = candles.adjust_candles(std).collect()
        assert _fmt(adj.shifted_ny) == shifted and str(adj.trading_date) == date
        adjusted = candles.adjust_candles(std)
        (h4,) = candles.resample_aligned(adjusted, label="wall").collect()
        (h4i,) = candles.resample_aligned(adjusted, label="instant").collect()
        (d1,) = candles.resample_daily(adjusted).collect()
        assert _fmt(h4.candle_open) == wall, utc
        assert _fmt(h4i.candle_open) == instant, utc
        assert _fmt(d1.candle_open) == daily, utc
        tagged = {r.timeframe: _fmt(r.candle_open) for r in candles.all_timeframes(adjusted).collect()}
        assert tagged["H4"] == wall and tagged["D1"] == daily


def test_rollup_chains_agree(spark):
    rows = []
    for minute in range(0, 180, 1):
        base = 100 + (minute * 7 % 13) / 4
        t = dt.datetime(2026, 1, 14, 9, 0) + dt.timedelta(minutes=minute)
        rows.append(candle_row("EUR_USD", t.strftime("%Y-%m-%d %H:%M"), base, base + 1, base - 1, base + 0.25, spread=0.5))
    std = candles.stage_m1(m1(spark, rows))
    direct = candles.resample(std, "1 hour")
    via_m5 = candles.resample(
        candles.resample(std, "5 minutes").withColumn("tick_count", F.lit(1)), "1 hour"
    )
    assert sorted(direct.collect()) == sorted(via_m5.collect())
    assert sorted(direct.collect()) == sorted(candles.resample(std.repartition(5), "1 hour").collect())


def test_reopened_minute_opens_with_first_write_and_closes_with_last(spark):
    rows = [
        candle_row("EUR_USD", "2026-01-14 10:00", 1.0, 2.0, 0.5, 1.5, written="2026-01-14 10:15"),
        candle_row("EUR_USD", "2026-01-14 10:04", 3.0, 3.0, 3.0, 3.0, written="2026-01-14 10:15"),
        candle_row("EUR_USD", "2026-01-14 10:04", 4.0, 4.0, 4.0, 4.0, written="2026-01-14 10:30"),
        candle_row("EUR_USD", "2026-01-14 10:00", 9.0, 9.0, 9.0, 9.0, written="2026-01-14 10:30"),
    ]
    (row,) = candles.resample(candles.stage_m1(m1(spark, rows)), "5 minutes").collect()
    assert (row.open, row.high, row.low, row.close) == (1.0, 9.0, 0.5, 4.0)


def test_empty_book_and_bad_rows_do_not_make_candles(spark):
    rows = [
        landed_row(1, iso("10:00:05"), "1", "2"),
        landed_row(2, iso("10:00:06"), None, "2", bids=[]),
        landed_row(3, "x", "1", "2"),
        landed_row(4, iso("10:00:07"), "1", "2", asks=book("x")),
    ]
    (row,) = candles.build_candles(clean_ticks(landed(spark, rows))).collect()
    assert row.tick_count == 1


def test_repair_joins_split_candles_and_prefers_ticks(spark):
    late = candle_row("EUR_USD", "2026-01-14 10:00", 5, 9, 4, 6, ticks=2, written="2026-01-14 10:30")
    store = m1(spark, [
        late,
        late,
        candle_row("EUR_USD", "2026-01-14 10:00", 7, 8, 3, 7, ticks=3, written="2026-01-14 10:15"),
        candle_row("EUR_USD", "2026-01-14 10:01", 1, 0, 2, 1),  # high below low stays
        candle_row("EUR_USD", "2026-01-14 10:02", 1, 1, 1, 1),
    ])
    ticks = m1(spark, [candle_row("EUR_USD", f"2026-01-14 10:0{k}", 2, 2, 2, 2) for k in (2, 3)]).drop("written_at")
    found = candles.repair_m1(store, ticks).collect()
    got = {r.bucket.minute: (r.mid_open, r.mid_high, r.mid_low, r.mid_close, r.tick_count, r.origin) for r in found}
    assert len(found) == 4 and got == {
        0: (7, 9, 3, 6, 5, "store"),
        1: (1, 0, 2, 1, 1, "store"),
        2: (2, 2, 2, 2, 1, "ticks"),
        3: (2, 2, 2, 2, 1, "ticks"),
    }
