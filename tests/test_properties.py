"""Randomised checks of candles and session statistics against plain pandas."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.builders import candle_row, landed, landed_row, m1
from tickforge.operators import candles, sessions
from tickforge.operators.ticks import clean_ticks

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

tick = st.tuples(
    st.sampled_from(["EUR_USD", "GBP_USD"]),
    st.integers(0, 5 * 60 - 1),
    st.integers(90, 110),
    st.integers(0, 4),
)


@SLOW
@given(st.lists(tick, min_size=1, max_size=60), st.data())
def test_event_time_candles_match_pandas(spark, ticks, data):
    rows, plain = [], []
    for seq, (inst, second, bid, spread) in enumerate(ticks, start=1):
        t = f"2026-01-14T10:{second // 60:02d}:{second % 60:02d}Z"
        rows.append(landed_row(seq, t, str(bid), str(bid + spread), instrument=inst))
        plain.append((inst, second, seq, float(bid), float(bid + spread)))
        if data.draw(st.booleans()):
            rows.append(landed_row(seq, t, str(bid), str(bid + spread), instrument=inst, file_name="again"))
    got = candles.build_candles(clean_ticks(landed(spark, rows)), one_tick_per_seq=True).toPandas()

    df = pd.DataFrame(plain, columns=["instrument", "second", "seq", "bid", "ask"])
    df["mid"] = (df.bid + df.ask) / 2
    df["minute"] = df.second // 60
    df = df.sort_values(["second", "seq"])
    expected = {}
    for (inst, minute), g in df.groupby(["instrument", "minute"]):
        expected[(inst, minute)] = (
            g.bid.iloc[0], g.bid.max(), g.bid.min(), g.bid.iloc[-1],
            g.mid.iloc[0], g.mid.max(), g.mid.min(), g.mid.iloc[-1], len(g),
        )
    actual = {
        (r.instrument, r.bucket.minute): (
            r.bid_open, r.bid_high, r.bid_low, r.bid_close,
            r.mid_open, r.mid_high, r.mid_low, r.mid_close, r.tick_count,
        )
        for r in got.itertuples()
    }
    assert actual == expected


day = st.tuples(st.integers(0, 40), st.integers(0, 23), st.integers(100, 120), st.integers(0, 6), st.integers(0, 6))


@SLOW
@given(st.lists(day, min_size=1, max_size=25, unique_by=lambda d: (d[0], d[1])))
def test_session_stats_match_pandas(spark, days):
    rows = []
    for offset, hour, open_, up, down in days:
        date = dt.date(2026, 1, 5) + dt.timedelta(days=offset)
        t = f"{date} {hour:02d}:30"
        rows.append(candle_row("EUR_USD", t, open_, open_ + up, open_ - down, open_ + (up - down) / 2))
    pairs = sessions.assign_sessions(candles.stage_m1(m1(spark, rows)))
    stats = sessions.session_stats(sessions.session_candles(pairs)).toPandas()

    starts = {name: (a, b) for name, a, b in [("tokyo", 0, 540), ("london", 480, 1020), ("new_york", 780, 1320), ("london_ny_overlap", 780, 1020)]}
    plain = []
    for offset, hour, open_, up, down in days:
        minute = hour * 60 + 30
        for name, (a, b) in starts.items():
            if a <= minute < b:
                plain.append((name, offset, minute, open_, open_ + up, open_ - down, open_ + (up - down) / 2))
    df = pd.DataFrame(plain, columns=["session", "day", "minute", "o", "h", "l", "c"]).sort_values(["session", "day", "minute"])
    for name, g in df.groupby("session"):
        per_day = g.groupby("day").agg(o=("o", "first"), h=("h", "max"), l=("l", "min"), c=("c", "last")).reset_index()
        prev = per_day.c.shift()
        rng = per_day.h - per_day.l
        tr = pd.concat([rng, (per_day.h - prev).abs(), (per_day.l - prev).abs()], axis=1).max(axis=1)
        atr = tr.rolling(5, min_periods=1).mean()
        got = stats[stats.session_name == name].sort_values("trading_date")
        assert list(got.true_range) == list(tr)
        assert all(abs(a - b) < 1e-9 for a, b in zip(got.atr_5, atr))
        assert list(got.close) == list(per_day.c)


minute_candle = st.tuples(st.integers(0, 119), st.integers(100, 110), st.integers(0, 3), st.integers(0, 3), st.integers(0, 2))


@SLOW
@given(st.lists(minute_candle, min_size=1, max_size=40, unique_by=lambda c: c[0]))
def test_resampling_matches_pandas(spark, minutes):
    rows = []
    for minute, o, up, down, tick in minutes:
        t = (dt.datetime(2026, 1, 14, 9, 0) + dt.timedelta(minutes=minute)).strftime("%Y-%m-%d %H:%M")
        rows.append(candle_row("EUR_USD", t, o, o + up, o - down, o + tick, spread=0.5))
    std = candles.stage_m1(m1(spark, rows))
    df = pd.DataFrame([(m, o, o + u, o - d, o + t) for m, o, u, d, t in minutes], columns=["m", "o", "h", "l", "c"]).sort_values("m")
    for width, label in ((5, "5 minutes"), (15, "15 minutes"), (60, "1 hour")):
        got = {
            (r.candle_open.hour * 60 + r.candle_open.minute - 540): (r.open, r.high, r.low, r.close)
            for r in candles.resample(std, label).collect()
        }
        expected = {
            int(b * width): (g.o.iloc[0], g.h.max(), g.l.min(), g.c.iloc[-1])
            for b, g in df.groupby(df.m // width)
        }
        assert got == expected, label
