"""Session membership, statistics, breakouts and regimes."""

from __future__ import annotations

from tests.builders import candle_row, m1
from tickforge.operators import sessions
from tickforge.operators.candles import stage_m1


def _std(spark, rows):
    return stage_m1(m1(spark, rows))


def test_session_membership(spark):
    cases = {
        "00:00": ["tokyo"],
        "07:59": ["tokyo"],
        "08:00": ["london", "tokyo"],
        "08:59": ["london", "tokyo"],
        "09:00": ["london"],
        "12:59": ["london"],
        "13:00": ["london", "london_ny_overlap", "new_york"],
        "16:59": ["london", "london_ny_overlap", "new_york"],
        "17:00": ["new_york"],
        "21:59": ["new_york"],
        "22:00": [],
        "23:59": [],
    }
    rows = [candle_row("EUR_USD", f"2026-01-14 {t}", 1.0, 1.0, 1.0, 1.0) for t in cases]
    pairs = sessions.assign_sessions(_std(spark, rows)).collect()
    got = {}
    for r in pairs:
        got.setdefault(r.candle_open.strftime("%H:%M"), []).append(r.session_name)
    for t, expected in cases.items():
        assert sorted(got.get(t, [])) == expected, t


# Six Tokyo sessions with a gap, a flat day, a weekend and a tie in ATR.
TOKYO = [
    ("2026-01-05", 100, 104, 100, 102, 4, 0.5, 4, 0.0, "low"),
    ("2026-01-06", 108, 110, 108, 110, 8, 1.0, 6, 0.4, "normal"),
    ("2026-01-07", 107, 107, 107, 107, 3, None, 5, 0.2, "low"),
    ("2026-01-08", 100, 105, 92, 92, 15, 0.0, 7.5, 0.6, "normal"),
    ("2026-01-09", 100, 102, 94, 96, 10, 0.25, 8, 0.8, "high"),
    ("2026-01-12", 96, 98, 94, 97, 4, 0.75, 8, 0.8, "high"),
]


def _tokyo_candles(spark, cases):
    rows = [candle_row("EUR_USD", f"{d} 01:00", float(o), float(h), float(lo), float(c)) for d, o, h, lo, c, *_ in cases]
    return sessions.session_candles(sessions.assign_sessions(_std(spark, rows)))


def test_stats_and_regimes(spark):
    stats = sessions.session_stats(_tokyo_candles(spark, TOKYO))
    patterns = {str(r.trading_date): r for r in sessions.session_patterns(stats).collect()}
    by_date = {str(r.trading_date): r for r in stats.collect()}
    for d, _, _, _, _, tr, cvr, atr, rank, regime in TOKYO:
        s = by_date[d]
        assert s.true_range == tr and s.close_vs_range == cvr and s.atr_5 == atr, d
        assert abs(patterns[d].session_atr_rank - rank) < 1e-12, d
        assert patterns[d].session_vol_regime == regime, d
    assert by_date["2026-01-05"].prev_close is None
    assert by_date["2026-01-12"].prev_close == 96


def test_later_rows_change_earlier_regimes_and_bounds_are_normal(spark):
    stats = sessions.session_stats(_tokyo_candles(spark, TOKYO[:5]))
    patterns = {str(r.trading_date): r for r in sessions.session_patterns(stats).collect()}
    assert patterns["2026-01-07"].session_atr_rank == 0.25
    assert patterns["2026-01-08"].session_atr_rank == 0.75
    assert patterns["2026-01-07"].session_vol_regime == "normal"
    assert patterns["2026-01-08"].session_vol_regime == "normal"


def test_breakouts(spark):
    rows = [
        candle_row("EUR_USD", "2026-01-05 01:00", 102, 104, 100, 102),
        candle_row("EUR_USD", "2026-01-05 10:00", 102, 106, 99, 102),
        candle_row("EUR_USD", "2026-01-05 18:00", 102, 106, 99, 102),
        candle_row("EUR_USD", "2026-01-06 01:00", 109, 110, 108, 109),
        candle_row("EUR_USD", "2026-01-06 18:00", 105, 109, 101, 105),
    ]
    stats = sessions.session_stats(sessions.session_candles(sessions.assign_sessions(_std(spark, rows))))
    got = {
        (str(r.trading_date), r.session_name): (r.broke_prev_high, r.broke_prev_low)
        for r in sessions.session_patterns(stats).collect()
    }
    assert got == {
        ("2026-01-05", "tokyo"): (None, None),
        ("2026-01-05", "london"): (True, True),
        ("2026-01-05", "new_york"): (False, False),
        ("2026-01-06", "tokyo"): (True, False),
        ("2026-01-06", "new_york"): (False, True),
    }


def test_overlap_session_has_stats_but_no_pattern(spark):
    rows = [candle_row("EUR_USD", "2026-01-05 14:00", 1.0, 2.0, 0.5, 1.5)]
    stats = sessions.session_stats(sessions.session_candles(sessions.assign_sessions(_std(spark, rows))))
    assert sorted(r.session_name for r in stats.collect()) == ["london", "london_ny_overlap", "new_york"]
    ordered = sessions.order_sessions(stats).collect()
    assert sorted((r.session_name, r.session_order) for r in ordered) == [("london", 2), ("new_york", 3)]


def test_zero_open_and_flat_range_give_nulls(spark):
    rows = [candle_row("EUR_USD", "2026-01-05 01:00", 0.0, 0.0, 0.0, 0.0)]
    (s,) = sessions.session_stats(sessions.session_candles(sessions.assign_sessions(_std(spark, rows)))).collect()
    assert s.session_range_pct is None and s.close_vs_range is None and s.true_range == 0.0


def test_breakout_returns_include_the_spread(spark):
    rows = [
        candle_row("EUR_USD", "2026-01-05 01:00", 100, 101, 99, 100, spread=2),
        candle_row("EUR_USD", "2026-01-05 10:00", 100, 104, 98, 102, spread=2),  # breaks both levels
        candle_row("EUR_USD", "2026-01-05 18:00", 102, 105, 101, 105, spread=2),  # breaks the high, last session
    ]
    found = sessions.breakout_returns(_std(spark, rows)).collect()
    got = {(r.session_name, r.direction): (r.entry_price, r.exit_price, r.trade_return) for r in found}
    assert got == {
        ("london", "long"): (103.0, 104.0, 1 / 103),
        ("london", "short"): (101.0, 106.0, -5 / 101),
        ("new_york", "long"): (106.0, None, None),
    }
