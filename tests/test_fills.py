"""Order fill costs from hand-made books. All quotes are made up for the tests."""

from __future__ import annotations

from tests.builders import iso, landed, landed_row
from tickforge.operators.fills import fill_costs
from tickforge.operators.ticks import clean_ticks


def _costs(spark, rows, sizes=(100, 300)):
    ticks = clean_ticks(landed(spark, rows), keep=("broker", "bids", "asks"))
    return {(r.side, r.order_size): (r.n_ticks, r.n_filled, r.mean_cost) for r in fill_costs(ticks, sizes).collect()}


def test_orders_take_level_after_level(spark):
    bids = [{"price": "99", "liquidity": 100}, None, {"price": "x", "liquidity": 900}, {"price": "96", "liquidity": 200}]
    asks = [{"price": "101", "liquidity": 50}, {"price": "90", "liquidity": 0}, {"price": "90", "liquidity": None}, {"price": "103", "liquidity": 200}]
    found = _costs(spark, [landed_row(1, iso("10:00:05"), 0, 0, bids=bids, asks=asks)])
    assert found[("buy", 100)] == (1, 1, 0.02) and found[("sell", 100)] == (1, 1, 0.01)
    assert found[("buy", 300)] == (1, 0, None) and found[("sell", 300)] == (1, 1, 0.03)


def test_an_order_that_some_books_cannot_fill_is_averaged_over_the_others(spark):
    deep, thin = ([{"price": "102", "liquidity": n}] for n in (1000, 100))
    rows = [landed_row(i, iso(f"10:00:0{i}"), 98, 0, asks=asks) for i, asks in enumerate((deep, thin))]
    assert _costs(spark, rows)[("buy", 300)] == (2, 1, 0.02)


def test_ticks_without_a_mid_price_are_left_out(spark):
    assert _costs(spark, [landed_row(1, iso("10:00:05"), -1, 1)]) == {}
    assert _costs(spark, []) == {}
