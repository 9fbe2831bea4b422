"""Small hand-built inputs for the tests: raw ticks, feed lines and candles.

All quotes are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from tickforge.schemas import LANDED, M1_RAW, FEED

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """'2026-01-14 10:00:05' as an aware UTC datetime."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def book(*prices, liquidity: int = 500):
    return [{"price": p, "liquidity": liquidity} for p in prices]


def landed_row(
    seq: int,
    time: str | None,
    bid,
    ask,
    *,
    status: str | None = "tradeable",
    instrument: str | None = "EUR_USD",
    broker: str = "alderfx",
    ingest_date: dt.date = dt.date(2026, 1, 14),
    file_name: str = "20260114_100100.parquet",
    bids=None,
    asks=None,
    tradeable: bool = True,
):
    bids = bids if bids is not None else (book(str(bid)) if bid is not None else [])
    asks = asks if asks is not None else (book(str(ask)) if ask is not None else [])
    written = dt.datetime.combine(ingest_date, dt.time(10, 1), tzinfo=UTC)
    return (seq, "PRICE", time, bids, asks, "0", "0", status, tradeable, instrument, broker, ingest_date, file_name, written)


def landed(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, LANDED)


def iso(text: str) -> str:
    """'10:00:05' on 2026-01-14 as the broker's nine-digit ISO text."""
    return f"2026-01-14T{text}.000000000Z" if len(text) == 8 else f"2026-01-14T{text}Z"


def candle_row(instrument: str, bucket: str, o, h, l, c, *, spread: float = 0.0, ticks: int = 1, written: str | None = None):
    """An M1 row whose bid and ask sit ``spread`` / 2 below and above mid."""
    half = spread / 2
    o, h, l, c = (None if v is None else float(v) for v in (o, h, l, c))
    bid = [o - half, h - half, l - half, c - half]
    ask = [o + half, h + half, l + half, c + half]
    written_at = ts(written) if written else ts(bucket) + dt.timedelta(minutes=15)
    return (instrument, ts(bucket), *bid, *ask, o, h, l, c, ticks, written_at)


def m1(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, M1_RAW)


def feed(spark: SparkSession, lines) -> DataFrame:
    """Feed lines (seq, value) from one broker."""
    rows = [(seq, "alderfx", ts("2026-01-14 10:00:00"), value) for seq, value in lines]
    return spark.createDataFrame(rows, FEED)


def price_message(**changes) -> str:
    msg = {
        "type": "PRICE",
        "time": "2026-01-14T10:00:05.000000000Z",
        "bids": [{"price": "100", "liquidity": 500}, {"price": "99", "liquidity": 900}],
        "asks": [{"price": "102", "liquidity": 500}],
        "closeoutBid": "99",
        "closeoutAsk": "103",
        "status": "tradeable",
        "tradeable": True,
        "instrument": "EUR_USD",
    }
    msg.update(changes)
    return json.dumps(msg)
