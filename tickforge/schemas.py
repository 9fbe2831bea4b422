"""Declared schemas, keys and column lists of every table.

Sources are always read with these schemas; nothing is inferred, so files
written at different times cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import types as T

BOOK_LEVEL = T.StructType(
    [
        T.StructField("price", T.StringType()),
        T.StructField("liquidity", T.LongType()),
    ]
)
BOOK = T.ArrayType(BOOK_LEVEL)

# One raw price message as the broker sends it.
MESSAGE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("bids", BOOK),
        T.StructField("asks", BOOK),
        T.StructField("closeoutBid", T.StringType()),
        T.StructField("closeoutAsk", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("tradeable", T.BooleanType()),
        T.StructField("instrument", T.StringType()),
    ]
)
RAW_COLUMNS = [f.name for f in MESSAGE.fields]

FEED = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("broker", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Partition columns of the landing and bronze areas.
PARTITION_COLUMNS = ["broker", "instrument", "ingest_date"]

BRONZE = T.StructType(
    MESSAGE.fields
    + [
        T.StructField("broker", T.StringType()),
        T.StructField("ingest_date", T.DateType()),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE.fields]

LANDED = T.StructType(
    [T.StructField("seq", T.LongType())]
    + BRONZE.fields
    + [
        T.StructField("file_name", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)
LANDED_COLUMNS = [f.name for f in LANDED.fields]

PRICE_SIDES = ("bid", "ask", "mid")
OHLC = ("open", "high", "low", "close")
SIDE_PRICES = [f"{side}_{part}" for side in PRICE_SIDES for part in OHLC]

# One-minute candle as the live builder writes it.
M1_RAW = T.StructType(
    [
        T.StructField("instrument", T.StringType()),
        T.StructField("bucket", T.TimestampType()),
    ]
    + [T.StructField(name, T.DoubleType()) for name in SIDE_PRICES]
    + [
        T.StructField("tick_count", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)
CANDLE_COLUMNS = ["instrument", "bucket"] + SIDE_PRICES + ["tick_count"]

# Standard candle layout: mid prices as open..close, then bid and ask.
STANDARD_PRICES = list(OHLC) + [
    f"{side}_{part}" for side in ("bid", "ask") for part in OHLC
]
STANDARD_COLUMNS = ["instrument", "candle_open"] + STANDARD_PRICES

COMPACTION_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("broker", T.StringType()),
        T.StructField("instrument", T.StringType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("delete_raw", T.BooleanType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

TICK_COLUMNS = ["instrument", "tick_time", "bid", "ask", "mid", "status"]

SESSION_CANDLE_COLUMNS = [
    "instrument",
    "trading_date",
    "session_name",
    "open",
    "high",
    "low",
    "close",
]
SESSION_STATS_COLUMNS = SESSION_CANDLE_COLUMNS + [
    "session_range",
    "prev_close",
    "session_range_pct",
    "true_range",
    "close_vs_range",
    "atr_5",
]
SESSION_PATTERN_COLUMNS = [
    "instrument",
    "trading_date",
    "session_name",
    "session_order",
    "open",
    "high",
    "low",
    "close",
    "session_range",
    "true_range",
    "atr_5",
    "close_vs_range",
    "prev_session_close",
    "prev_session_high",
    "prev_session_low",
    "broke_prev_high",
    "broke_prev_low",
    "session_atr_rank",
    "session_vol_regime",
]

# Unique keys of the derived tables.
KEYS = {
    "ticks": ["instrument", "tick_time"],
    "ticks_all_sources": ["instrument", "tick_time", "source"],
    "m1": ["instrument", "candle_open"],
    "candles": ["instrument", "candle_open"],
    "session_candles": ["instrument", "trading_date", "session_name"],
    "session_stats": ["instrument", "trading_date", "session_name"],
    "session_patterns": ["instrument", "trading_date", "session_name"],
}
