"""Aggregate expressions for open/high/low/close rollups.

Open is the value at the earliest ordering key, close the value at the latest,
high and low the extremes. ``min_by``/``max_by`` with an atomic ordering key
keep Spark's hash aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def ohlc_from_values(value: Column, order: Column, prefix: str) -> list[Column]:
    """Candle of one price series (per-tick values)."""
    return [
        F.min_by(value, order).alias(f"{prefix}open"),
        F.max(value).alias(f"{prefix}high"),
        F.min(value).alias(f"{prefix}low"),
        F.max_by(value, order).alias(f"{prefix}close"),
    ]


def ohlc_from_candles(order: Column, prefix: str) -> list[Column]:
    """Rollup of finer candles whose columns are ``{prefix}open`` .. ``{prefix}close``."""
    return [
        F.min_by(F.col(f"{prefix}open"), order).alias(f"{prefix}open"),
        F.max(F.col(f"{prefix}high")).alias(f"{prefix}high"),
        F.min(F.col(f"{prefix}low")).alias(f"{prefix}low"),
        F.max_by(F.col(f"{prefix}close"), order).alias(f"{prefix}close"),
    ]


def standard_rollup(order: Column) -> list[Column]:
    """Mid (open..close), bid and ask rollups of standard candles."""
    return (
        ohlc_from_candles(order, "")
        + ohlc_from_candles(order, "bid_")
        + ohlc_from_candles(order, "ask_")
    )


def candle_order(columns: list[str]) -> Column:
    """Ordering key of finer candles inside a rollup.

    Candles are ordered by ``candle_open``. When the input still carries the
    builder's flush time ``written_at``, it breaks ties between repeated keys
    (a minute reopened by a late tick): the first-written candle supplies the
    open and the last-written one the close; a store without flush times leaves it
    null, which counts as the earliest. The key is one decimal so the
    aggregate stays hash based.
    """
    opened = F.unix_micros(F.col("candle_open")).cast("decimal(38,0)")
    if "written_at" not in columns:
        return F.col("candle_open")
    return opened * F.lit(Decimal(10**17)).cast("decimal(18,0)") + F.coalesce(
        F.unix_micros(F.col("written_at")), F.lit(0)
    ).cast("decimal(18,0)")
