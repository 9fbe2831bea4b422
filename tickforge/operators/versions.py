"""One-minute candles with their history: how each stood at any moment.

A tick that arrives late changes a minute that was already reported. Instead of
overwriting the candle, every state of it is kept with the time span in which it
was the known one, so a backtest can see what was known then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.ohlc import ohlc_from_values
from tickforge.functions.quotes import arrival_key
from tickforge.schemas import CANDLE_COLUMNS, PRICE_SIDES

VERSION_COLUMNS = ["instrument", "bucket", "known_from", "known_until", *CANDLE_COLUMNS[2:]]


def first_known(ticks: DataFrame, known: str = "written_at") -> DataFrame:
    """One row per tick with ``known_from``, the earliest ``known`` of the rows that share its ``seq``."""
    return ticks.groupBy("instrument", "seq").agg(
        F.min(known).alias("known_from"), *(F.first(c).alias(c) for c in ("tick_time", *PRICE_SIDES))
    )


def candle_versions(ticks: DataFrame) -> DataFrame:
    """All versions of each one-minute candle, from ticks as ``first_known`` returns them.

    A minute has a version for each moment at which ticks of it became known, built from all its ticks
    known by then. ``known_until`` is when the next version took over, null for the newest.
    """
    order = arrival_key(F.col("tick_time"), F.col("seq"))
    # What each moment added comes first, so a window row stands for a file's ticks, not for one tick.
    added = ticks.groupBy("instrument", F.date_trunc("minute", "tick_time").alias("bucket"), "known_from").agg(
        *(price for side in PRICE_SIDES for price in ohlc_from_values(F.col(side), order, f"{side}_")),
        F.min(order).alias("_first"), F.max(order).alias("_last"), F.count(F.lit(1)).alias("tick_count"),
    )
    moments = Window.partitionBy("instrument", "bucket").orderBy("known_from")
    so_far = moments.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prices = []
    for side in PRICE_SIDES:
        prices += [
            F.min_by(f"{side}_open", "_first").over(so_far).alias(f"{side}_open"),
            F.max(f"{side}_high").over(so_far).alias(f"{side}_high"),
            F.min(f"{side}_low").over(so_far).alias(f"{side}_low"),
            F.max_by(f"{side}_close", "_last").over(so_far).alias(f"{side}_close"),
        ]
    return added.select(
        "instrument", "bucket", "known_from", F.lead("known_from").over(moments).alias("known_until"),
        *prices, F.sum("tick_count").over(so_far).alias("tick_count"),
    )


def candles_as_of(versions: DataFrame, moment: dt.datetime | None = None) -> DataFrame:
    """The candles as they were known at ``moment``; the newest ones without it."""
    until = F.col("known_until")
    if moment is None:
        return versions.where(until.isNull()).select(*CANDLE_COLUMNS)
    return versions.where((F.col("known_from") <= moment) & (until.isNull() | (until > moment))).select(*CANDLE_COLUMNS)
