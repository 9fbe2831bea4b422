"""Quotes of several brokers side by side: the best price at every moment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.config import CLOSE_HOUR, MARKET_TZ
from tickforge.functions.market_time import shifted_wall_time

BLOCK_SECONDS = 3600


def standing_quotes(ticks: DataFrame, brokers: Sequence[str], block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """What every broker quotes at each moment a quote changes: ``instrument, trading_date, tick_time, until, bids, asks``.

    ``bids`` and ``asks`` have one entry for each of ``brokers`` (names of ``ticks.broker``, each once): the highest bid
    and lowest ask of its latest ticks in that trading date, null before its first. They stand ``until`` the next moment, null for the date's last. Repeated ticks change nothing.

    An instrument's day is cut into blocks of time, and a small table of the last quotes of each
    block carries them over to the next, so a busy day is spread over many tasks.
    """
    sides = [f"{side}_{i}" for i in range(len(brokers)) for side in ("bid", "ask")]
    moment = ["instrument", "trading_date", "tick_time"]
    best = [f(F.when(F.col("broker") == name, F.col(side))).alias(f"{side}_{i}") for i, name in enumerate(brokers) for side, f in (("bid", F.max), ("ask", F.min))]
    dated = ticks.withColumn("trading_date", F.to_date(shifted_wall_time(F.col("tick_time"), MARKET_TZ, CLOSE_HOUR)))
    quotes = dated.groupBy(*moment).agg(*best).withColumn("block", F.floor(F.unix_seconds("tick_time") / block_seconds))

    block = ["instrument", "trading_date", "block"]
    last = quotes.groupBy(*block).agg(*(F.max_by(s, F.when(F.col(s).isNotNull(), F.col("tick_time"))).alias(s) for s in sides), F.min("tick_time").alias("began"))
    day = Window.partitionBy("instrument", "trading_date").orderBy("block")
    earlier = day.rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*block, F.lead("began").over(day).alias("next_block"), *(F.last(s, ignorenulls=True).over(earlier).alias(f"carried_{s}") for s in sides))
    in_block = Window.partitionBy(*block).orderBy("tick_time")
    so_far = in_block.rowsBetween(Window.unboundedPreceding, 0)
    now = {s: F.coalesce(F.last(s, ignorenulls=True).over(so_far), F.col(f"carried_{s}")) for s in sides}
    return quotes.join(carried, block).select(
        *moment,
        F.coalesce(F.lead("tick_time").over(in_block), F.col("next_block")).alias("until"),
        *(F.array(*(now[f"{side}_{i}"] for i in range(len(brokers)))).alias(f"{side}s") for side in ("bid", "ask")),
    )


def best_quotes(ticks: DataFrame, brokers: Sequence[str]) -> DataFrame:
    """The best bid and ask across brokers at each moment a quote changes, and who offers them.

    Of several brokers at the best price, the first of ``brokers`` is named. The best bid can exceed the best ask.
    """
    names = F.array(*map(F.lit, brokers))
    found = standing_quotes(ticks, brokers).withColumn("best_bid", F.array_max("bids")).withColumn("best_ask", F.array_min("asks"))
    return found.select(
        "instrument",
        "tick_time",
        "best_bid",
        "best_ask",
        F.get(names, (F.array_position("bids", F.col("best_bid")) - 1).cast("int")).alias("bid_broker"),
        F.get(names, (F.array_position("asks", F.col("best_ask")) - 1).cast("int")).alias("ask_broker"),
        F.size(F.array_compact("bids")).cast("long").alias("n_brokers"),
    )


def compare_brokers(ticks: DataFrame, brokers: Sequence[str]) -> DataFrame:
    """Per broker and instrument: how long it quoted, its mean spread over that time, and the share of it with the best bid or ask.

    Brokers that tie for the best price all count. The last three are null for a broker whose quotes never lasted.
    """
    seconds = F.coalesce((F.unix_micros("until") - F.unix_micros("tick_time")) / 1e6, F.lit(0.0)).alias("seconds")
    names = F.array(*map(F.lit, brokers)).alias("broker")
    each = standing_quotes(ticks, brokers).select(
        "instrument", seconds, F.array_max("bids").alias("best_bid"), F.array_min("asks").alias("best_ask"),
        F.inline(F.arrays_zip(names, F.col("bids").alias("bid"), F.col("asks").alias("ask"))),
    ).where("bid IS NOT NULL")
    total = F.nullif(F.sum("seconds"), F.lit(0.0))
    return each.groupBy("broker", "instrument").agg(
        F.sum("seconds").alias("quoted_seconds"),
        (F.sum((F.col("ask") - F.col("bid")) * F.col("seconds")) / total).alias("mean_spread"),
        (F.sum(F.when(F.col("bid") == F.col("best_bid"), F.col("seconds")).otherwise(0.0)) / total).alias("best_bid_share"),
        (F.sum(F.when(F.col("ask") == F.col("best_ask"), F.col("seconds")).otherwise(0.0)) / total).alias("best_ask_share"),
    )
