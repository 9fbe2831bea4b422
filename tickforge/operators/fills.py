"""What orders would have cost to fill from the whole order book."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.functions.quotes import parse_price

ORDER_SIZES = (100_000, 1_000_000, 10_000_000)


def usable_levels(book: str) -> Column:
    """Levels of a book that can fill an order, in its order, as numbers.

    Null levels and those without a finite price or any liquidity are passed over; a null book has none.
    """
    levels = F.transform(book, lambda x: F.struct(parse_price(x["price"]).alias("price"), x["liquidity"].cast("double").alias("units")))
    usable = F.filter(levels, lambda x: x["price"].isNotNull() & (x["units"] > 0))
    return F.coalesce(usable, F.array().cast("array<struct<price:double,units:double>>"))


def fill_price(levels: Column, size: Column) -> Column:
    """Mean price of an order that takes level after level; null if they hold less than its size."""

    def take(order: Column, level: Column) -> Column:
        units = F.least(order["left"], level["units"])
        return F.struct((order["left"] - units).alias("left"), (order["paid"] + units * level["price"]).alias("paid"))

    start = F.struct(size.cast("double").alias("left"), F.lit(0.0).alias("paid"))
    return F.aggregate(levels, start, take, lambda order: F.when(order["left"] == 0, order["paid"] / size))


def fill_costs(ticks: DataFrame, sizes: Sequence[int] = ORDER_SIZES) -> DataFrame:
    """Mean cost of market orders per broker, instrument, UTC hour of the day, side and order size.

    ``ticks`` are clean ticks with their ``broker``, ``bids`` and ``asks``. A buy takes the asks, a sell
    the bids. The cost is how much worse than mid the order is filled, as a fraction of mid; ticks
    with a mid of 0 are left out. Orders larger than the book count in ``n_ticks`` alone.
    """
    sides = F.array(
        F.struct(F.lit("buy").alias("side"), F.lit(1.0).alias("sign"), usable_levels("asks").alias("levels")),
        F.struct(F.lit("sell").alias("side"), F.lit(-1.0).alias("sign"), usable_levels("bids").alias("levels")),
    )
    # Books are parsed before the orders multiply the rows.
    books = ticks.where("mid != 0").select("broker", "instrument", F.hour("tick_time").alias("hour"), "mid", F.inline(sides))
    orders = books.select("*", F.explode(F.array(*(F.lit(size).cast("long") for size in sizes))).alias("order_size"))
    cost = F.col("sign") * (fill_price(F.col("levels"), F.col("order_size")) - F.col("mid")) / F.col("mid")
    return (
        orders.select("broker", "instrument", "hour", "side", "order_size", cost.alias("cost"))
        .groupBy("broker", "instrument", "hour", "side", "order_size")
        .agg(F.count(F.lit(1)).alias("n_ticks"), F.count("cost").alias("n_filled"), F.avg("cost").alias("mean_cost"))
    )
