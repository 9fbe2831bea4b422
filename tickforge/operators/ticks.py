"""Raw ticks to typed quotes, source tagging and New York trading time."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.config import CLOSE_HOUR, MARKET_TZ
from tickforge.functions.market_time import shifted_wall_time
from tickforge.functions.quotes import (
    first_price,
    mid_price,
    parse_instant,
    parse_price,
    strict_instant,
    strict_price,
)
from tickforge.schemas import TICK_COLUMNS

TRADEABLE = "tradeable"


def stage_ticks(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Strict staging of raw ticks.

    Keeps rows whose status is exactly ``tradeable`` (the boolean flag is
    ignored), takes the first book level as bid and ask and their mean as mid.
    An empty or null book gives null prices. Text that is present but does not
    parse fails the job instead of being skipped, so bad data is never silently
    staged. No dedup. Columns in ``keep`` come last.
    """
    bid = strict_price(first_price("bids"), "bid")
    ask = strict_price(first_price("asks"), "ask")
    # The check is a filter so that it runs even when no parsed column is used.
    texts = [F.col("time"), first_price("bids"), first_price("asks")]
    bad = None
    for text, kind in zip(texts, ("timestamp", "double", "double")):
        cond = text.isNotNull() & text.try_cast(kind).isNull()
        bad = cond if bad is None else bad | cond
    valid = F.when(bad, F.raise_error(F.lit("tick text does not parse"))).otherwise(F.lit(True))
    return (
        raw.filter(F.col("status") == F.lit(TRADEABLE))
        .filter(valid)
        .select(
            "instrument",
            strict_instant(F.col("time")).alias("tick_time"),
            bid.alias("bid"),
            ask.alias("ask"),
            "status",
            *keep,
        )
        .withColumn("mid", mid_price(F.col("bid"), F.col("ask")))
        .select(*TICK_COLUMNS, *keep)
    )


def clean_ticks(raw: DataFrame, keep: tuple[str, ...] = ("seq", "broker")) -> DataFrame:
    """Lenient parse of raw ticks into typed quotes.

    Keeps a row only if its status is exactly ``tradeable``, its instrument is
    present, its time is a full ISO 8601 date-time and both books have a first
    price that is a finite number. Nothing fails; repeats stay as separate rows.
    Columns in ``keep`` that exist in ``raw`` are passed through first.
    Works on batch and streaming DataFrames alike.
    """
    passthrough = [c for c in keep if c in raw.columns]
    kept = raw.filter((F.col("status") == F.lit(TRADEABLE)) & F.col("instrument").isNotNull())
    parsed = F.struct(
        parse_instant(F.col("time")).alias("tick_time"),
        parse_price(first_price("bids")).alias("bid"),
        parse_price(first_price("asks")).alias("ask"),
    )
    # Exploding the one-struct array parses each row once; a filter on the
    # parsed values would otherwise be pushed below and repeat the parsing.
    typed = kept.select(*passthrough, "instrument", "status", F.inline(F.array(parsed)))
    return (
        typed.filter(F.col("tick_time").isNotNull() & F.col("bid").isNotNull() & F.col("ask").isNotNull())
        .withColumn("mid", mid_price(F.col("bid"), F.col("ask")))
        .select(*passthrough, *TICK_COLUMNS)
    )


def union_sources(
    sources: Mapping[str, DataFrame] | DataFrame, broker_col: str = "broker", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Staged ticks of several brokers in one table, tagged with ``source``.

    Either a mapping of source name to ticks, or one DataFrame whose
    ``broker_col`` names the source of each row. Multiplicity is kept. Columns in ``keep`` come last.
    """
    if isinstance(sources, DataFrame):
        return sources.select(*TICK_COLUMNS, F.col(broker_col).alias("source"), *keep)
    tagged = [df.select(*TICK_COLUMNS, F.lit(name).alias("source"), *keep) for name, df in sources.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def adjust_ticks(
    ticks: DataFrame,
    tz: str = MARKET_TZ,
    close_hour: int = CLOSE_HOUR,
    keep_source: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Add ``shifted_ny`` (wall time in ``tz`` minus the close hour, naive) and
    ``trading_date`` (its date): the trading day that opened at the close.

    Status and source are dropped unless ``keep_source`` is set, which keeps
    two brokers' ticks at one instant apart. Columns in ``keep`` come last.
    """
    keep = (*(["source"] if keep_source else []), *keep)
    shifted = shifted_wall_time(F.col("tick_time"), tz, close_hour)
    cols = [
        "instrument",
        "mid",
        "bid",
        "ask",
        "tick_time",
        shifted.alias("shifted_ny"),
    ]
    out = ticks.select(*cols, *keep)
    out = out.withColumn("trading_date", F.to_date(F.col("shifted_ny")))
    order = ["instrument", "mid", "bid", "ask", "tick_time", "shifted_ny", "trading_date"]
    return out.select(*order, *keep)


def one_row_per_tick(ticks: DataFrame) -> DataFrame:
    """Typed ticks with copies of one tick (rows sharing ``seq``) reduced to one.

    Grouping by instrument and ``seq`` with fixed-width aggregates keeps this a
    hash aggregate that collapses copies map-side, before any shuffle.
    """
    return ticks.groupBy("instrument", "seq").agg(
        *[F.first(c).alias(c) for c in ("tick_time", "bid", "ask", "mid")]
    )
