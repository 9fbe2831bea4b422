"""Serving tables: the candle in progress, a recent-candle cache and its
export as key / string-map records for a key-value store.

Each is a plain DataFrame, so a streaming job refreshes it with
``foreachBatch`` and a batch job rebuilds it from history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.config import RECENT_TTL_HOURS
from tickforge.functions.market_time import hours
from tickforge.schemas import CANDLE_COLUMNS, SIDE_PRICES


def latest_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The row with the largest ``order`` per key (ties: any one).

    ``max_by`` over a struct of the other columns keeps whole rows together
    and aggregates map-side before the shuffle (Spark plans it as a sort
    aggregate because the value is a struct), so a key with many rows never
    has to be held or sorted in one task.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.max_by(F.struct(*others), F.col(order)).alias("_row")
    return df.groupBy(*keys).agg(packed).select(*keys, "_row.*").select(*df.columns)


def current_candles(candles: DataFrame) -> DataFrame:
    """One row per instrument: its candle with the latest bucket."""
    return latest_per_key(candles.select(*CANDLE_COLUMNS), ["instrument"], "bucket")


def recent_candles(
    candles: DataFrame,
    as_of=None,
    ttl_hours: int = RECENT_TTL_HOURS,
) -> DataFrame:
    """Completed candles upserted by (instrument, bucket): the last write wins and
    each kept candle expires ``ttl_hours`` after it was written.

    ``as_of`` is the time of the cache snapshot; by default the latest
    ``written_at`` in ``candles``.
    """
    latest = latest_per_key(candles.select(*CANDLE_COLUMNS, "written_at"), ["instrument", "bucket"], "written_at")
    if as_of is None:
        # A scalar subquery: computed once, then applied as a constant.
        cutoff = candles.agg(F.max("written_at")).scalar() - hours(ttl_hours)
    else:
        cutoff = F.lit(as_of).cast("timestamp") - hours(ttl_hours)
    return latest.filter(F.col("written_at") > cutoff).select(*CANDLE_COLUMNS, "written_at")


def _key_prefix(broker: str) -> str:
    return f"candle:{broker}:"


def candle_fields(candles: DataFrame) -> F.Column:
    """The 15-entry string map served for a candle: instrument, bucket as ISO
    8601 with ``+00:00``, the twelve prices and the tick count."""
    entries = [F.lit("instrument"), F.col("instrument")]
    entries += [F.lit("bucket"), F.date_format(F.col("bucket"), "yyyy-MM-dd'T'HH:mm:ss'+00:00'")]
    for name in SIDE_PRICES + ["tick_count"]:
        entries += [F.lit(name), F.col(name).cast("string")]
    return F.create_map(*entries)


def serving_records(candles: DataFrame, broker: str, current: bool = False) -> DataFrame:
    """Key and string-map record per candle.

    The key is ``candle:<broker>:<instrument>:m1:<suffix>`` where the suffix is
    the bucket in whole Unix seconds, or ``current`` for the candle in progress.
    """
    suffix = F.lit("current") if current else F.unix_seconds(F.col("bucket")).cast("string")
    key = F.concat(F.lit(_key_prefix(broker)), F.col("instrument"), F.lit(":m1:"), suffix)
    return candles.select(key.alias("record_key"), candle_fields(candles).alias("fields"))


def candle_index(cache: DataFrame, broker: str) -> DataFrame:
    """Per instrument, the time-ordered index of cached candles: ``member`` is
    the bucket in Unix seconds, ``position`` its 1-based place in the index.

    The position is a count of smaller members. It is computed per day-sized
    block (a small window) plus the sizes of earlier blocks, so a long cache
    never lands in one task.
    """
    members = cache.select(
        F.concat(F.lit(f"candle_index:{broker}:"), F.col("instrument"), F.lit(":m1")).alias("index_key"),
        F.unix_seconds(F.col("bucket")).alias("member"),
    ).distinct()
    blocked = members.withColumn("_block", F.floor(F.col("member") / F.lit(86400)))
    sizes = blocked.groupBy("index_key", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("index_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    in_block = Window.partitionBy("index_key", "_block").orderBy("member")
    return (
        blocked.join(offsets, ["index_key", "_block"])
        .withColumn("position", (F.col("_before") + F.row_number().over(in_block)).cast("long"))
        .select("index_key", "member", "position")
    )
