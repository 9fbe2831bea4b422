"""New York trading-day time.

FX days roll over at 17:00 New York time. Shifting New York wall time back by
the close hour turns that roll into midnight, so the date of the shifted time
is the trading date and four-hour buckets of it line up with the close.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickforge.config import CLOSE_HOUR, MARKET_TZ


def hours(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(n))


def wall_time(instant: Column, tz: str = MARKET_TZ) -> Column:
    """Wall-clock time in ``tz`` of a UTC instant, as a naive timestamp."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), instant)


def shifted_wall_time(instant: Column, tz: str = MARKET_TZ, close_hour: int = CLOSE_HOUR) -> Column:
    """Wall time minus the close hour (daylight saving applied before the shift)."""
    return wall_time(instant, tz) - hours(close_hour)


def wall_to_instant(wall: Column, tz: str = MARKET_TZ) -> Column:
    """Naive wall time in ``tz`` to the naive UTC time of that instant.

    A wall time that occurs twice on the autumn change maps to the earlier instant.
    """
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), wall)


def minute_of_day(ts: Column) -> Column:
    """Minutes since midnight of a timestamp in the session time zone (UTC)."""
    return F.hour(ts) * 60 + F.minute(ts)


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-wide bucket holding ``ts``, buckets aligned to
    the epoch (so to 00:00 UTC for widths that divide a day). A naive input
    gives a naive result."""
    step = seconds * 1_000_000
    micros = F.unix_micros(ts.cast("timestamp"))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def floor_wall_time(wall: Column, seconds: int) -> Column:
    """``floor_time`` for naive wall-clock timestamps."""
    return floor_time(wall, seconds).cast("timestamp_ntz")
