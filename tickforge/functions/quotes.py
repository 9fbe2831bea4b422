"""Column expressions that turn raw quote text into typed values.

Two flavours exist on purpose. The lenient ones return null for anything that
does not parse, so the caller can drop the row. The strict ones raise an error
for text that is present but not valid, which stops the job.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full ISO 8601 date-time: calendar date, clock time to the minute or finer,
# optional fraction and UTC offset, nothing around it. A bare date or year is
# not enough, although Spark's cast would accept it.
FULL_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"


# A decimal number as JSON and price feeds write it; the cast alone would also
# accept Java's own spellings such as 1.5d or 0x1p3.
DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def first_price(book: str | Column) -> Column:
    """Price text of the best (first) book level; null for a null or empty book."""
    book = F.col(book) if isinstance(book, str) else book
    return F.get(book, 0).getField("price")


def parse_price(text: Column) -> Column:
    """Price text to a finite double, or null when it is not a finite number."""
    value = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(finite, value)


def parse_instant(text: Column) -> Column:
    """ISO 8601 text to a UTC instant, truncated to microseconds; null if invalid.

    A time given to the minute gets ``:00`` seconds, which Spark's cast needs.
    """
    with_seconds = F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(Z|[+-].*)?$", "$1:00$2")
    return F.when(text.rlike(FULL_DATETIME), with_seconds.try_cast("timestamp"))


def strict_price(text: Column, what: str) -> Column:
    """Price text to a double; text that is present but not a number fails the job."""
    value = text.try_cast("double")
    return F.when(
        text.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit(f"invalid {what} price: "), text)),
    ).otherwise(value)


def strict_instant(text: Column) -> Column:
    """ISO 8601 text to an instant; text that is present but invalid fails the job."""
    value = parse_instant(text)
    return F.when(
        text.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit("invalid tick time: "), text)),
    ).otherwise(value)


def mid_price(bid: Column, ask: Column) -> Column:
    """Mean of bid and ask; null when either is null."""
    return (bid + ask) / F.lit(2.0)


def arrival_key(tick_time: Column, seq: Column | None) -> Column:
    """Orderable key of a tick: its instant, then its arrival offset.

    The key is one decimal so that the open/close aggregates stay hash based:
    microseconds since the epoch times 10^19, plus the offset.
    """
    micros = F.unix_micros(tick_time).cast("decimal(38,0)")
    if seq is None:
        return micros
    return micros * F.lit(Decimal(10**19)).cast("decimal(20,0)") + seq.cast("decimal(20,0)")
