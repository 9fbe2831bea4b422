"""Data-quality checks run on live tables at every build.

Each check returns the offending rows, so an empty result is a pass. A
comparison involving null is not a violation. All checks are single-pass
filters or one aggregation, so they cost one scan of the table they check.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.functions.quotes import first_price

PRICE_GROUPS = {"mid": "", "bid": "bid_", "ask": "ask_"}


def _flags(checks: Mapping[str, Column]) -> Column:
    """Names of the checks a row fails, as an array (null conditions pass)."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]))


def null_violations(df: DataFrame, required: Mapping[str, Column], keep: Sequence[str]) -> DataFrame:
    """One row per (row, required value that is null), naming the value in
    ``null_column``. ``required`` maps a value name to the column that holds it."""
    checks = {name: value.isNull() for name, value in required.items()}
    return df.select(*keep, F.explode(_flags(checks)).alias("null_column"))


def null_summary(df: DataFrame, required: Mapping[str, Column]) -> DataFrame:
    """Nulls per required value in one pass: (column_name, null_count), zeros included."""
    counts = df.agg(
        *[F.count_if(value.isNull()).alias(f"n{i}") for i, value in enumerate(required.values())]
    )
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.col(f"n{i}").alias("null_count"))
            for i, name in enumerate(required)
        ]
    )
    return counts.select(F.inline(pairs))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur in more than one row, with ``n`` = their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def unexpected_values(df: DataFrame, column: str, allowed: Iterable, keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose non-null ``column`` lies outside ``allowed`` (exact match)."""
    value = F.col(column)
    return df.filter(value.isNotNull() & ~value.isin(list(allowed))).select(*keep, column)


def unexpected_value_counts(df: DataFrame, table: str, accepted: Mapping[str, Iterable]) -> DataFrame:
    """How often each value outside its column's accepted set occurs, for several columns in one pass:
    ``table_name, column_name, value, n``."""
    found = [
        F.struct(F.lit(column).alias("column_name"), F.when(outside(column, allowed), F.col(column).cast("string")).alias("value"))
        for column, allowed in accepted.items()
    ]
    values = df.select(F.inline(F.array(*found))).where("value IS NOT NULL")
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.lit(table).alias("table_name"), "column_name", "value", "n")


def crossed_quotes(ticks: DataFrame) -> DataFrame:
    """Ticks whose ask is below the bid; locked quotes (ask = bid) pass."""
    return ticks.filter(F.col("ask") < F.col("bid"))


def ohlc_conditions(prefix: str = "", label: str = "mid") -> dict[str, Column]:
    """The five invariants of one price series, each as a violation condition."""
    o, h, lo, c = (F.col(f"{prefix}{p}") for p in ("open", "high", "low", "close"))
    return {
        f"{label}_high_lt_low": h < lo,
        f"{label}_high_lt_open": h < o,
        f"{label}_high_lt_close": h < c,
        f"{label}_low_gt_open": lo > o,
        f"{label}_low_gt_close": lo > c,
    }


def candle_conditions() -> dict[str, Column]:
    """The 19 candle invariants: five per price series and ask below bid at
    each of the four prices."""
    conds: dict[str, Column] = {}
    for label, prefix in PRICE_GROUPS.items():
        conds.update(ohlc_conditions(prefix, label))
    for part in ("open", "high", "low", "close"):
        conds[f"ask_lt_bid_{part}"] = F.col(f"ask_{part}") < F.col(f"bid_{part}")
    return conds


def _count_true(conds: Mapping[str, Column]) -> Column:
    return sum((F.when(c, 1).otherwise(0) for c in conds.values()), F.lit(0))


def any_condition(conds: Mapping[str, Column]) -> Column:
    """True when any condition holds; a null condition counts as not holding."""
    out = None
    for c in conds.values():
        c = F.coalesce(c, F.lit(False))
        out = c if out is None else out | c
    return out


def candle_violations(candles: DataFrame) -> DataFrame:
    """Standard candles that break at least one of the 19 invariants."""
    return candles.filter(any_condition(candle_conditions()))


def candle_violation_counts(candles: DataFrame) -> DataFrame:
    """Offending standard candles with ``n_conditions`` = invariants they break."""
    conds = candle_conditions()
    return candles.filter(any_condition(conds)).withColumn("n_conditions", _count_true(conds).cast("int"))


def session_candle_violations(df: DataFrame) -> DataFrame:
    """Session candles that break one of the five mid-price invariants."""
    return df.filter(any_condition(ohlc_conditions()))


def session_stats_checks() -> dict[str, Column]:
    return {
        "negative_range": F.col("session_range") < 0,
        "true_range_below_range": F.col("true_range") < F.col("session_range"),
        "close_below_range": F.col("close_vs_range") < 0,
        "close_above_range": F.col("close_vs_range") > 1,
        "negative_atr": F.col("atr_5") < 0,
    }


def session_stats_violations(df: DataFrame) -> DataFrame:
    """Stats with a negative range or ATR, a true range below the range, or a
    close position outside [0, 1]."""
    return df.filter(any_condition(session_stats_checks())).select(
        "instrument",
        "trading_date",
        "session_name",
        "session_range",
        "true_range",
        "close_vs_range",
        "atr_5",
    )


def session_pattern_violations(df: DataFrame) -> DataFrame:
    """Pattern rows whose ATR rank lies outside [0, 1]."""
    rank = F.col("session_atr_rank")
    return df.filter((rank < 0) | (rank > 1)).select(
        "instrument", "trading_date", "session_name", "session_atr_rank"
    )


def staged_tick_required(raw: DataFrame) -> dict[str, Column]:
    """Required staged tick values expressed on raw rows: a value is null when
    its source text is missing (an empty book counts as missing)."""
    bid = first_price("bids")
    ask = first_price("asks")
    return {
        "instrument": F.col("instrument"),
        "tick_time": F.col("time"),
        "bid": bid,
        "ask": ask,
        "mid": F.when(bid.isNotNull() & ask.isNotNull(), F.lit(True)),
        "status": F.col("status"),
    }


def check_counts(
    df: DataFrame,
    table: str | Sequence[str],
    checks: Mapping[str, Column],
    keys: Sequence[str] = (),
    required: Sequence[str] = (),
) -> DataFrame:
    """Failing-row counts of several row checks in a single pass, with a
    not-null check for each ``required`` column, plus the unique-key check when
    ``keys`` is given: rows of (table_name, check_name, failures), zeros included.

    Several tables of one layout can be checked together: ``table`` then lists
    them, and the column ``table_name`` of ``df`` says which one a row is from.
    """
    if isinstance(table, str):
        df, table = df.withColumn("table_name", F.lit(table)), [table]
    checks = {**checks, **{f"not_null_{name}": F.col(name).isNull() for name in required}}
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(t) for t in table])).alias("table_name"))
    counts = df.groupBy("table_name").agg(*[F.count_if(cond).alias(f"c{i}") for i, cond in enumerate(checks.values())])
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("check_name"), F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("long").alias("failures"))
            for i, name in enumerate(checks)
        ]
    )
    out = names.join(counts, "table_name", "left").select("table_name", F.inline(pairs))
    if keys:
        repeated = duplicate_keys(df, ["table_name", *keys]).groupBy("table_name").agg(F.count(F.lit(1)).alias("n"))
        out = out.unionByName(
            names.join(repeated, "table_name", "left").select(
                "table_name",
                F.lit("unique_key").alias("check_name"),
                F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("failures"),
            )
        )
    return out


def outside(column: str, allowed: Iterable) -> Column:
    """A non-null value outside ``allowed`` (exact match)."""
    value = F.col(column)
    return value.isNotNull() & ~value.isin(list(allowed))
