"""Keep every derived table up to date as new candle and tick files arrive.

The M1 store and the compacted ticks are each watched as a file stream. New M1
files renew the candle tables only for the months that they touch, and then the small
session tables; new tick files renew the tick tables only for their days. A
trigger without new files does nothing, and the checkpoints remember which
files were seen, so a restart does not rebuild for old files.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickforge.config import CLOSE_HOUR, MARKET_TZ, job_description
from tickforge.functions.market_time import shifted_wall_time
from tickforge.operators.candles import adjust_candles, all_timeframes, stage_m1
from tickforge.operators.sessions import assign_sessions, session_candles
from tickforge.operators.ticks import adjust_ticks, clean_ticks, union_sources
from tickforge.plans.quality import candle_checks, derived_tick_checks, m1_checks, tick_checks
from tickforge.plans.sessions import build_session_marts
from tickforge.schemas import BRONZE, M1_RAW
from tickforge.sources.lake import read_m1_raw, read_raw_ticks
from tickforge.sources.sinks import exists, materialize, renew, table_location
from tickforge.streaming.ingest import stream_source, trigger

log = logging.getLogger(__name__)


class FailedChecks(RuntimeError):
    """A table broke its checks, so the tables that depend on it were not built."""


def _report(spark: SparkSession, checks: DataFrame, root: str, name: str, stop: bool) -> DataFrame:
    """Write a check report and log what failed; with ``stop``, failures end the build."""
    report = materialize(spark, checks, f"{root}/quality/{name}")
    # A row for each check at most.
    failing = report.filter(F.col("failures") > 0).collect()
    for row in failing:
        log.warning("check %s on %s: %d failing rows", row.check_name, row.table_name, row.failures)
    if failing and stop:
        raise FailedChecks(", ".join(f"{row.table_name}.{row.check_name}: {row.failures}" for row in failing))
    return report


def build_tick_tables(
    spark: SparkSession, bronze_path: str, root: str, stop_on_failure: bool = False, days: list | None = None
) -> dict[str, DataFrame]:
    """Clean ticks of every broker, then tagged by source, then in New York trading time.

    With ``days`` (ingest dates) only those are built and checked; the rest of the tables stays as it is.
    """
    raw = read_raw_ticks(spark, bronze_path)

    def part(table: DataFrame) -> DataFrame:
        return table if days is None else table.where(F.col("ingest_date").isin(days))

    def store(table: DataFrame, name: str) -> DataFrame:
        return renew(spark, table, table_location(root, name), ["ingest_date"], days is None)

    day = ("ingest_date",)
    ticks = store(clean_ticks(part(raw), keep=("broker", *day)), "ticks")
    checked = _report(spark, tick_checks(part(ticks)), root, "tick_checks", stop_on_failure)
    tagged = store(union_sources(part(ticks), keep=day), "ticks_all_sources")
    adjusted = store(adjust_ticks(part(tagged), keep_source=True, keep=day), "ticks_ny_adjusted")
    derived = _report(spark, derived_tick_checks(part(tagged), part(adjusted)), root, "derived_tick_checks", stop_on_failure)
    return {
        "ticks": ticks,
        "ticks_all_sources": tagged,
        "ticks_ny_adjusted": adjusted,
        "tick_checks": checked.unionByName(derived),
    }


def _trading_month() -> Column:
    """Month of a candle's trading date, so that no bucket of any timeframe lies in two."""
    return F.trunc(F.to_date(shifted_wall_time(F.col("candle_open"), MARKET_TZ, CLOSE_HOUR)), "month")


def _utc_month() -> Column:
    return F.trunc(F.to_date("candle_open"), "month")


def build_candle_tables(
    spark: SparkSession, m1_path: str, root: str, stop_on_failure: bool = False, new: DataFrame | None = None
) -> dict[str, DataFrame]:
    """M1, its adjusted form, the longer timeframes and the session tables.

    With ``new`` M1 rows, candles are built and checked only for the months that these rows fall in.
    """
    source, months, utc_months = read_m1_raw(spark, m1_path), None, None
    if new is not None:
        touched = new.select(F.col("bucket").alias("candle_open")).groupBy(_trading_month().alias("month"), _utc_month().alias("utc")).count().collect()
        months, utc_months = ({row[i] for row in touched} for i in (0, 1))
        first, last = F.lit(min(months)), F.add_months(F.lit(max(months)), 1)
        # A trading month begins and ends within a day of the calendar's; this reaches the file statistics.
        source = source.where((F.col("bucket") >= F.date_sub(first, 1)) & (F.col("bucket") < F.date_add(last, 1)))

    def part(table: DataFrame, within: set | None = months) -> DataFrame:
        return table if months is None else table.where(F.col("month").isin(within))

    def store(table: DataFrame, name: str, by: tuple[str, ...] = ("month",)) -> DataFrame:
        return renew(spark, table, table_location(root, name), by, months is None)

    m1 = store(part(stage_m1(source).withColumn("month", _trading_month())), "m1")
    checked = _report(spark, m1_checks(part(m1)), root, "m1_checks", stop_on_failure)

    def timeframes() -> tuple[DataFrame, DataFrame]:
        month = F.trunc("trading_date", "month")
        adjusted = store(adjust_candles(part(m1)).withColumn("month", month), "m1_ny_adjusted")
        longer = all_timeframes(part(adjusted), keep=("month",))
        return adjusted, store(longer, "ohlc", ("timeframe", "month"))

    def gold() -> dict[str, DataFrame]:
        rows = m1
        if months is not None:
            # A calendar month also has candles of the trading month before.
            before = {(m - dt.timedelta(days=1)).replace(day=1) for m in utc_months}
            rows = part(m1, utc_months | before).where(_utc_month().isin(utc_months))
        built = session_candles(assign_sessions(rows)).withColumn("month", F.trunc("trading_date", "month"))
        return build_session_marts(spark, store(built, "session_candles").drop("month"), root)

    # Both read the written M1 and not each other.
    with ThreadPoolExecutor(max_workers=2) as pool:
        sessions = pool.submit(gold)
        adjusted, longer = pool.submit(timeframes).result()
        tables = {"m1": m1, "m1_ny_adjusted": adjusted, "timeframes": longer, **sessions.result()}
    derived = candle_checks(part(adjusted), part(longer)).unionByName(tables["session_checks"])
    tables["candle_checks"] = checked.unionByName(_report(spark, derived, root, "candle_checks", stop_on_failure))
    return tables


def build_derived_tables(
    spark: SparkSession,
    m1_path: str,
    root: str,
    bronze_path: str | None = None,
    stop_on_failure: bool = False,
) -> dict[str, DataFrame]:
    """Write every derived table under ``root`` in full and check them; tick tables only with ``bronze_path``.

    Each table is written once and later steps read the written copy; branches that do not
    depend on each other run as concurrent Spark jobs, so small stages of one
    branch leave no executor idle.

    Failed checks are logged and kept in the reports under ``root/quality``.
    With ``stop_on_failure`` they raise ``FailedChecks``: staged ticks and M1
    are checked before anything is built from them.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        candle_branch = pool.submit(build_candle_tables, spark, m1_path, root, stop_on_failure)
        tick_branch = pool.submit(build_tick_tables, spark, bronze_path, root, stop_on_failure) if bronze_path else None
        tables = dict(candle_branch.result())
        if tick_branch is not None:
            tables.update(tick_branch.result())
    return tables


def refresh_derived_tables(
    spark: SparkSession,
    m1_path: str,
    root: str,
    checkpoint: str,
    interval: str | None = None,
    stop_on_failure: bool = False,
) -> StreamingQuery:
    """Watch ``m1_path`` and bring the candle and session tables under ``root`` up to date whenever
    new files arrive. ``interval=None`` handles what is there and stops. With
    ``stop_on_failure`` failed checks end the stream, and a restart tries again."""

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        # The last report is written once all tables exist.
        new = batch if exists(spark, f"{root}/quality/candle_checks/_SUCCESS") else None
        with job_description(spark, f"refresh {batch_id}: candle tables"):
            build_candle_tables(spark, m1_path, root, stop_on_failure, new)

    writer = stream_source(spark, m1_path, M1_RAW).select("bucket").writeStream.foreachBatch(rebuild)
    return trigger(writer.option("checkpointLocation", checkpoint), interval).start()


def refresh_tick_tables(
    spark: SparkSession,
    bronze_path: str,
    root: str,
    checkpoint: str,
    interval: str | None = None,
    stop_on_failure: bool = False,
) -> StreamingQuery:
    """The same for the compacted ticks: new files renew the tick tables for their ingest dates."""

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        days = [row.ingest_date for row in batch.distinct().collect()]
        if days:
            with job_description(spark, f"refresh {batch_id}: tick tables"):
                whole = not exists(spark, f"{root}/quality/derived_tick_checks/_SUCCESS")
                build_tick_tables(spark, bronze_path, root, stop_on_failure, None if whole else days)

    writer = stream_source(spark, bronze_path, BRONZE).select("ingest_date").writeStream.foreachBatch(rebuild)
    return trigger(writer.option("checkpointLocation", checkpoint), interval).start()
