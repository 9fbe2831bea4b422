"""Readers of the landing, bronze and candle areas, always with declared schemas.

A table location is any Parquet dataset: a single file, or a folder that is
partitioned by ``broker/instrument/ingest_date`` as the writers lay it out.
Filters on partition columns prune whole folders; on single files they are
pushed down to row-group statistics.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.schemas import (
    BRONZE,
    BRONZE_COLUMNS,
    CANDLE_COLUMNS,
    COMPACTION_REQUEST,
    FEED,
    LANDED,
    LANDED_COLUMNS,
    M1_RAW,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` datasets."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Raw feed lines (seq, broker, received_at, value)."""
    return read_parquet(spark, path, FEED)


# Columns that identify a landed file in the removal log.
REMOVED_COLUMNS = ["broker", "instrument", "ingest_date", "file_name"]


def read_removed(spark: SparkSession, log_path: str) -> DataFrame:
    """Landed files that compaction has removed (empty when there is no log)."""
    try:
        return spark.read.parquet(log_path).select(*REMOVED_COLUMNS)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame(
                [], "broker string, instrument string, ingest_date date, file_name string"
            )
        raise


def live_landed(landed: DataFrame, removed: DataFrame) -> DataFrame:
    """Landed rows whose file is not in the removal log."""
    return landed.join(removed, REMOVED_COLUMNS, "left_anti")


def read_landing(
    spark: SparkSession,
    path: str,
    broker: str,
    instrument: str,
    dates: Iterable[dt.date] | DataFrame | None = None,
    removed_log: str | None = None,
) -> DataFrame:
    """Landed raw ticks of one broker, one instrument and a set of days.

    ``dates`` is a list of days, or a DataFrame with an ``ingest_date``
    column (a semi join, which Spark turns into dynamic partition pruning on
    a partitioned landing area). Without it the day is today (UTC). Broker
    and instrument must match exactly; repeated rows stay repeated. With
    ``removed_log``, files that compaction removed are skipped.
    """
    landed = read_parquet(spark, path, LANDED)
    cond = (F.col("broker") == F.lit(broker)) & (F.col("instrument") == F.lit(instrument))
    if dates is None:
        cond = cond & (F.col("ingest_date") == F.current_date())
    elif not isinstance(dates, DataFrame):
        cond = cond & F.col("ingest_date").isin(list(dates))
    picked = landed.filter(cond)
    if isinstance(dates, DataFrame):
        picked = picked.join(dates.select("ingest_date").distinct(), "ingest_date", "left_semi")
    if removed_log:
        picked = live_landed(picked, read_removed(spark, removed_log))
    return picked.select(*LANDED_COLUMNS)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Every landed raw tick, with its file name and write time."""
    return read_parquet(spark, path, LANDED)


def read_raw_ticks(spark: SparkSession, path: str) -> DataFrame:
    """All compacted raw ticks of every broker, instrument and day."""
    return read_parquet(spark, path, BRONZE).select(*BRONZE_COLUMNS)


def read_m1_raw(spark: SparkSession, path: str) -> DataFrame:
    """Completed one-minute candles with their flush time ``written_at``."""
    return read_parquet(spark, path, M1_RAW)


def read_m1(spark: SparkSession, path: str) -> DataFrame:
    """Completed one-minute candles as the live builder flushed them, without
    the flush time. Repeated rows and keys stay."""
    return read_m1_raw(spark, path).select(*CANDLE_COLUMNS)


def read_compaction_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, COMPACTION_REQUEST)
