"""Serving-table jobs: candle in progress, recent-candle cache, exports, index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickforge.config import prepare_session, run_dir
from tickforge.operators import serving
from tickforge.schemas import CANDLE_COLUMNS, LANDED, M1_RAW
from tickforge.sources import lake
from tickforge.sources.lake import table_path
from tickforge.streaming.ingest import stream_source
from tickforge.streaming.serving import (
    read_current_candles,
    read_recent_candles,
    track_current_candles,
    track_recent_candles,
)

SERVING_BROKER = "alderfx"


def current_candles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each instrument's candle in progress: landed ticks streamed into the
    current-candle table, which is read back."""
    prepare_session(spark)
    root = run_dir(spark, "current-candles")
    raw = stream_source(spark, table_path(data_dir, "landed_ticks"), LANDED)
    track_current_candles(raw, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return read_current_candles(spark, f"{root}/table")


def recent_candles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recent-candle cache after upserting every stored candle, as of the
    latest flush."""
    prepare_session(spark)
    root = run_dir(spark, "recent-candles")
    stored = stream_source(spark, table_path(data_dir, "m1_candles"), M1_RAW)
    track_recent_candles(stored, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return read_recent_candles(spark, f"{root}/table")


def serving_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and string-map record of every stored candle, latest write per minute."""
    prepare_session(spark)
    m1 = lake.read_m1_raw(spark, table_path(data_dir, "m1_candles"))
    latest = serving.latest_per_key(m1, ["instrument", "bucket"], "written_at").select(*CANDLE_COLUMNS)
    return serving.serving_records(latest, SERVING_BROKER)


def current_candle_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and string-map record of each instrument's candle in progress."""
    return serving.serving_records(current_candles_job(spark, data_dir), SERVING_BROKER, current=True)


def candle_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-ordered index of the cached candles per instrument."""
    return serving.candle_index(recent_candles_job(spark, data_dir), SERVING_BROKER)
