"""Start a lake from nothing but a recorded feed.

The feed passes through every layer: landing, compacted ticks, the one-minute
store and all derived tables. Each stage leaves a mark when it is complete, and
doing a stage again gives the same rows; so a job that was stopped anywhere
goes on with the stage it was in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.config import job_description
from tickforge.operators.candles import build_candles
from tickforge.operators.nightly import compact_due_files
from tickforge.operators.ticks import clean_ticks
from tickforge.schemas import LANDED
from tickforge.sources.feed import decode_feed
from tickforge.sources.lake import read_parquet, read_raw_ticks
from tickforge.sources.sinks import exists, mark, write_table
from tickforge.streaming.ingest import feed_stream, land_raw_ticks
from tickforge.streaming.refresh import build_derived_tables


def _land(spark: SparkSession, feed_path: str, root: str) -> None:
    decoded = decode_feed(feed_stream(spark, feed_path))
    land_raw_ticks(decoded, f"{root}/landing", f"{root}/_checkpoints/landing", interval=None).awaitTermination()


def _compact(spark: SparkSession, feed_path: str, root: str) -> None:
    # A feed without a single price message leaves no landing area.
    landed = read_parquet(spark, f"{root}/landing", LANDED) if exists(spark, f"{root}/landing") else spark.createDataFrame([], LANDED)
    compact_due_files(spark, landed, f"{root}/compacted", f"{root}/_merged")


def _build_m1(spark: SparkSession, feed_path: str, root: str) -> None:
    if exists(spark, f"{root}/compacted"):
        ticks = read_raw_ticks(spark, f"{root}/compacted")
    else:
        ticks = spark.createDataFrame([], LANDED)
    candles = build_candles(clean_ticks(ticks, keep=())).withColumn("written_at", F.current_timestamp())
    write_table(candles.repartitionByRange("instrument", "bucket").sortWithinPartitions("instrument", "bucket"), f"{root}/m1")


def _derive(spark: SparkSession, feed_path: str, root: str) -> None:
    compacted = f"{root}/compacted"
    build_derived_tables(spark, f"{root}/m1", root, compacted if exists(spark, compacted) else None)


STAGES: dict[str, Callable[[SparkSession, str, str], None]] = {"landing": _land, "compaction": _compact, "m1": _build_m1, "derived": _derive}


def bootstrap_lake(spark: SparkSession, feed_path: str, root: str) -> DataFrame:
    """Build a whole lake under ``root`` from the recorded feed; returns its session patterns.

    Called again with the same ``root``, it goes on after the last complete stage.
    """
    for name, stage in STAGES.items():
        done = f"{root}/_stages/{name}"
        if not exists(spark, done):
            with job_description(spark, f"bootstrap: {name}"):
                stage(spark, feed_path, root)
            mark(spark, done)
    return spark.read.parquet(f"{root}/gold/session_patterns")
