"""Lake jobs over the landing and bronze tick areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickforge.config import prepare_session, run_dir
from tickforge.operators import compaction
from tickforge.operators.nightly import compact_due_files
from tickforge.schemas import BRONZE, BRONZE_COLUMNS
from tickforge.sources import lake
from tickforge.sources.lake import table_path


def dedup_ticks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct landed ticks per partition, keeping the smallest arrival offset."""
    prepare_session(spark)
    return compaction.dedup_ticks(lake.read_landed(spark, table_path(data_dir, "landed_ticks")))


def merge_ticks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze plus landed rows of every partition with landed rows, repeats kept."""
    prepare_session(spark)
    bronze = lake.read_raw_ticks(spark, table_path(data_dir, "bronze_ticks"))
    landed = lake.read_landed(spark, table_path(data_dir, "landed_ticks"))
    return compaction.merge_ticks(bronze, landed)


def cluster_by_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze written clustered by time text within each partition, then every
    row with its rank in that order."""
    prepare_session(spark)
    path = f"{run_dir(spark, 'clustered-bronze')}/bronze"
    compaction.write_clustered(lake.read_raw_ticks(spark, table_path(data_dir, "bronze_ticks")), path)
    written = spark.read.schema(BRONZE).parquet(path).select(*BRONZE_COLUMNS)
    return compaction.cluster_by_time(written)


def _bronze_area(spark: SparkSession, data_dir: str) -> str:
    """A fresh copy of the compacted ticks, which a compaction then rewrites in place."""
    path = f"{run_dir(spark, 'bronze-area')}/bronze"
    compaction.write_clustered(lake.read_raw_ticks(spark, table_path(data_dir, "bronze_ticks")), path)
    return path


def run_compaction(spark: SparkSession, data_dir: str) -> compaction.CompactionResult:
    """Run all compaction requests on a fresh copy of the bronze area, which they rewrite in place."""
    prepare_session(spark)
    bronze_path = _bronze_area(spark, data_dir)
    landed = lake.read_landed(spark, table_path(data_dir, "landed_ticks"))
    requests = lake.read_compaction_requests(spark, table_path(data_dir, "compaction_requests"))
    return compaction.compact_ticks(spark, bronze_path, landed, requests)


def compact_ticks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole bronze table after every request has run."""
    return lake.read_raw_ticks(spark, run_compaction(spark, data_dir).bronze_path)


def compaction_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report row per compaction request."""
    return run_compaction(spark, data_dir).report


def scheduled_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each nightly run merges when runs find the landed files that are due by themselves."""
    prepare_session(spark)
    bronze_path = _bronze_area(spark, data_dir)
    landed = lake.read_landed(spark, table_path(data_dir, "landed_ticks"))
    return compact_due_files(spark, landed, bronze_path, f"{run_dir(spark, 'nightly')}/record")
