"""Nightly compaction that finds its own work.

No request list is needed: a lasting record says which landed files were merged.
A run takes every other file that is due, late files of old days included. Nights
that were missed are caught up in one merge, and the report still tells what each
night merges.

Each run first writes what it will do to a folder of the record: the new content of
the partitions, the report and, last, the list of files. Only then does it
replace the partitions. A run that stops before the list is written leaves no
trace; one that stops later is finished by the next run, with the same report.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.config import job_description
from tickforge.operators.compaction import in_time_order, time_slices, write_clustered
from tickforge.schemas import BRONZE, BRONZE_COLUMNS, PARTITION_COLUMNS
from tickforge.sources.sinks import exists, mark, materialize, subfolders

RUN_MINUTE = 10
_FILE = [*PARTITION_COLUMNS, "file_name"]
_DONE = "_DONE"
_FILES = "broker string, instrument string, ingest_date date, file_name string, run_at timestamp"
_REPORT = "run_at timestamp, broker string, instrument string, ingest_date date, files_merged long, rows_added long, row_count long"


def _night(run_minute: int = RUN_MINUTE) -> Column:
    """The nightly run that merges a row, if its file was complete when the row was written."""
    start = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(run_minute))
    night = F.date_add(F.to_date(F.col("written_at") - start), 1)
    return F.greatest(night, F.date_add("ingest_date", 1)).cast("timestamp") + start


def landed_files(landed: DataFrame, run_minute: int = RUN_MINUTE) -> DataFrame:
    """Every landed file with the nightly run that merges it: ``broker, instrument, ingest_date, file_name, run_at``.

    Runs start ``run_minute`` minutes after midnight UTC. A file goes to the first run that starts after its
    last row was written, on a later date than its ingest date. ``first_run_at`` is the run for its first row.
    """
    night = _night(run_minute)
    return landed.groupBy(*_FILE).agg(F.max(night).alias("run_at"), F.min(night).alias("first_run_at"))


def _nothing(spark: SparkSession, schema: str) -> DataFrame:
    """An empty table. The filter shows Spark that it is, so joins and unions with it cost nothing."""
    return spark.createDataFrame([], schema).where("false")


def merged_files(spark: SparkSession, record: str) -> DataFrame:
    """The files that finished runs have merged."""
    runs = [f"{run}/files" for run in subfolders(spark, record) if exists(spark, f"{run}/{_DONE}")]
    return spark.read.schema(_FILES).parquet(*runs) if runs else _nothing(spark, _FILES)


def _due_rows(landed: DataFrame, touched: DataFrame, others: DataFrame) -> DataFrame:
    """Ticks of the due files with the run that merges them.

    A row's own write time names the run of its file, except for ``others``: files of the ``touched`` partitions
    that are not due, or were written over several nights. As they are few as a rule, ticks
    need no shuffle to find their file.
    """
    rows = landed.dropna(subset=_FILE).join(touched, PARTITION_COLUMNS, "left_semi").withColumn("_night", _night())
    rows = rows.join(others.select(*_FILE, "run_at", "due"), _FILE, "left").where("due IS NULL OR due")
    return rows.select(*BRONZE_COLUMNS, F.coalesce("run_at", "_night").alias("run_at"))


def _publish(spark: SparkSession, bronze_path: str, run: str, merged: DataFrame | None = None) -> DataFrame:
    """Replace the partitions of a prepared run; doing it again changes nothing.

    ``merged`` is the run's new content in time order, if it is still at hand.
    """
    with job_description(spark, "nightly compaction: rewrite partitions"):
        if merged is None:
            write_clustered(spark.read.schema(BRONZE).parquet(f"{run}/merged"), bronze_path)
        else:
            write_clustered(merged, bronze_path, ordered=True)
    mark(spark, f"{run}/{_DONE}")
    return spark.read.schema(_REPORT).parquet(f"{run}/report")


def compact_due_files(spark: SparkSession, landed: DataFrame, bronze_path: str, record: str, now: datetime | None = None) -> DataFrame:
    """Merge every landed file that is due at ``now`` (None: all there are) and no run has merged yet.

    A partition then holds the distinct rows of its compacted rows and all its files merged so far, in order of
    their time text; partitions without such files keep theirs. Returns one row per nightly run and
    partition: ``run_at``, the partition, ``files_merged``, ``rows_added`` (rows it did not hold before) and
    ``row_count`` afterwards. Without files to merge nothing is written. ``record`` is
    a folder of this job's own, which lasts from run to run.
    """
    unfinished = [run for run in subfolders(spark, record) if exists(spark, f"{run}/files/_SUCCESS") and not exists(spark, f"{run}/{_DONE}")]
    reports = [_publish(spark, bronze_path, run) for run in unfinished]

    done = merged_files(spark, record).select(*_FILE, F.lit(True).alias("done"))
    due = F.col("done").isNull() & (F.lit(True) if now is None else F.col("run_at") <= F.lit(now))
    listed = landed_files(landed).join(done, _FILE, "left").withColumn("due", due).drop("done").persist()
    if not listed.where("due").isEmpty():
        run = f"{record}/{uuid.uuid4().hex[:12]}"
        listing = materialize(spark, listed, f"{run}/listed")
        files = listing.where("due")
        touched = F.broadcast(files.select(*PARTITION_COLUMNS).distinct())
        others = listing.join(touched, PARTITION_COLUMNS, "left_semi").where("NOT due OR first_run_at < run_at")
        # Stored, so that Spark knows how few they are.
        rows = _due_rows(landed, touched, materialize(spark, others, f"{run}/others"))
        if exists(spark, bronze_path):
            held = spark.read.schema(BRONZE).parquet(bronze_path).join(touched, PARTITION_COLUMNS, "left_semi")
            # Rows held before any run come first.
            rows = rows.unionByName(held.select(*BRONZE_COLUMNS, F.timestamp_seconds(F.lit(0)).alias("run_at")))
        distinct = time_slices(rows).groupBy(*BRONZE_COLUMNS).agg(F.min("run_at").alias("run_at"))
        # Kept in order for the rewrite, which then needs no shuffle of its own.
        content = in_time_order(distinct).persist(StorageLevel.DISK_ONLY)
        merged = materialize(spark, content, f"{run}/merged")
        added = merged.groupBy(*PARTITION_COLUMNS, "run_at").agg(F.count("*").alias("rows_added"))
        counts = files.groupBy(*PARTITION_COLUMNS, "run_at").agg(F.count("*").alias("files_merged"))
        so_far = Window.partitionBy(*PARTITION_COLUMNS).orderBy("run_at")
        report = (
            counts.join(added, [*PARTITION_COLUMNS, "run_at"], "full")
            .withColumn("row_count", F.coalesce(F.sum("rows_added").over(so_far), F.lit(0)))
            .where("files_merged IS NOT NULL")
            .select("run_at", *PARTITION_COLUMNS, "files_merged", F.coalesce("rows_added", F.lit(0)).alias("rows_added"), "row_count")
        )
        materialize(spark, report, f"{run}/report")
        materialize(spark, files.select(*_FILE, "run_at"), f"{run}/files")
        reports.append(_publish(spark, bronze_path, run, content))
        content.unpersist()
    listed.unpersist()
    out = _nothing(spark, _REPORT)
    for report in reports:
        out = out.unionByName(report)
    return out
