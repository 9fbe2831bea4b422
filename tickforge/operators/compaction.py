"""Tick compaction: merge landed ticks into the bronze area.

Landed files arrive once a minute per broker and instrument; compaction turns
each requested (broker, instrument, ingest_date) partition into one set of
distinct rows clustered by time, so readers scan few, ordered files.

The whole request list is handled in one run, which also covers backfills:
the merge is a semi join on the requested partitions and a range-partitioned
write, which splits a hot partition over several tasks and removes repeats in
the same shuffle.

Landed files are never removed by this code. When a request asks for its
landed files to be deleted, their names go to a removal log after the bronze
write succeeds; readers skip logged files
(``read_landing(..., removed_log=...)``), and the storage's own retention
rules reclaim the space.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.config import job_description, run_dir
from tickforge.schemas import BRONZE, BRONZE_COLUMNS, PARTITION_COLUMNS
from tickforge.sources.lake import REMOVED_COLUMNS, live_landed, read_removed
from tickforge.sources.sinks import write_table

REMOVED_LOG = "_removed_landing_files"
# Rows that one task sorts and writes, about 20 MB of ticks in a shuffle.
ROWS_PER_SLICE = 250_000
_TIME_ORDER = [*PARTITION_COLUMNS, "time"]


def dedup_ticks(raw: DataFrame) -> DataFrame:
    """One row per distinct raw payload within its partition.

    The payload is the nine raw columns (books included, level order
    mattering) plus broker and ingest_date; nulls compare equal. With a
    ``seq`` column the smallest one is kept. Ticks sharing a time but not
    their liquidity or status are different payloads and both stay.
    """
    if "seq" not in raw.columns:
        return raw.select(*BRONZE_COLUMNS).distinct()
    return raw.groupBy(*BRONZE_COLUMNS).agg(F.min("seq").alias("seq")).select("seq", *BRONZE_COLUMNS)


def landed_partitions(landed: DataFrame) -> DataFrame:
    return landed.select(*PARTITION_COLUMNS).distinct()


def merge_ticks(bronze: DataFrame, landed: DataFrame) -> DataFrame:
    """Bronze rows of every partition that has landed rows, plus those landed
    rows, with multiplicity kept (no dedup)."""
    touched = bronze.join(landed_partitions(landed), PARTITION_COLUMNS, "left_semi")
    return touched.select(*BRONZE_COLUMNS).unionByName(landed.select(*BRONZE_COLUMNS))


def tick_history(bronze: DataFrame, landed: DataFrame, bronze_distinct: bool = False) -> DataFrame:
    """Compacted plus newly landed ticks as distinct raw rows (nulls equal).

    The distinct is partially aggregated, so repeats collapse before the
    shuffle. When the caller knows the bronze rows are already distinct (as
    compaction writes them), ``bronze_distinct`` limits the distinct to the
    partitions that also have landed rows and lets every other bronze
    partition pass through without a shuffle.
    """
    if not bronze_distinct:
        return bronze.select(*BRONZE_COLUMNS).unionByName(landed.select(*BRONZE_COLUMNS)).distinct()
    touched = landed_partitions(landed)
    untouched = bronze.join(touched, PARTITION_COLUMNS, "left_anti").select(*BRONZE_COLUMNS)
    merged = (
        bronze.join(touched, PARTITION_COLUMNS, "left_semi")
        .select(*BRONZE_COLUMNS)
        .unionByName(landed.select(*BRONZE_COLUMNS))
        .distinct()
    )
    return untouched.unionByName(merged)


def cluster_by_time(bronze: DataFrame, prefix_len: int = 19) -> DataFrame:
    """Every row with ``time_rank`` = 1 + rows of its partition whose time text
    sorts strictly before it (code-point order, null first; ties share a rank).

    Ranking a whole partition in one window would put a hot partition in one
    task, so the rank is built from counts instead. Rows are first counted per
    distinct time (a partially aggregated group, so repeated times collapse
    before the shuffle). Distinct times are then split into blocks by a prefix
    of the text (to the second, by default); the prefix preserves the text
    order, so a time's rank is the count of smaller times in its block plus
    the sizes of all earlier blocks. Each window sees one block of distinct
    times, or the small per-block summary of one partition.
    """
    # A null time shares the empty block with empty text: both sort before all else.
    counted = bronze.groupBy(*PARTITION_COLUMNS, "time").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_block", F.coalesce(F.substring(F.col("time"), 1, prefix_len), F.lit(""))
    )
    sizes = counted.groupBy(*PARTITION_COLUMNS, "_block").agg(F.sum("_n").alias("_block_n"))
    earlier = Window.partitionBy(*PARTITION_COLUMNS).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_block_n").over(earlier), F.lit(0))).drop("_block_n")
    in_block = (
        Window.partitionBy(*PARTITION_COLUMNS, "_block")
        .orderBy(F.col("time").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = counted.join(offsets, PARTITION_COLUMNS + ["_block"]).select(
        *PARTITION_COLUMNS,
        "time",
        (F.lit(1) + F.col("_before") + F.coalesce(F.sum("_n").over(in_block), F.lit(0))).cast("long").alias("time_rank"),
    )
    return bronze.join(ranks, PARTITION_COLUMNS + ["time"], "left").select(*BRONZE_COLUMNS, "time_rank").withColumn(
        "time_rank", F.coalesce(F.col("time_rank"), F.lit(1).cast("long"))
    )


def time_slices(df: DataFrame) -> DataFrame:
    """Deal ticks out by partition keys and time, each task getting one contiguous slice.

    A large partition is split over several tasks, and equal rows share a slice. The
    number of slices follows the number of rows, so a task's share does not grow with
    the table. ``df`` is read three times; give one that is quick to read.
    """
    return df.repartitionByRange(df.count() // ROWS_PER_SLICE + 1, *_TIME_ORDER)


def in_time_order(slices: DataFrame) -> DataFrame:
    return slices.sortWithinPartitions(*_TIME_ORDER)


def write_clustered(df: DataFrame, path: str, mode: str = "overwrite", distinct: bool = False, ordered: bool = False) -> None:
    """Write ticks partitioned by broker, instrument and ingest_date, each
    partition's files in ascending time-text order.

    The slices of ``time_slices`` become files with disjoint, ordered time
    ranges. Equal rows share a slice, so ``distinct`` removes repeats there
    without another shuffle. With ``ordered``, ``df`` holds such slices in time
    order already and is written as it is.
    """
    if not ordered:
        slices = time_slices(df.select(*BRONZE_COLUMNS))
        df = in_time_order(slices.distinct() if distinct else slices)
    write_table(
        df.select(*BRONZE_COLUMNS),
        path,
        partition_by=PARTITION_COLUMNS,
        mode=mode,
        options={"partitionOverwriteMode": "dynamic"},
    )


@dataclass
class CompactionResult:
    """What a compaction run did: the per-request report and where bronze lives."""

    report: DataFrame
    bronze_path: str


def compact_ticks(
    spark: SparkSession,
    bronze_path: str,
    landed: DataFrame,
    requests: DataFrame,
    removed_log: str | None = None,
) -> CompactionResult:
    """Merge the requested landed partitions into bronze and report per request.

    Requests run in ``requested_at`` order. A request finds the landed files of
    its partition unless an earlier request for that partition deleted them.
    Each partition with files found becomes the distinct rows of its bronze
    and landed rows, clustered by time; only those partitions are rewritten
    (dynamic partition overwrite). Unreadable bronze history fails the job.
    After the write, files of partitions whose request set ``delete_raw`` are
    logged as removed, so a rerun finds nothing and changes nothing.
    """
    removed_log = removed_log or f"{bronze_path.rstrip('/')}/{REMOVED_LOG}"
    # Only the requested partitions' landed rows matter; they are read once and
    # kept (spilling to disk if needed) for the file counts, the merge and the log.
    # The short list of partitions goes to the rows: a shuffle by partition would
    # bring all rows of a busy one into one task.
    requested = requests.select(*PARTITION_COLUMNS).distinct()
    live = (
        live_landed(landed, read_removed(spark, removed_log))
        .join(F.broadcast(requested), PARTITION_COLUMNS, "left_semi")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    files = live.groupBy(*PARTITION_COLUMNS).agg(F.count_distinct("file_name").alias("_files"))

    in_order = Window.partitionBy(*PARTITION_COLUMNS).orderBy("requested_at", "request_id")
    requests = requests.withColumn(
        "_deleted_before",
        F.coalesce(
            F.max(F.col("delete_raw").cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )
        == 1,
    )
    found = (
        requests.join(files, PARTITION_COLUMNS, "left")
        .withColumn(
            "files_compacted",
            F.when(F.col("_deleted_before"), F.lit(0)).otherwise(F.coalesce(F.col("_files"), F.lit(0))).cast("long"),
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    merged_parts = F.broadcast(found.filter(F.col("files_compacted") > 0).select(*PARTITION_COLUMNS).distinct())

    # A new lake has no history yet; an area that exists must be readable.
    area = spark._jvm.org.apache.hadoop.fs.Path(bronze_path)
    if area.getFileSystem(spark._jsc.hadoopConfiguration()).exists(area):
        bronze = spark.read.schema(BRONZE).parquet(bronze_path).select(*BRONZE_COLUMNS)
    else:
        bronze = spark.createDataFrame([], BRONZE).select(*BRONZE_COLUMNS)
    merged = bronze.join(merged_parts, PARTITION_COLUMNS, "left_semi").unionByName(
        live.join(merged_parts, PARTITION_COLUMNS, "left_semi").select(*BRONZE_COLUMNS)
    )
    # Stage the merge first: the bronze overwrite then never reads what it replaces.
    # The staging copy is not partitioned, which keeps it to one file per task.
    staging = run_dir(spark, "compaction-staging")
    with job_description(spark, "compaction: merge requested partitions"):
        write_table(merged, f"{staging}/merged")
    staged = spark.read.schema(BRONZE).parquet(f"{staging}/merged").select(*BRONZE_COLUMNS)
    with job_description(spark, "compaction: rewrite bronze partitions"):
        write_clustered(staged, bronze_path, distinct=True)
    copy = spark._jvm.org.apache.hadoop.fs.Path(staging)
    copy.getFileSystem(spark._jsc.hadoopConfiguration()).delete(copy, True)

    written = spark.read.schema(BRONZE).parquet(bronze_path).join(merged_parts, PARTITION_COLUMNS, "left_semi")
    counts = written.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    location = F.concat(
        F.lit(bronze_path.rstrip("/") + "/broker="),
        F.col("broker"),
        F.lit("/instrument="),
        F.col("instrument"),
        F.lit("/ingest_date="),
        F.col("ingest_date").cast("string"),
    )
    report = (
        found.join(counts, PARTITION_COLUMNS, "left")
        .select(
            "request_id",
            "broker",
            "instrument",
            "ingest_date",
            "files_compacted",
            F.when(F.col("files_compacted") > 0, F.coalesce(F.col("_rows"), F.lit(0)))
            .otherwise(F.lit(0))
            .cast("long")
            .alias("row_count"),
            F.when(F.col("files_compacted") > 0, location).alias("output_path"),
            F.when(F.col("delete_raw"), F.col("files_compacted")).otherwise(F.lit(0)).cast("long").alias("files_deleted"),
        )
    )
    # The report is written before the removal log changes, which it depends on.
    report_path = f"{run_dir(spark, 'compaction-report')}/report"
    with job_description(spark, "compaction: report"):
        write_table(report, report_path)
    report = spark.read.parquet(report_path)

    deleting = found.filter(F.col("delete_raw") & (F.col("files_compacted") > 0)).select(*PARTITION_COLUMNS).distinct()
    newly_removed = live.join(F.broadcast(deleting), PARTITION_COLUMNS, "left_semi").select(*REMOVED_COLUMNS).distinct()
    with job_description(spark, "compaction: log removed landed files"):
        write_table(newly_removed, removed_log, mode="append")
    live.unpersist()
    found.unpersist()
    return CompactionResult(report=report, bronze_path=bronze_path)
