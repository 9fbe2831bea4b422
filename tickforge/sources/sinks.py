"""Writers of the silver and gold tables.

Every derived table is written once and downstream steps read the written
copy: that cuts the lineage (a lost executor recomputes from the last written
table, not from raw ticks) and lets one scan feed several consumers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.config import PARQUET_CODEC


def _at(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it names it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    files, where = _at(spark, path)
    return files.exists(where)


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file, as the sign that something is done."""
    files, where = _at(spark, path)
    files.create(where, True).close()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Paths of what lies in a folder, by name; none if there is no such folder."""
    files, where = _at(spark, path)
    return sorted(f"{path}/{f.getPath().getName()}" for f in files.listStatus(where)) if files.exists(where) else []


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> str:
    """Write ``df`` to ``path`` (zstd Parquet by default), optionally partitioned."""
    writer = df.write.mode(mode).format(fmt).option("compression", PARQUET_CODEC)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def materialize(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` and return the written table, with the same column order."""
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def renew(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str], whole: bool) -> DataFrame:
    """Write ``df`` in place of the partitions it has rows for (of everything, if ``whole``); returns the written table.

    Other partitions keep their files. ``df`` must not read from ``path``.
    """
    mode = "static" if whole else "dynamic"
    # Sorting by partition keeps each to a few files, and splits a large one over tasks.
    write_table(df.repartitionByRange(*partition_by, *df.columns[:2]), path, partition_by, options={"partitionOverwriteMode": mode})
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def one_task_each(df: DataFrame, keys: Sequence[str], rows_per_task: int) -> DataFrame:
    """Bring the rows of each key into one task, or into as many as ``rows_per_task`` asks for.

    A small batch then gives one file for each key, and a backlog of one key is written by several tasks.
    """
    tasks = df.groupBy(*(F.col(k).alias(f"_key{i}") for i, k in enumerate(keys))).agg(F.ceil(F.count("*") / rows_per_task).alias("_tasks"))
    same = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    spread = df.join(tasks, same).withColumn("_task", F.pmod(F.xxhash64(*df.columns), "_tasks"))
    return spread.repartition(*keys, "_task").select(*df.columns)


# Layer of every derived table: staged ticks in bronze, other staging and
# intermediate tables in silver, session marts in gold.
LAYERS = {
    "ticks": "bronze",
    "ticks_all_sources": "silver",
    "ticks_ny_adjusted": "silver",
    "m1": "silver",
    "m1_ny_adjusted": "silver",
    "ohlc": "silver",
    "session_candles": "gold",
    "session_stats": "gold",
    "session_patterns": "gold",
}


def table_location(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``: ``<root>/<layer>/<name>``."""
    return f"{root.rstrip('/')}/{LAYERS.get(name, 'silver')}/{name}"


def write_tables(
    tables: Mapping[str, DataFrame],
    root: str,
    fmt: str = "parquet",
    partition_by: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, str]:
    """Write every table to its layer under ``root``; returns name -> location."""
    partition_by = partition_by or {}
    return {
        name: write_table(df, table_location(root, name), partition_by.get(name, ()), fmt=fmt)
        for name, df in tables.items()
    }
