"""Candle versions kept up to date from a stream of landed ticks.

No tick is too late: there is no watermark. Ticks and candle versions are two
tables to which each micro-batch adds its own partitions. A late tick makes its
micro-batch read the earlier ticks of its minute and write that minute's versions
anew; other minutes are neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickforge.operators.ticks import clean_ticks
from tickforge.operators.versions import VERSION_COLUMNS, candle_versions, first_known
from tickforge.schemas import PRICE_SIDES, SIDE_PRICES
from tickforge.sources.sinks import exists, write_table
from tickforge.streaming.ingest import trigger

_PARTITIONS = ", day date, batch long"
_TICKS = (
    "instrument string, seq long, known_from timestamp, tick_time timestamp, "
    + ", ".join(f"{side} double" for side in PRICE_SIDES) + _PARTITIONS
)
_VERSIONS = (
    "instrument string, bucket timestamp, known_from timestamp, known_until timestamp, "
    + ", ".join(f"{price} double" for price in SIDE_PRICES) + ", tick_count long" + _PARTITIONS
)


def _add(table: DataFrame, path: str, time: str, batch_id: int) -> None:
    """Write a micro-batch's partitions; a repeated micro-batch writes the same ones again."""
    dated = table.withColumn("day", F.to_date(time)).withColumn("batch", F.lit(batch_id).cast("long"))
    clustered = dated.repartitionByRange("day", "instrument", time)
    write_table(clustered, path, ["day", "batch"], options={"partitionOverwriteMode": "dynamic"})


def track_candle_versions(raw: DataFrame, root: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Keep all versions of the one-minute candles of landed ticks under ``root``; ``read_candle_versions`` reads them.

    A tick is known from the smallest ``written_at`` of the rows sharing its ``seq``. The order of
    files, how many come in a micro-batch, replayed ticks and restarts change nothing.
    """
    spark = raw.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        new = first_known(clean_ticks(batch, keep=("seq", "written_at")))
        _add(new, f"{root}/ticks", "tick_time", batch_id)
        if not exists(spark, f"{root}/ticks"):
            return
        minute = F.date_trunc("minute", "tick_time")
        stored = spark.read.schema(_TICKS).parquet(f"{root}/ticks").withColumn("bucket", minute)
        touched = stored.where(F.col("batch") == batch_id).select("day", "instrument", "bucket").distinct()
        # A replay must not see what later micro-batches would have added.
        ticks = stored.where(F.col("batch") <= batch_id).join(touched, ["day", "instrument", "bucket"], "left_semi")
        _add(candle_versions(first_known(ticks, "known_from")), f"{root}/versions", "bucket", batch_id)

    writer = raw.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return trigger(writer, interval).start()


def read_candle_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every candle; what a minute's last micro-batch wrote replaces what earlier ones did."""
    if not exists(spark, f"{root}/versions"):
        return spark.createDataFrame([], _VERSIONS).select(*VERSION_COLUMNS)
    written = spark.read.schema(_VERSIONS).parquet(f"{root}/versions")
    newest = F.max("batch").over(Window.partitionBy("day", "instrument", "bucket"))
    return written.withColumn("_newest", newest).where("batch = _newest").select(*VERSION_COLUMNS)
