"""The live builder's arrival-order candle rule, as a stream with lasting state.

Any change of minute between an instrument's consecutive ticks, forwards or
backwards, closes the open candle and opens another. Two things outlast a
micro-batch, both as tables under the stream's own folder: each instrument's open
candle, and a record of the ticks seen, so that a replayed tick never counts again.
Every batch writes its part under its number; a replayed batch writes the same again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickforge.operators.candles import arrival_runs
from tickforge.operators.ticks import clean_ticks
from tickforge.schemas import CANDLE_COLUMNS, PRICE_SIDES, SIDE_PRICES
from tickforge.sources.sinks import exists, write_table
from tickforge.streaming.ingest import trigger

CANDLE_SCHEMA = T.StructType(
    [T.StructField("instrument", T.StringType()), T.StructField("bucket", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in SIDE_PRICES]
    + [T.StructField("tick_count", T.LongType())]
)

# The record of seen ticks is kept in folders of this many offsets, so that a batch reads only those near its own.
RECORD_OFFSETS = 1 << 24
_CANDLES = T.StructType([*CANDLE_SCHEMA, T.StructField("open", T.BooleanType()), T.StructField("batch", T.LongType())])
_SEEN = "instrument string, seq long, stretch long, batch long"


def _first_arrivals(spark: SparkSession, ticks: DataFrame, record: str, batch_id: int) -> DataFrame:
    """Each tick of the batch that no earlier batch had, at the first file that brings it; they are added to the record."""
    row = F.min_by(F.struct("tick_time", "bid", "ask", "mid"), "file_name").alias("tick")
    once = ticks.groupBy("instrument", "seq").agg(F.min("file_name").alias("file_name"), row).select("instrument", "seq", "file_name", "tick.*")
    once = once.withColumn("stretch", F.floor(F.col("seq") / RECORD_OFFSETS)).persist(StorageLevel.MEMORY_AND_DISK)
    if exists(spark, record):
        # Offsets of a batch lie close together, so this is a short list.
        near = [r.stretch for r in once.select("stretch").distinct().collect()]
        seen = spark.read.schema(_SEEN).parquet(record).where(F.col("stretch").isin(near) & (F.col("batch") < batch_id))
        new = once.join(seen, ["instrument", "seq"], "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    else:
        new = once
    added = new.select("instrument", "seq", "stretch", F.lit(batch_id).cast("long").alias("batch"))
    write_table(added, record, ["batch", "stretch"], options={"partitionOverwriteMode": "dynamic"})
    return new


def _continued(runs: DataFrame, opened: DataFrame) -> DataFrame:
    """Runs of a batch after the candles left open before it: an open candle takes in a first run of its minute."""
    begins = runs.where("run = 1").select("instrument", F.col("bucket").alias("begins"))
    before = opened.join(begins, "instrument", "left").withColumn("run", F.when(F.col("begins") == F.col("bucket"), 1).otherwise(0))
    both = before.select(*CANDLE_COLUMNS, "run", F.lit(0).alias("part")).unionByName(runs.select(*CANDLE_COLUMNS, "run", F.lit(1).alias("part")))
    sides = []
    for side in PRICE_SIDES:
        sides += [
            F.min_by(f"{side}_open", "part").alias(f"{side}_open"),
            F.max(f"{side}_high").alias(f"{side}_high"),
            F.min(f"{side}_low").alias(f"{side}_low"),
            F.max_by(f"{side}_close", "part").alias(f"{side}_close"),
        ]
    merged = both.groupBy("instrument", "run", "bucket").agg(*sides, F.sum("tick_count").alias("tick_count"))
    last = both.groupBy("instrument").agg(F.max("run").alias("last"))
    return merged.join(last, "instrument").select(*CANDLE_COLUMNS, (F.col("run") == F.col("last")).alias("open"))


def track_arrival_candles(
    raw: DataFrame, root: str, checkpoint: str, interval: str | None = None, by_file: bool = True
) -> StreamingQuery:
    """Build arrival-order candles from landed ticks under ``root``; ``read_arrival_candles`` gives the closed ones.

    Ticks arrive in order of ``file_name`` and then ``seq``, or of ``seq`` alone. Rows sharing a
    ``seq`` are one tick, which counts where it first arrives. How the files are dealt into
    micro-batches changes nothing as long as they come in order, and neither does a restart.
    """
    spark = raw.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        ticks = clean_ticks(batch, keep=("seq", "file_name"))
        new = _first_arrivals(spark, ticks, f"{root}/seen", batch_id)
        candles, runs = f"{root}/candles", arrival_runs(new, by_file)
        if exists(spark, candles):
            stored = spark.read.schema(_CANDLES).parquet(candles)
            # Open candles are carried from batch to batch; only the newest hold.
            opened = stored.where(F.col("open") & (F.col("batch") == batch_id - 1)).select(*CANDLE_COLUMNS)
        else:
            opened = spark.createDataFrame([], CANDLE_SCHEMA)
        found = _continued(runs, opened).withColumn("batch", F.lit(batch_id).cast("long"))
        write_table(found, candles, ["open", "batch"], options={"partitionOverwriteMode": "dynamic"})
        new.unpersist()

    writer = raw.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return trigger(writer, interval).start()


def read_arrival_candles(spark: SparkSession, root: str) -> DataFrame:
    """All candles closed so far; an empty table before the first."""
    if not exists(spark, f"{root}/candles"):
        return spark.createDataFrame([], CANDLE_SCHEMA)
    return spark.read.schema(_CANDLES).parquet(f"{root}/candles").where("NOT open").select(*CANDLE_COLUMNS)
