"""The live candle store: from the feed to what a trading engine reads.

Three streams share the work, each with its own checkpoint, so a restart loses
no candle:

1. the feed becomes one-minute candles, each appended to the M1 store once it is complete;
2. new candles of the M1 store are served, and each is taken back after its
   time to live, also while no tick arrives;
3. the candle in progress of every instrument is kept beside them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickforge.config import RECENT_TTL_HOURS, settings
from tickforge.schemas import CANDLE_COLUMNS
from tickforge.sources.feed import decode_feed
from tickforge.streaming.arrival import CANDLE_SCHEMA
from tickforge.streaming.candles import live_m1_candles, write_m1_stream
from tickforge.streaming.ingest import stream_source, trigger
from tickforge.streaming.serving import SnapshotWriter, latest_snapshot, track_current_candles

SERVED_SCHEMA = T.StructType([*CANDLE_SCHEMA, T.StructField("written_at", T.TimestampType())])
_CHANGE_SCHEMA = T.StructType([*SERVED_SCHEMA, T.StructField("expired", T.BooleanType())])
_CHANGES = _CHANGE_SCHEMA.fieldNames()


def expiring(candles: DataFrame, ttl_seconds: float) -> DataFrame:
    """Changes of a served table: each candle when it arrives, and its key again (``expired``) once its time is up.

    An instrument's candles of one day share a timer, which is set for the first of them to expire. No task holds
    more than such a day, and a long backlog does not start a timer for every minute.
    A candle that arrives again is served anew and its time starts over.
    """
    ttl = int(ttl_seconds * 1000)

    def serve(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        # When each minute's candle was written.
        written = dict(zip(*state.get)) if state.exists else {}
        if state.hasTimedOut:
            over = [bucket for bucket, at in written.items() if at + ttl <= now]
            for bucket in over:
                del written[bucket]
            rows = pd.DataFrame({"instrument": key[0], "bucket": pd.to_datetime(over, unit="us")})
        else:
            rows = pd.concat(batches).drop_duplicates("bucket", keep="last")
            written |= dict.fromkeys(rows["bucket"].astype("datetime64[us]").astype("int64").tolist(), now)
        expired = state.hasTimedOut
        if written:
            state.update((list(written), list(written.values())))
            state.setTimeoutDuration(max(min(written.values()) + ttl - now, 1))
        else:
            state.remove()
        yield rows.assign(written_at=pd.Timestamp(now, unit="ms"), expired=expired).reindex(columns=_CHANGES)

    days = candles.select(*CANDLE_COLUMNS, F.to_date("bucket").alias("day"))
    return days.groupBy("instrument", "day").applyInPandasWithState(
        serve, _CHANGE_SCHEMA, "buckets array<long>, written array<long>", "append", GroupStateTimeout.ProcessingTimeTimeout
    )


def serve_completed(
    candles: DataFrame, root: str, checkpoint: str, interval: str | None = None, ttl_seconds: float = RECENT_TTL_HOURS * 3600
) -> StreamingQuery:
    """Keep a stream of completed candles as a served table under ``root``, each for ``ttl_seconds``.

    The table is a series of snapshots; a micro-batch that changes nothing writes none, and a
    replayed one writes the same again. With ``interval`` timers fire at every trigger; None
    serves what is there and stops.
    """
    spark = candles.sparkSession
    snapshots = SnapshotWriter(spark, root)

    def step(changes: DataFrame, batch_id: int) -> None:
        changes = changes.persist()
        if not changes.isEmpty():
            served = changes.where("NOT expired").select(*SERVED_SCHEMA.fieldNames())
            previous = latest_snapshot(spark, root, before=batch_id)
            if previous is not None:
                kept = previous.join(changes.select("instrument", "bucket"), ["instrument", "bucket"], "left_anti")
                served = served.unionByName(kept)
            snapshots.write(served, batch_id)
        changes.unpersist()

    writer = expiring(candles, ttl_seconds).writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    # Waiting timers ask for one more batch for ever, so a run that shall end takes only batches with data.
    with settings(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": str(interval is not None).lower()}):
        return trigger(writer, interval).start()


def run_candle_store(
    lines: DataFrame, root: str, interval: str | None = None, ttl_seconds: float = RECENT_TTL_HOURS * 3600
) -> list[StreamingQuery]:
    """Start the three streams over feed lines; all they write lies under ``root``.

    With ``interval`` None each stream handles what is there and stops before the next one starts.
    Started again with the same ``root``, they go on where they stopped.
    """
    spark = lines.sparkSession
    raw = decode_feed(lines)
    built = write_m1_stream(live_m1_candles(raw), f"{root}/m1", f"{root}/checkpoints/m1", interval)
    # A feed line has an offset of its own, so no tick comes twice.
    current = track_current_candles(raw, f"{root}/current", f"{root}/checkpoints/current", interval, lateness=None)
    if interval is None:
        built.awaitTermination()
        current.awaitTermination()
    else:
        # The M1 store must exist before it can be watched.
        where = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/m1")
        where.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(where)
    completed = stream_source(spark, f"{root}/m1", CANDLE_SCHEMA)
    served = serve_completed(completed, f"{root}/completed", f"{root}/checkpoints/completed", interval, ttl_seconds)
    if interval is None:
        served.awaitTermination()
    return [built, current, served]


def read_candle_store(spark: SparkSession, root: str) -> DataFrame:
    """What is served now: completed candles and each instrument's candle in progress, told apart by ``state``."""
    tables = []
    for state in ("completed", "current"):
        found = latest_snapshot(spark, f"{root}/{state}")
        rows = spark.createDataFrame([], SERVED_SCHEMA) if found is None else found
        tables.append(rows.select(F.lit(state).alias("state"), *SERVED_SCHEMA.fieldNames()))
    return tables[0].unionByName(tables[1])
