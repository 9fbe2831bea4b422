"""Streaming jobs over a folder of source tables.

Each job runs its stream over the table as it stands (draining what is there,
as a backfill or a restart would) into a fresh folder under the cluster's
shared folder, and returns what the stream wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from tickforge.config import prepare_session, run_dir
from tickforge.operators.quality import duplicate_keys
from tickforge.schemas import CANDLE_COLUMNS, LANDED, M1_RAW, RAW_COLUMNS
from tickforge.sources.feed import decode_feed
from tickforge.sources.lake import read_parquet, table_path
from tickforge.sources.sinks import write_table
from tickforge.streaming import candles as live
from tickforge.streaming import ingest
from tickforge.streaming.arrival import read_arrival_candles, track_arrival_candles
from tickforge.streaming.bootstrap import bootstrap_lake
from tickforge.streaming.refresh import refresh_derived_tables, refresh_tick_tables
from tickforge.streaming.store import read_candle_store, run_candle_store
from tickforge.streaming.versions import read_candle_versions, track_candle_versions


def _read_candles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*CANDLE_COLUMNS)


def land_raw_ticks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a landing area and return what landed."""
    prepare_session(spark)
    root = run_dir(spark, "landing")
    decoded = decode_feed(ingest.feed_stream(spark, table_path(data_dir, "quote_feed")))
    ingest.land_raw_ticks(decoded, f"{root}/landing", f"{root}/checkpoint", interval=None).awaitTermination()
    landed = read_parquet(spark, f"{root}/landing", LANDED)
    return landed.select("seq", *RAW_COLUMNS, "broker", "ingest_date", "written_at")


def ingest_fanout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan the feed out to landing and the candle builder, run the builder, and
    return the messages the candle branch received."""
    prepare_session(spark)
    root = run_dir(spark, "ingest")
    lines = ingest.feed_stream(spark, table_path(data_dir, "quote_feed"))
    landing, inbox = ingest.start_ingest(lines, f"{root}/landing", f"{root}/inbox", f"{root}/checkpoint", None)
    landing.awaitTermination()
    inbox.awaitTermination()
    received = ingest.stream_source(spark, f"{root}/inbox", ingest.INBOX)
    builder = live.write_m1_stream(
        live.live_m1_candles(received), f"{root}/m1", f"{root}/checkpoint/candles", interval=None
    )
    builder.awaitTermination()
    return read_parquet(spark, f"{root}/inbox", ingest.INBOX)


def stream_feed_ticks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and clean the feed as a stream; return the typed ticks written."""
    prepare_session(spark)
    root = run_dir(spark, "feed-ticks")
    lines = ingest.feed_stream(spark, table_path(data_dir, "quote_feed"))
    ingest.stream_feed_ticks(lines, f"{root}/ticks", f"{root}/checkpoint").awaitTermination()
    columns = ["seq", "broker", "instrument", "tick_time", "bid", "ask", "mid", "status"]
    return spark.read.parquet(f"{root}/ticks").select(*columns)


def live_m1_candles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed ticks through the event-time candle builder into an M1
    store; return the candles it emitted."""
    prepare_session(spark)
    root = run_dir(spark, "live-m1")
    raw = ingest.stream_source(spark, table_path(data_dir, "landed_ticks"), LANDED)
    live.write_m1_stream(live.live_m1_candles(raw), f"{root}/m1", f"{root}/checkpoint", interval=None).awaitTermination()
    return _read_candles(spark, f"{root}/m1")


def write_m1_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream completed candles into an M1 store; return the store's rows."""
    prepare_session(spark)
    root = run_dir(spark, "m1-store")
    candles = ingest.stream_source(spark, table_path(data_dir, "m1_candles"), M1_RAW).select(*CANDLE_COLUMNS)
    live.write_m1_stream(candles, f"{root}/m1", f"{root}/checkpoint", interval=None).awaitTermination()
    return _read_candles(spark, f"{root}/m1")


def refresh_derived_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch the M1 store and the compacted ticks, bring every derived table up to date and check it; return the
    session patterns."""
    prepare_session(spark)
    root = run_dir(spark, "derived")
    queries = [
        refresh_derived_tables(spark, table_path(data_dir, "m1_candles"), root, f"{root}/_checkpoints/candles"),
        refresh_tick_tables(spark, table_path(data_dir, "bronze_ticks"), root, f"{root}/_checkpoints/ticks"),
    ]
    for query in queries:
        query.awaitTermination()
    return spark.read.parquet(f"{root}/gold/session_patterns")


def _arrival_candles(spark: SparkSession, data_dir: str, by_file: bool) -> DataFrame:
    """Stream the landed ticks through the arrival-order rule; keys that repeat, as late ticks make
    them, are written beside the candles as a check report."""
    prepare_session(spark)
    root = run_dir(spark, "arrival-candles")
    raw = ingest.stream_source(spark, table_path(data_dir, "landed_ticks"), LANDED)
    track_arrival_candles(raw, root, f"{root}/checkpoint", by_file=by_file).awaitTermination()
    candles = read_arrival_candles(spark, root)
    write_table(duplicate_keys(candles, ["instrument", "bucket"]), f"{root}/quality/repeated_keys")
    return candles


def arrival_candles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles as a live builder emits them that sees ticks in order of their offset; the open ones are left out."""
    return _arrival_candles(spark, data_dir, by_file=False)


def arrival_candles_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same for a builder that sees one landed file after the other."""
    return _arrival_candles(spark, data_dir, by_file=True)


def live_candle_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed through the live candle store; return what it serves."""
    prepare_session(spark)
    root = run_dir(spark, "candle-store")
    run_candle_store(ingest.feed_stream(spark, table_path(data_dir, "quote_feed")), root)
    return read_candle_store(spark, root)


def candle_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every one-minute candle, as late ticks of the landing area corrected it."""
    prepare_session(spark)
    root = run_dir(spark, "candle-versions")
    raw = ingest.stream_source(spark, table_path(data_dir, "landed_ticks"), LANDED)
    track_candle_versions(raw, root, f"{root}/checkpoint").awaitTermination()
    return read_candle_versions(spark, root)


def bootstrap_lake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session patterns of a new lake that is built from the recorded feed alone."""
    prepare_session(spark)
    return bootstrap_lake(spark, table_path(data_dir, "quote_feed"), run_dir(spark, "new-lake"))
