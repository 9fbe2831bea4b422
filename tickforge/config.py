"""Session settings and defaults shared by every job.

Every entry point calls :func:`prepare_session` so that time arithmetic runs in
UTC and Parquet timestamps are written as plain microseconds, whatever the
cluster's defaults are.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# New York close that starts each trading day; FX trading days roll at 17:00 New York.
MARKET_TZ = "America/New_York"
CLOSE_HOUR = 17

# Fixed UTC trading sessions: (name, start minute of day, end minute of day), end excluded.
SESSIONS = (
    ("tokyo", 0, 9 * 60),
    ("london", 8 * 60, 17 * 60),
    ("new_york", 13 * 60, 22 * 60),
    ("london_ny_overlap", 13 * 60, 17 * 60),
)

# Within-day order of the three main sessions; the overlap session has no order.
SESSION_ORDER = (("tokyo", 1), ("london", 2), ("new_york", 3))

ATR_PERIODS = 5
REGIME_LOW = 0.25
REGIME_HIGH = 0.75

# Live candle cache retention, counted from the write.
RECENT_TTL_HOURS = 48

# Accepted raw tick statuses.
TICK_STATUSES = ("tradeable", "non-tradeable")

PARQUET_CODEC = "zstd"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on; only runtime SQL settings are touched."""
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    conf.set("spark.sql.parquet.compression.codec", PARQUET_CODEC)
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Session settings that hold inside the block only."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``. Only a local session may
    run without one; it then gets a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="tickforge-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tickforge/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def job_description(spark: SparkSession, text: str) -> Iterator[None]:
    """Label the Spark jobs started inside the block (event log, status pages)."""
    context = spark.sparkContext
    previous = context.getLocalProperty("spark.job.description")
    context.setJobDescription(text)
    try:
        yield
    finally:
        context.setJobDescription(previous)
