"""A build of all derived tables in which bad data stops where it is found.

Every table is written beside its earlier version and checked there. Only a
table that passes takes the place of the earlier one; what depends on a
table that did not pass is skipped and keeps its content.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.config import SESSION_ORDER, SESSIONS, job_description, prepare_session, run_dir
from tickforge.operators import candles, quality, sessions, ticks
from tickforge.schemas import KEYS
from tickforge.sources.lake import read_m1_raw, read_raw_ticks, table_path
from tickforge.sources.sinks import exists, mark, materialize, subfolders

log = logging.getLogger(__name__)

PASSED, FAILED, SKIPPED = "passed", "failed", "skipped"
_MARK = "_PUBLISHED"


@dataclass(frozen=True)
class Table:
    """One derived table: the table or source it is built from, how, and what must not be found in it."""

    name: str
    source: str
    build: Callable[[DataFrame], DataFrame]
    keys: list[str]
    violations: Mapping[str, Column] = field(default_factory=dict)
    can_be_null: tuple[str, ...] = ()


def derived_tables() -> list[Table]:
    """All derived tables; each comes after the one it is built from."""
    candle = {"ohlc_invariants": quality.any_condition(quality.candle_conditions())}
    rank = F.col("session_atr_rank")
    names, orders = ([s[i] for s in SESSION_ORDER] for i in (0, 1))
    key = KEYS["candles"]
    return [
        Table("stage_ticks", "bronze_ticks", lambda raw: ticks.stage_ticks(raw, keep=("broker",)), KEYS["ticks"], {"crossed_quotes": F.col("ask") < F.col("bid")}),
        Table("union_sources", "stage_ticks", ticks.union_sources, KEYS["ticks_all_sources"]),
        Table("adjust_ticks", "union_sources", ticks.adjust_ticks, KEYS["ticks"]),
        Table("stage_m1", "m1_candles", candles.stage_m1, KEYS["m1"], candle),
        Table("resample_m5", "stage_m1", lambda m1: candles.resample(m1, "5 minutes"), key, candle),
        Table("resample_m15", "stage_m1", lambda m1: candles.resample(m1, "15 minutes"), key, candle),
        Table("resample_h1", "stage_m1", lambda m1: candles.resample(m1, "1 hour"), key, candle),
        Table("adjust_candles", "stage_m1", candles.adjust_candles, key),
        Table("resample_h4", "adjust_candles", candles.resample_aligned, key, candle),
        Table("resample_d1", "adjust_candles", candles.resample_daily, key, candle),
        Table(
            "session_candles", "stage_m1", lambda m1: sessions.session_candles(sessions.assign_sessions(m1)), KEYS["session_candles"],
            {"ohlc_invariants": quality.any_condition(quality.ohlc_conditions()), "accepted_session_name": quality.outside("session_name", [s[0] for s in SESSIONS])},
        ),
        Table(
            "session_stats", "session_candles", sessions.session_stats, KEYS["session_stats"],
            {"derived_metrics": quality.any_condition(quality.session_stats_checks())}, ("prev_close", "close_vs_range"),
        ),
        Table(
            "session_patterns", "session_stats", sessions.session_patterns, KEYS["session_patterns"],
            {
                "derived_metrics": (rank < 0) | (rank > 1),
                "accepted_session_name": quality.outside("session_name", names),
                "accepted_session_order": quality.outside("session_order", orders),
                "accepted_vol_regime": quality.outside("session_vol_regime", ["low", "normal", "high"]),
            },
            ("close_vs_range", "prev_session_close", "prev_session_high", "prev_session_low", "broke_prev_high", "broke_prev_low"),
        ),
    ]


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest version of a table that passed its checks; None before the first."""
    valid = [version for version in subfolders(spark, f"{root}/{name}") if exists(spark, f"{version}/{_MARK}")]
    return spark.read.parquet(valid[-1]) if valid else None


def _build(spark: SparkSession, table: Table, source: DataFrame, path: str, report: str) -> tuple[str, int | None, DataFrame | None]:
    """Write and check one table; publish it if nothing is wrong."""
    try:
        with job_description(spark, f"build {table.name}"):
            written = materialize(spark, table.build(source), path)
            rows = written.count()
    except PySparkException as error:
        log.warning("%s could not be built: %s", table.name, str(error).splitlines()[0])
        return FAILED, None, None
    required = [c for c in written.columns if c not in table.can_be_null]
    with job_description(spark, f"check {table.name}"):
        checks = materialize(spark, quality.check_counts(written, table.name, table.violations, table.keys, required), report)
        # One row for each check.
        failing = checks.where("failures > 0").collect()
    for row in failing:
        log.warning("check %s on %s: %d failing rows", row.check_name, table.name, row.failures)
    if failing:
        return FAILED, rows, None
    mark(spark, f"{path}/{_MARK}")
    return PASSED, rows, written


def gated_build(spark: SparkSession, sources: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Build, check and publish every derived table under ``root``: ``table_name, status, n_rows``.

    ``sources`` has the raw tables ``bronze_ticks`` and ``m1_candles``. A table is ``failed`` when its build
    raises an error (``n_rows`` is null) or a check finds a row, and ``skipped`` when a
    table before it did not pass. Failed versions stay for inspection, with their check report under
    ``<root>/quality``; ``read_published`` gives what is valid.
    """
    version = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    passed, report = dict(sources), []
    for table in derived_tables():
        status, rows = SKIPPED, None
        if table.source in passed:
            place = f"{table.name}/{version}"
            status, rows, written = _build(spark, table, passed[table.source], f"{root}/{place}", f"{root}/quality/{place}")
            if written is not None:
                passed[table.name] = written
        report.append((table.name, status, rows))
    return spark.createDataFrame(report, "table_name string, status string, n_rows long")


def gated_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every derived table when all were built from the compacted ticks and the M1 store."""
    prepare_session(spark)
    sources = {"bronze_ticks": read_raw_ticks(spark, table_path(data_dir, "bronze_ticks")), "m1_candles": read_m1_raw(spark, table_path(data_dir, "m1_candles"))}
    return gated_build(spark, sources, run_dir(spark, "gated-build"))
