"""Nightly compaction: night by night or all at once, interrupted or not, it merges and reports the same."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import landed, ts
from tests.conftest import data_dir
from tickforge.operators import nightly
from tickforge.operators.nightly import compact_due_files, landed_files
from tickforge.schemas import BRONZE, BRONZE_COLUMNS, PARTITION_COLUMNS
from tickforge.sources.lake import read_landed, read_raw_ticks
from tickforge.sources.sinks import exists, materialize, subfolders


def rows_of(report):
    return sorted(tuple(r) for r in report.collect())


def content(spark, path):
    return sorted(map(str, spark.read.schema(BRONZE).parquet(path).select(*BRONZE_COLUMNS).collect()))


def test_a_file_waits_for_the_night_after_it_is_complete(spark):
    def row(name, written, day):
        return (1, "PRICE", None, [], [], None, None, None, True, "X", "b", dt.date(2026, 1, day), name, ts(written))

    rows = [row("a", "2026-01-14 23:50", 14), row("b", "2026-01-15 00:09:59", 14), row("c", "2026-01-15 00:10", 14), row("c", "2026-01-14 10:00", 14), row("d", "2026-01-15 00:05", 15)]
    found = {r.file_name: f"{r.run_at:%d %H:%M}" for r in landed_files(landed(spark, rows)).collect()}
    assert found == {"a": "15 00:10", "b": "15 00:10", "c": "16 00:10", "d": "16 00:10"}


def test_nights_one_by_one_equal_all_at_once(spark, scratch):
    all_landed = read_landed(spark, f"{data_dir()}/landed_ticks.parquet")
    days = sorted(r.ingest_date for r in all_landed.select("ingest_date").distinct().collect())[-4:]
    some = all_landed.where(f"ingest_date >= '{days[0]}'").cache()
    history = read_raw_ticks(spark, f"{data_dir()}/bronze_ticks.parquet").where(f"ingest_date >= '{days[0]}'")
    for place in ("once", "nightly"):
        history.write.partitionBy("broker", "instrument", "ingest_date").parquet(f"{scratch}/{place}")
    once = rows_of(compact_due_files(spark, some, f"{scratch}/once", f"{scratch}/record-once"))
    nights = sorted({r[0] for r in once})
    assert len(nights) > 2
    step_by_step = [row for night in nights for row in rows_of(compact_due_files(spark, some, f"{scratch}/nightly", f"{scratch}/record", night))]
    assert sorted(step_by_step) == once
    assert content(spark, f"{scratch}/nightly") == content(spark, f"{scratch}/once")

    runs = subfolders(spark, f"{scratch}/record")
    assert compact_due_files(spark, some, f"{scratch}/nightly", f"{scratch}/record").count() == 0
    assert subfolders(spark, f"{scratch}/record") == runs


def tick(name, price, written):
    """One tick of a landed file, made up for the test."""
    return (1, "PRICE", "t", [(str(price), 1)], [], None, None, None, True, "X", "b", dt.date(2026, 1, 14), name, ts(written))


def test_a_file_written_over_two_nights_is_merged_whole_by_the_later(spark, scratch):
    rows = [tick("a", 5, "2026-01-14 10:00"), tick("a", 6, "2026-01-15 10:00"), tick("b", 5, "2026-01-14 10:00"), tick("b", 7, "2026-01-14 10:00")]
    ticks = landed(spark, rows)
    first = rows_of(compact_due_files(spark, ticks, f"{scratch}/bronze", f"{scratch}/record", dt.datetime(2026, 1, 15, 0, 10)))
    second = rows_of(compact_due_files(spark, ticks, f"{scratch}/bronze", f"{scratch}/record"))
    assert [r[4:] for r in first + second] == [(1, 2, 2), (1, 1, 3)]
    assert rows_of(compact_due_files(spark, ticks, f"{scratch}/once", f"{scratch}/record-once")) == first + second


def test_ticks_find_their_night_without_a_shuffle(spark, scratch):
    ticks = landed(spark, [tick("a", 5, "2026-01-14 10:00"), tick("a", 6, "2026-01-15 10:00"), tick("b", 5, "2026-01-14 10:00")])
    files = landed_files(ticks).withColumn("due", F.lit(True))
    others = materialize(spark, files.where("first_run_at < run_at"), f"{scratch}/others")
    rows = nightly._due_rows(ticks, F.broadcast(files.select(*PARTITION_COLUMNS).distinct()), others)
    assert sorted(r.run_at.day for r in rows.collect()) == [15, 16, 16]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_an_interrupted_run_is_finished_with_the_same_report(spark, scratch, monkeypatch):
    # Two copies of one tick, and another one, made up for the test.
    def row(seq, price):
        return (seq, "PRICE", "t", [(str(price), 1)], [], None, None, None, True, "X", "b", dt.date(2026, 1, 14), f"{seq}", ts("2026-01-14 10:00"))

    ticks = landed(spark, [row(1, 5), row(2, 5), row(3, 6)])

    def lost(*_, **__):
        raise RuntimeError("executor lost")

    monkeypatch.setattr(nightly, "write_clustered", lost)
    with pytest.raises(RuntimeError):
        compact_due_files(spark, ticks, f"{scratch}/bronze", f"{scratch}/record")
    monkeypatch.undo()
    assert not exists(spark, f"{scratch}/bronze")
    ((run_at, *_, files, added, count),) = rows_of(compact_due_files(spark, ticks, f"{scratch}/bronze", f"{scratch}/record"))
    assert (files, added, count) == (3, 2, 2) and len(content(spark, f"{scratch}/bronze")) == 2
