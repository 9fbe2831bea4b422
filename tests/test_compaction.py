"""Compaction of landed ticks into bronze, and the helpers it is built from."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import book, iso, landed, landed_row
from tickforge.config import settings
from tickforge.operators import compaction
from tickforge.schemas import BRONZE, BRONZE_COLUMNS, COMPACTION_REQUEST, PARTITION_COLUMNS
from tickforge.sources.lake import read_raw_ticks
from tickforge.sources.sinks import write_table

DAY = dt.date(2026, 1, 14)
OTHER_DAY = dt.date(2026, 1, 13)


def _tick(seq, t, file_name, second_liquidity=900, day=DAY):
    bids = book("1.1", "1.0")
    bids[1]["liquidity"] = second_liquidity
    return landed_row(seq, iso(t), None, None, bids=bids, asks=book("1.2"), file_name=file_name, ingest_date=day)


def _setup(spark, scratch):
    a, b = _tick(1, "10:00:01", "old"), _tick(2, "10:00:02", "old")
    c, d = _tick(3, "10:00:03", "f1"), _tick(4, "10:00:03", "f2", second_liquidity=901)
    other = _tick(9, "09:00:00", "old", day=OTHER_DAY)
    bronze_rows = landed(spark, [b, a, other]).select(*BRONZE_COLUMNS)
    bronze_path = f"{scratch}/bronze"
    write_table(bronze_rows, bronze_path, PARTITION_COLUMNS)
    b_again = _tick(2, "10:00:02", "f1")
    landed_df = landed(spark, [b_again, c, _tick(3, "10:00:03", "f2"), d])
    return bronze_path, landed_df


def _requests(spark, *rows):
    return spark.createDataFrame(
        [
            (i + 1, "alderfx", "EUR_USD", day, delete, dt.datetime(2026, 1, 15, 0, 10 + i, tzinfo=dt.timezone.utc))
            for i, (day, delete) in enumerate(rows)
        ],
        COMPACTION_REQUEST,
    )


def _bronze(spark, path, day=DAY):
    return read_raw_ticks(spark, path).filter(F.col("ingest_date") == day)


def test_compaction_merges_dedups_and_reports(spark, scratch):
    bronze_path, landed_df = _setup(spark, scratch)
    before_other = _bronze(spark, bronze_path, OTHER_DAY).collect()
    result = compaction.compact_ticks(spark, bronze_path, landed_df, _requests(spark, (DAY, False)))
    (rep,) = result.report.collect()
    assert (rep.files_compacted, rep.row_count, rep.files_deleted) == (2, 4, 0)
    assert rep.output_path.endswith("ingest_date=2026-01-14")
    rows = _bronze(spark, bronze_path).collect()
    assert sorted(r.time for r in rows) == [iso(t) for t in ("10:00:01", "10:00:02", "10:00:03", "10:00:03")]
    assert sorted(_bronze(spark, bronze_path, OTHER_DAY).collect()) == sorted(before_other)
    # Files of a partition are written in time order.
    files = spark.read.schema(BRONZE).parquet(bronze_path).filter(F.col("ingest_date") == DAY)
    in_file_order = [r.time for r in files.select("time").collect()]
    assert in_file_order == sorted(in_file_order)
    again = compaction.compact_ticks(spark, bronze_path, landed_df, _requests(spark, (DAY, False)))
    (rep2,) = again.report.collect()
    assert (rep2.files_compacted, rep2.row_count) == (2, 4)
    assert sorted(_bronze(spark, bronze_path).collect()) == sorted(rows)


def test_deleted_files_are_not_found_again(spark, scratch):
    bronze_path, landed_df = _setup(spark, scratch)
    result = compaction.compact_ticks(
        spark, bronze_path, landed_df, _requests(spark, (DAY, True), (DAY, False), (OTHER_DAY, False))
    )
    reps = {r.request_id: r for r in result.report.collect()}
    assert (reps[1].files_compacted, reps[1].files_deleted, reps[1].row_count) == (2, 2, 4)
    assert (reps[2].files_compacted, reps[2].row_count, reps[2].output_path) == (0, 0, None)
    assert (reps[3].files_compacted, reps[3].row_count, reps[3].output_path) == (0, 0, None)
    rows = sorted(_bronze(spark, bronze_path).collect())
    second = compaction.compact_ticks(spark, bronze_path, landed_df, _requests(spark, (DAY, True)))
    (rep,) = second.report.collect()
    assert (rep.files_compacted, rep.row_count, rep.files_deleted, rep.output_path) == (0, 0, 0, None)
    assert sorted(_bronze(spark, bronze_path).collect()) == rows


def test_dedup_keeps_same_time_different_payload(spark):
    rows = [
        _tick(5, "10:00:03", "f1"),
        _tick(3, "10:00:03", "f2"),
        _tick(4, "10:00:03", "f2", second_liquidity=901),
        _tick(6, "10:00:03", "f1", day=OTHER_DAY),
    ]
    got = sorted((r.seq, str(r.ingest_date)) for r in compaction.dedup_ticks(landed(spark, rows)).collect())
    assert got == [(3, "2026-01-14"), (4, "2026-01-14"), (6, "2026-01-13")]


def test_merge_keeps_multiplicity_and_only_landed_partitions(spark, scratch):
    bronze_path, landed_df = _setup(spark, scratch)
    merged = compaction.merge_ticks(read_raw_ticks(spark, bronze_path), landed_df)
    assert merged.count() == 2 + 4
    assert merged.filter(F.col("ingest_date") == OTHER_DAY).count() == 0


def test_time_rank_matches_a_full_sort(spark):
    times = ["2026-01-14T10:00:03Z", "2026-01-14T10:00:01Z", None, "2026-01-14T10:00:03Z", "", "x", "2026-01-14T09:59:59Z"]
    rows = [landed_row(i, t, "1", "2") for i, t in enumerate(times)]
    df = landed(spark, rows).select(*BRONZE_COLUMNS)
    got = sorted(((r.time or "~null"), r.time_rank) for r in compaction.cluster_by_time(df, prefix_len=4).collect())

    def rank(t):
        key = (0, "") if t is None else (1, t)
        return 1 + sum(1 for u in times if ((0, "") if u is None else (1, u)) < key)

    assert got == sorted(((t or "~null"), rank(t)) for t in times)


def test_history_is_distinct_with_and_without_the_bronze_shortcut(spark, scratch):
    bronze_path, landed_df = _setup(spark, scratch)
    bronze = read_raw_ticks(spark, bronze_path)
    full = compaction.tick_history(bronze, landed_df)
    quick = compaction.tick_history(bronze, landed_df, bronze_distinct=True)
    assert sorted(full.collect()) == sorted(quick.collect())
    assert full.count() == 5
    repeated = bronze.unionByName(bronze)
    assert compaction.tick_history(repeated, landed_df).count() == 5


def test_landing_readers_skip_removed_files(spark, scratch):
    from tickforge.sources.lake import read_landing

    bronze_path, landed_df = _setup(spark, scratch)
    landing = f"{scratch}/landing"
    write_table(landed_df, landing, PARTITION_COLUMNS)
    log = f"{scratch}/removed"
    before = read_landing(spark, landing, "alderfx", "EUR_USD", [DAY], removed_log=log).count()
    assert before == 4
    compaction.compact_ticks(spark, bronze_path, landed_df, _requests(spark, (DAY, True)), removed_log=log)
    assert read_landing(spark, landing, "alderfx", "EUR_USD", [DAY], removed_log=log).count() == 0
    assert read_landing(spark, landing, "alderfx", "EUR_USD", [DAY]).count() == 4


def test_tasks_of_a_large_partition_follow_its_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(compaction, "ROWS_PER_SLICE", 20)
    times = [f"10:{i // 60:02d}:{i % 60:02d}" for i in range(400)]
    ticks = landed(spark, [_tick(i, t, "old") for i, t in enumerate(times)]).select(*BRONZE_COLUMNS)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        compaction.write_clustered(ticks, f"{scratch}/bronze")
    files = read_raw_ticks(spark, f"{scratch}/bronze").groupBy(F.input_file_name()).agg(F.count("*"), F.min("time"), F.max("time")).orderBy("min(time)").collect()
    assert len(files) > 10 and sum(f[1] for f in files) == 400 and max(f[1] for f in files) < 80
    assert all(a[3] < b[2] for a, b in zip(files, files[1:]))


def test_rows_of_a_busy_partition_are_not_brought_together(spark, scratch):
    bronze_path, landed_df = _setup(spark, scratch)
    seen = []
    write = compaction.write_table

    def watch(df, path, *args, **kwargs):
        seen.append((path, df._jdf.queryExecution().executedPlan().toString()))
        return write(df, path, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        patch.setattr(compaction, "write_table", watch)
        compaction.compact_ticks(spark, bronze_path, landed_df, _requests(spark, (DAY, False)))
    (plan,) = [plan for path, plan in seen if path.endswith("/merged")]
    before_cached = plan.split("InMemoryRelation")[0]
    assert "BroadcastHashJoin" in before_cached and "SortMergeJoin" not in before_cached
