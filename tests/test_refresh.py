"""Derived tables renewed file by file equal a full build, and what new files do not touch stays as it is."""

from __future__ import annotations

import os

from tests.builders import candle_row, iso, landed, landed_row, m1
from tests.compare import diff_frames
from tickforge.schemas import BRONZE_COLUMNS
from tickforge.streaming.refresh import build_derived_tables, refresh_derived_tables, refresh_tick_tables

TABLES = ["silver/m1", "silver/m1_ny_adjusted", "silver/ohlc", "gold/session_candles", "gold/session_stats", "gold/session_patterns"]


def files(folder):
    """Every data file with the time of its last change."""
    found = (os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.startswith("part-"))
    return {path: os.path.getmtime(path) for path in found}


def hours(day, price):
    return [candle_row("EUR_USD", f"{day} {h:02d}:30", price, price + h, price - h, price + 1) for h in range(24)]


def test_new_candles_renew_their_months_only(spark, scratch):
    source, root = f"{scratch}/m1", f"{scratch}/derived"
    ticks = [landed_row(i, iso(f"10:00:{i:02d}"), 1, 2) for i in range(5)]
    landed(spark, ticks).select(*BRONZE_COLUMNS).write.parquet(f"{scratch}/bronze")
    # The last evening of March belongs to April's first trading day; January gets a late candle at the end.
    arrivals = [hours("2026-01-14", 50) + hours("2026-03-31", 60), hours("2026-04-01", 70), [candle_row("EUR_USD", "2026-01-15 00:00", 9, 9, 9, 9)]]
    for number, rows in enumerate(arrivals):
        m1(spark, rows).coalesce(1).write.mode("append").parquet(source)
        before = files(root)
        refresh_derived_tables(spark, source, root, f"{scratch}/ck").awaitTermination()
        refresh_tick_tables(spark, f"{scratch}/bronze", root, f"{scratch}/ck-ticks").awaitTermination()
        kept = {path for path, at in files(root).items() if before.get(path) == at}
        if number:
            assert all(path in kept for path in before if "/ticks" in path)
            assert any("silver/m1/month=2026-0" in path for path in kept)
        build_derived_tables(spark, source, f"{scratch}/full-{number}")
        for table in TABLES:
            found, expected = (spark.read.parquet(f"{place}/{table}").toPandas() for place in (root, f"{scratch}/full-{number}"))
            assert diff_frames(found[expected.columns], expected) == [], (number, table)


def test_new_ticks_renew_their_days_only(spark, scratch):
    import datetime as dt

    root = f"{scratch}/derived"
    for day in (14, 15):
        rows = [landed_row(i, iso(f"10:00:{i:02d}"), 1, 2, ingest_date=dt.date(2026, 1, day)) for i in range(day)]
        landed(spark, rows).select(*BRONZE_COLUMNS).coalesce(1).write.mode("append").parquet(f"{scratch}/bronze")
        before = files(root)
        refresh_tick_tables(spark, f"{scratch}/bronze", root, f"{scratch}/ck").awaitTermination()
        assert before.items() <= {p: t for p, t in files(root).items() if "/quality/" not in p}.items() | {(p, t) for p, t in before.items() if "/quality/" in p}
    for table in ("bronze/ticks", "silver/ticks_all_sources", "silver/ticks_ny_adjusted"):
        assert spark.read.parquet(f"{root}/{table}").count() == 29
