"""A lake built from the feed alone, stopped in every stage, equals a batch replay of the feed."""

from __future__ import annotations

import pytest

from tests.compare import diff_frames
from tests.conftest import data_dir
from tickforge.operators import sessions
from tickforge.operators.candles import stage_m1
from tickforge.plans.candles import feed_to_m1_job
from tickforge.streaming import bootstrap


class Stopped(RuntimeError):
    pass


def test_a_lake_stopped_in_every_stage(spark, scratch, monkeypatch):
    feed = f"{data_dir()}/quote_feed.parquet"
    stages = dict(bootstrap.STAGES)
    for name, stage in stages.items():

        def stop_at_the_end(*args, stage=stage):
            stage(*args)
            raise Stopped

        monkeypatch.setattr(bootstrap, "STAGES", stages | {name: stop_at_the_end})
        with pytest.raises(Stopped):
            bootstrap.bootstrap_lake(spark, feed, f"{scratch}/lake")
    monkeypatch.setattr(bootstrap, "STAGES", stages)
    found = bootstrap.bootstrap_lake(spark, feed, f"{scratch}/lake")

    candles = sessions.session_candles(sessions.assign_sessions(stage_m1(feed_to_m1_job(spark, data_dir()))))
    expected = sessions.session_patterns(sessions.session_stats(candles))
    assert found.columns == expected.columns and expected.count() > 0
    assert diff_frames(found.toPandas(), expected.toPandas()) == []
    for table in ("silver/ohlc", "silver/m1", "gold/session_stats", "bronze/ticks"):
        assert spark.read.parquet(f"{scratch}/lake/{table}").count() > 0


def test_a_feed_without_prices(spark, scratch):
    from tests.builders import feed as lines

    lines(spark, [(1, ""), (2, "junk")]).write.parquet(f"{scratch}/feed")
    assert bootstrap.bootstrap_lake(spark, f"{scratch}/feed", f"{scratch}/lake").count() == 0
