"""Decoding, strict staging and lenient cleaning of raw quotes."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import feed, landed, landed_row, price_message
from tickforge.operators.ticks import adjust_ticks, clean_ticks, stage_ticks, union_sources
from tickforge.sources.feed import decode_feed


def test_decode_keeps_price_messages_only(spark):
    lines = feed(
        spark,
        [
            (1, price_message()),
            (2, ""),
            (3, "   "),
            (4, price_message()[:40]),
            (5, json.dumps({"type": "HEARTBEAT", "time": "2026-01-14T10:00:06Z"})),
            (6, price_message(status="non-tradeable")),
            (7, price_message(tradeable=False)),
            (8, price_message(bids=[])),
            (9, "  " + price_message() + "\n"),
            (10, price_message(type="price")),
            (11, price_message(extra="ignored")),
        ],
    )
    out = decode_feed(lines).orderBy("seq").collect()
    assert [r.seq for r in out] == [1, 6, 7, 8, 9, 11]
    first = out[0]
    assert first.broker == "alderfx"
    assert first.bids[0].price == "100" and first.bids[1].liquidity == 900
    assert first.tradeable is True and first.instrument == "EUR_USD"


def test_decode_field_of_wrong_type_is_null(spark):
    lines = feed(spark, [(1, price_message(tradeable="yes"))])
    (row,) = decode_feed(lines).collect()
    assert row.tradeable is None and row.status == "tradeable"


def _one(spark, **kw):
    defaults = dict(seq=1, time="2026-01-14T10:00:05.000000000Z", bid="100", ask="102")
    defaults.update(kw)
    seq, time, bid, ask = defaults.pop("seq"), defaults.pop("time"), defaults.pop("bid"), defaults.pop("ask")
    return landed(spark, [landed_row(seq, time, bid, ask, **defaults)])


def test_stage_and_clean_a_good_tick(spark):
    raw = _one(spark)
    for df in (stage_ticks(raw), clean_ticks(raw)):
        (row,) = df.collect()
        assert (row.bid, row.ask, row.mid) == (100.0, 102.0, 101.0)
        assert row.tick_time.isoformat().startswith("2026-01-14T10:00:05")


def test_status_decides_not_the_flag(spark):
    assert stage_ticks(_one(spark, status="non-tradeable")).count() == 0
    assert clean_ticks(_one(spark, status="non-tradeable")).count() == 0
    assert stage_ticks(_one(spark, tradeable=False)).count() == 1
    assert clean_ticks(_one(spark, tradeable=False)).count() == 1


def test_empty_book_is_null_when_staged_and_dropped_when_cleaned(spark):
    raw = _one(spark, bids=[])
    (row,) = stage_ticks(raw).collect()
    assert row.bid is None and row.mid is None and row.ask == 102.0
    assert clean_ticks(raw).count() == 0


@pytest.mark.parametrize("field", ["time", "bid"])
def test_unparsable_text_fails_staging_and_is_dropped_when_cleaned(spark, field):
    raw = _one(spark, **{field: "x"})
    with pytest.raises(PySparkException):
        stage_ticks(raw).count()
    assert clean_ticks(raw).count() == 0


def test_clean_rejects_partial_times_and_non_finite_prices(spark):
    raw = landed(
        spark,
        [
            landed_row(1, "2026", "1", "2"),
            landed_row(2, "2026-01-14", "1", "2"),
            landed_row(3, "2026-01-14T10:00:00Z", "NaN", "2"),
            landed_row(4, "2026-01-14T10:00:00Z", "Infinity", "2"),
            landed_row(5, "2026-01-14T10:00:00Z", "1", "2", instrument=None),
            landed_row(6, None, "1", "2"),
            landed_row(7, "2026-01-14T10:00:00.123456789Z", "1", "2"),
        ],
    )
    out = clean_ticks(raw).collect()
    assert [r.seq for r in out] == [7]
    assert out[0].tick_time.microsecond == 123456


def test_union_and_adjust_keep_or_drop_source(spark):
    raw = landed(
        spark,
        [
            landed_row(1, "2026-01-14T22:00:00Z", "1", "3", broker="a"),
            landed_row(2, "2026-01-14T22:00:00Z", "1", "3", broker="b"),
        ],
    )
    tagged = union_sources(clean_ticks(raw, keep=("broker",)))
    assert sorted(r.source for r in tagged.collect()) == ["a", "b"]
    adjusted = adjust_ticks(tagged).collect()
    assert len(adjusted) == 2 and "source" not in adjusted[0].asDict()
    assert str(adjusted[0].trading_date) == "2026-01-14"
    kept = adjust_ticks(tagged, keep_source=True)
    assert kept.columns[-1] == "source"
    by_map = union_sources({"x": clean_ticks(raw), "y": clean_ticks(raw)})
    assert by_map.groupBy("source").count().orderBy("source").collect()[1]["count"] == 2
    assert by_map.filter(F.col("source") == "x").count() == 2


def test_time_must_be_a_bare_full_datetime(spark):
    raw = landed(
        spark,
        [
            landed_row(1, " 2026-01-14T10:00:00Z", "1", "2"),
            landed_row(2, "2026-01-14T10:00:00Z junk", "1", "2"),
            landed_row(3, "2026-01-14T10:00Z", "1", "2"),
            landed_row(4, "2026-01-14 10:00:00.5+01:00", "1", "2"),
            landed_row(5, "2026-01-14T10:00:00", "1", "2"),
        ],
    )
    out = {r.seq: r.tick_time for r in clean_ticks(raw).collect()}
    assert sorted(out) == [3, 4, 5]
    assert out[4].isoformat().startswith("2026-01-14T09:00:00.5")


def test_decode_rejects_extra_text_and_mistyped_fields(spark):
    # Made-up feed lines with the wrong JSON types and trailing text.
    lines = feed(
        spark,
        [
            (1, price_message() + " trailing"),
            (2, price_message(instrument=5)),
            (3, price_message(bids=[{"price": 1.5, "liquidity": 500}, {"price": "1.4", "liquidity": "x"}])),
            (4, price_message(asks="none")),
            (5, json.dumps([json.loads(price_message())])),
            (6, price_message(type=None)),
        ],
    )
    out = {r.seq: r for r in decode_feed(lines).collect()}
    assert sorted(out) == [2, 3, 4]
    assert out[2].instrument is None
    assert [(b.price, b.liquidity) for b in out[3].bids] == [(None, 500), ("1.4", None)]
    assert out[4].asks is None and out[4].bids[0].price == "100"


def test_decode_without_type_checks_keeps_the_same_good_messages(spark):
    lines = feed(spark, [(1, price_message()), (2, "junk"), (3, price_message(status="non-tradeable"))])
    strict = sorted(decode_feed(lines).collect())
    fast = sorted(decode_feed(lines, check_types=False).collect())
    assert [r.seq for r in strict] == [1, 3]
    assert [tuple(r) for r in strict] == [tuple(r) for r in fast]
