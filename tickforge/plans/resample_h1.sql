-- H1 candles straight from M1: 1 hour buckets aligned to 00:00 UTC, in DuckDB SQL.
-- Open and close come from the earliest and latest M1 row of the bucket; among
-- repeated minutes the first-written row opens and the last-written one closes.
WITH m1 AS (
    SELECT instrument, timezone('UTC', bucket) AS candle_open, written_at,
           mid_open AS open, mid_high AS high, mid_low AS low, mid_close AS close,
           bid_open, bid_high, bid_low, bid_close, ask_open, ask_high, ask_low, ask_close
    FROM m1_candles
)
SELECT instrument, time_bucket(INTERVAL '1 hour', candle_open) AS candle_open,
       first(open ORDER BY candle_open, written_at) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY candle_open, written_at) AS close,
       first(bid_open ORDER BY candle_open, written_at) AS bid_open, max(bid_high) AS bid_high,
       min(bid_low) AS bid_low, last(bid_close ORDER BY candle_open, written_at) AS bid_close,
       first(ask_open ORDER BY candle_open, written_at) AS ask_open, max(ask_high) AS ask_high,
       min(ask_low) AS ask_low, last(ask_close ORDER BY candle_open, written_at) AS ask_close
FROM m1
GROUP BY ALL
