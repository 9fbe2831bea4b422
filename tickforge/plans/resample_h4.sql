-- Four-hour candles on the New York 17:00 close, in DuckDB SQL. Buckets are
-- four hours of New York wall time shifted back 17 hours; the label is the
-- bucket's New York wall time read as UTC.
WITH m1 AS (
    SELECT instrument, timezone('UTC', bucket) AS candle_open, written_at,
           timezone('America/New_York', bucket) - INTERVAL 17 HOURS AS shifted_ny,
           mid_open AS open, mid_high AS high, mid_low AS low, mid_close AS close,
           bid_open, bid_high, bid_low, bid_close, ask_open, ask_high, ask_low, ask_close
    FROM m1_candles
)
SELECT instrument, time_bucket(INTERVAL '4 hours', shifted_ny) + INTERVAL 17 HOURS AS candle_open,
       first(open ORDER BY candle_open, written_at) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY candle_open, written_at) AS close,
       first(bid_open ORDER BY candle_open, written_at) AS bid_open, max(bid_high) AS bid_high,
       min(bid_low) AS bid_low, last(bid_close ORDER BY candle_open, written_at) AS bid_close,
       first(ask_open ORDER BY candle_open, written_at) AS ask_open, max(ask_high) AS ask_high,
       min(ask_low) AS ask_low, last(ask_close ORDER BY candle_open, written_at) AS ask_close
FROM m1
GROUP BY ALL
