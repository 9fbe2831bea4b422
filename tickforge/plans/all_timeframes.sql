-- M5, M15, H1, H4 (wall label) and D1 candles from M1 in one table, in DuckDB SQL.
WITH m1 AS (
    SELECT instrument, timezone('UTC', bucket) AS candle_open, written_at,
           timezone('America/New_York', bucket) - INTERVAL 17 HOURS AS shifted_ny,
           mid_open AS open, mid_high AS high, mid_low AS low, mid_close AS close,
           bid_open, bid_high, bid_low, bid_close, ask_open, ask_high, ask_low, ask_close
    FROM m1_candles
)
SELECT 'M5' AS timeframe, instrument, time_bucket(INTERVAL '5 minutes', candle_open) AS candle_open,
       first(open ORDER BY candle_open, written_at) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY candle_open, written_at) AS close,
       first(bid_open ORDER BY candle_open, written_at) AS bid_open, max(bid_high) AS bid_high,
       min(bid_low) AS bid_low, last(bid_close ORDER BY candle_open, written_at) AS bid_close,
       first(ask_open ORDER BY candle_open, written_at) AS ask_open, max(ask_high) AS ask_high,
       min(ask_low) AS ask_low, last(ask_close ORDER BY candle_open, written_at) AS ask_close
FROM m1
GROUP BY ALL
UNION ALL
SELECT 'M15' AS timeframe, instrument, time_bucket(INTERVAL '15 minutes', candle_open) AS candle_open,
       first(open ORDER BY candle_open, written_at) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY candle_open, written_at) AS close,
       first(bid_open ORDER BY candle_open, written_at) AS bid_open, max(bid_high) AS bid_high,
       min(bid_low) AS bid_low, last(bid_close ORDER BY candle_open, written_at) AS bid_close,
       first(ask_open ORDER BY candle_open, written_at) AS ask_open, max(ask_high) AS ask_high,
       min(ask_low) AS ask_low, last(ask_close ORDER BY candle_open, written_at) AS ask_close
FROM m1
GROUP BY ALL
UNION ALL
SELECT 'H1' AS timeframe, instrument, time_bucket(INTERVAL '1 hour', candle_open) AS candle_open,
       first(open ORDER BY candle_open, written_at) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY candle_open, written_at) AS close,
       first(bid_open ORDER BY candle_open, written_at) AS bid_open, max(bid_high) AS bid_high,
       min(bid_low) AS bid_low, last(bid_close ORDER BY candle_open, written_at) AS bid_close,
       first(ask_open ORDER BY candle_open, written_at) AS ask_open, max(ask_high) AS ask_high,
       min(ask_low) AS ask_low, last(ask_close ORDER BY candle_open, written_at) AS ask_close
FROM m1
GROUP BY ALL
UNION ALL
SELECT 'H4' AS timeframe, instrument, time_bucket(INTERVAL '4 hours', shifted_ny) + INTERVAL 17 HOURS AS candle_open,
       first(open ORDER BY candle_open, written_at) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY candle_open, written_at) AS close,
       first(bid_open ORDER BY candle_open, written_at) AS bid_open, max(bid_high) AS bid_high,
       min(bid_low) AS bid_low, last(bid_close ORDER BY candle_open, written_at) AS bid_close,
       first(ask_open ORDER BY candle_open, written_at) AS ask_open, max(ask_high) AS ask_high,
       min(ask_low) AS ask_low, last(ask_close ORDER BY candle_open, written_at) AS ask_close
FROM m1
GROUP BY ALL
UNION ALL
SELECT 'D1' AS timeframe, instrument, timezone('UTC', timezone('America/New_York', CAST(shifted_ny AS DATE) + INTERVAL 17 HOURS)) AS candle_open,
       first(open ORDER BY candle_open, written_at) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY candle_open, written_at) AS close,
       first(bid_open ORDER BY candle_open, written_at) AS bid_open, max(bid_high) AS bid_high,
       min(bid_low) AS bid_low, last(bid_close ORDER BY candle_open, written_at) AS bid_close,
       first(ask_open ORDER BY candle_open, written_at) AS ask_open, max(ask_high) AS ask_high,
       min(ask_low) AS ask_low, last(ask_close ORDER BY candle_open, written_at) AS ask_close
FROM m1
GROUP BY ALL
