-- Recent-candle cache: latest write per (instrument, bucket), kept if written
-- within 48 hours of the latest flush, in DuckDB SQL.
WITH latest AS (
    SELECT * FROM m1_candles
    QUALIFY row_number() OVER (PARTITION BY instrument, bucket ORDER BY written_at DESC) = 1
)
SELECT instrument, bucket, bid_open, bid_high, bid_low, bid_close, ask_open, ask_high, ask_low,
       ask_close, mid_open, mid_high, mid_low, mid_close, tick_count, written_at
FROM latest
WHERE written_at > (SELECT max(written_at) FROM m1_candles) - INTERVAL 48 HOURS
