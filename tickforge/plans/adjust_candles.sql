-- One-minute candles with New York trading-day time, in DuckDB SQL.
WITH m1 AS (
    SELECT instrument, bucket AS candle_open, mid_open AS open, mid_high AS high, mid_low AS low,
       mid_close AS close, bid_open, bid_high, bid_low, bid_close,
       ask_open, ask_high, ask_low, ask_close,
           timezone('America/New_York', bucket) - INTERVAL 17 HOURS AS shifted_ny
    FROM m1_candles
)
SELECT *, CAST(shifted_ny AS DATE) AS trading_date FROM m1
