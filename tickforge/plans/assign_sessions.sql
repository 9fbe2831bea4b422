-- Every (one-minute candle, session) pair whose UTC hours contain it, in DuckDB SQL.
-- Sessions are fixed UTC hours; trading_date is the UTC calendar date.
WITH m1 AS (
    SELECT instrument,
           timezone('UTC', bucket) AS candle_open, written_at,
           mid_open AS open, mid_high AS high, mid_low AS low, mid_close AS close
    FROM m1_candles
),
sessions(session_name, start_min, end_min) AS (
    VALUES ('tokyo', 0, 540), ('london', 480, 1020),
           ('new_york', 780, 1320), ('london_ny_overlap', 780, 1020)
),
pairs AS (
    SELECT m1.*, s.session_name
    FROM m1 JOIN sessions s
      ON hour(m1.candle_open) * 60 + minute(m1.candle_open) >= s.start_min
     AND hour(m1.candle_open) * 60 + minute(m1.candle_open) < s.end_min
),
candles AS (
    SELECT instrument, CAST(candle_open AS DATE) AS trading_date, session_name,
           first(open ORDER BY candle_open, written_at) AS open, max(high) AS high,
           min(low) AS low, last(close ORDER BY candle_open, written_at) AS close
    FROM pairs GROUP BY ALL
),
with_prev AS (
    SELECT *, lag(close) OVER (PARTITION BY instrument, session_name ORDER BY trading_date) AS prev_close
    FROM candles
),
stats AS (
    SELECT *,
           high - low AS session_range,
           CASE WHEN open = 0 THEN NULL ELSE (high - low) / open * 100 END AS session_range_pct,
           greatest(high - low, abs(high - prev_close), abs(low - prev_close)) AS true_range,
           CASE WHEN high - low = 0 THEN NULL ELSE (close - low) / (high - low) END AS close_vs_range
    FROM with_prev
),
atr AS (
    SELECT *, avg(true_range) OVER (PARTITION BY instrument, session_name ORDER BY trading_date
                                    ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS atr_5
    FROM stats
)
SELECT instrument, candle_open, session_name, open, high, low, close FROM pairs
