-- Values of the session tables outside their accepted sets, counted per value, in DuckDB SQL.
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
),
ordered AS (
    SELECT a.*, o.session_order
    FROM atr a JOIN (VALUES ('tokyo', 1), ('london', 2), ('new_york', 3)) o(session_name, session_order)
      USING (session_name)
),
chained AS (
    SELECT *,
           lag(close) OVER w AS prev_session_close,
           lag(high) OVER w AS prev_session_high,
           lag(low) OVER w AS prev_session_low,
           percent_rank() OVER (PARTITION BY instrument, session_name ORDER BY atr_5) AS session_atr_rank
    FROM ordered
    WINDOW w AS (PARTITION BY instrument ORDER BY trading_date, session_order)
),
patterns AS (
    SELECT instrument, trading_date, session_name, CAST(session_order AS INTEGER) AS session_order,
           open, high, low, close, session_range, true_range, atr_5, close_vs_range,
           prev_session_close, prev_session_high, prev_session_low,
           high > prev_session_high AS broke_prev_high,
           low < prev_session_low AS broke_prev_low,
           session_atr_rank,
           CASE WHEN session_atr_rank < 0.25 THEN 'low'
                WHEN session_atr_rank > 0.75 THEN 'high'
                ELSE 'normal' END AS session_vol_regime
    FROM chained
)
SELECT 'session_candles' AS table_name, 'session_name' AS column_name, session_name AS value, count(*) AS n
FROM candles
WHERE session_name NOT IN ('tokyo', 'london', 'new_york', 'london_ny_overlap')
GROUP BY ALL
UNION ALL
SELECT 'session_patterns', 'session_name', session_name, count(*)
FROM patterns WHERE session_name NOT IN ('tokyo', 'london', 'new_york') GROUP BY ALL
UNION ALL
SELECT 'session_patterns', 'session_order', CAST(session_order AS VARCHAR), count(*)
FROM patterns WHERE session_order NOT IN (1, 2, 3) GROUP BY ALL
UNION ALL
SELECT 'session_patterns', 'session_vol_regime', session_vol_regime, count(*)
FROM patterns WHERE session_vol_regime NOT IN ('low', 'normal', 'high') GROUP BY ALL
