-- Session patterns end to end from landed raw ticks, in DuckDB SQL: one-minute
-- candles by event time first, then sessions, stats and patterns.
WITH parsed AS (
    SELECT seq, instrument,
           CASE WHEN regexp_matches(time, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$')
                THEN timezone('UTC', TRY_CAST(time AS TIMESTAMPTZ)) END AS tick_time,
           TRY_CAST(bids[1].price AS DOUBLE) AS bid,
           TRY_CAST(asks[1].price AS DOUBLE) AS ask
    FROM landed_ticks
    WHERE status = 'tradeable' AND instrument IS NOT NULL
),
ticks AS (
    SELECT seq, instrument, tick_time, bid, ask, (bid + ask) / 2 AS mid
    FROM parsed
    WHERE tick_time IS NOT NULL AND isfinite(bid) AND isfinite(ask)
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
),
built AS (
    SELECT instrument, date_trunc('minute', tick_time) AS bucket,
           first(bid ORDER BY tick_time, seq) AS bid_open, max(bid) AS bid_high,
           min(bid) AS bid_low, last(bid ORDER BY tick_time, seq) AS bid_close,
           first(ask ORDER BY tick_time, seq) AS ask_open, max(ask) AS ask_high,
           min(ask) AS ask_low, last(ask ORDER BY tick_time, seq) AS ask_close,
           first(mid ORDER BY tick_time, seq) AS mid_open, max(mid) AS mid_high,
           min(mid) AS mid_low, last(mid ORDER BY tick_time, seq) AS mid_close,
           count(*) AS tick_count
    FROM ticks
    GROUP BY ALL
),
m1 AS (
    SELECT instrument, bucket AS candle_open, mid_open AS open, mid_high AS high,
           mid_low AS low, mid_close AS close
    FROM built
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
           arg_min(open, candle_open) AS open, max(high) AS high,
           min(low) AS low, arg_max(close, candle_open) AS close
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
)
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
