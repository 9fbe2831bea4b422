-- One-minute candles by event time from landed raw ticks, in DuckDB SQL.
-- Clean ticks only; rows sharing a seq are one tick.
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
)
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
