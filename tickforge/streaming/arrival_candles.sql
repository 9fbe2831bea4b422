-- Arrival-order candles of the landed ticks, in DuckDB SQL: per instrument,
-- ticks in seq order split into runs of the same minute; every run but the
-- instrument's last gives a candle.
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
flagged AS (
    SELECT *, date_trunc('minute', tick_time) AS bucket,
           CASE WHEN lag(date_trunc('minute', tick_time)) OVER (PARTITION BY instrument ORDER BY seq)
                     = date_trunc('minute', tick_time) THEN 0 ELSE 1 END AS starts
    FROM ticks
),
runs AS (
    SELECT *, sum(starts) OVER (PARTITION BY instrument ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run
    FROM flagged
),
last_run AS (SELECT instrument, max(run) AS last FROM runs GROUP BY instrument)
SELECT instrument, min(bucket) AS bucket,
       first(bid ORDER BY seq) AS bid_open, max(bid) AS bid_high,
       min(bid) AS bid_low, last(bid ORDER BY seq) AS bid_close,
       first(ask ORDER BY seq) AS ask_open, max(ask) AS ask_high,
       min(ask) AS ask_low, last(ask ORDER BY seq) AS ask_close,
       first(mid ORDER BY seq) AS mid_open, max(mid) AS mid_high,
       min(mid) AS mid_low, last(mid ORDER BY seq) AS mid_close,
       count(*) AS tick_count
FROM runs JOIN last_run USING (instrument)
WHERE run < last
GROUP BY instrument, run
