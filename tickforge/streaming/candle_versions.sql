-- Every version of each one-minute candle, in DuckDB SQL: a minute's candle is
-- built anew, from all its ticks known by then, for each moment that added some.
WITH parsed AS (
    SELECT seq, instrument, written_at,
           CASE WHEN regexp_matches(time, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$')
                THEN timezone('UTC', TRY_CAST(time AS TIMESTAMPTZ)) END AS tick_time,
           TRY_CAST(bids[1].price AS DOUBLE) AS bid,
           TRY_CAST(asks[1].price AS DOUBLE) AS ask
    FROM landed_ticks
    WHERE status = 'tradeable' AND instrument IS NOT NULL
),
ticks AS (
    SELECT instrument, seq, date_trunc('minute', tick_time) AS bucket, tick_time, bid, ask, (bid + ask) / 2 AS mid,
           min(written_at) OVER (PARTITION BY seq) AS known
    FROM parsed
    WHERE tick_time IS NOT NULL AND isfinite(bid) AND isfinite(ask)
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY written_at) = 1
),
moments AS (
    SELECT instrument, bucket, known AS known_from,
           lead(known) OVER (PARTITION BY instrument, bucket ORDER BY known) AS known_until
    FROM (SELECT DISTINCT instrument, bucket, known FROM ticks)
)
SELECT instrument, bucket, timezone('UTC', known_from) AS known_from, timezone('UTC', known_until) AS known_until,
       first(bid ORDER BY tick_time, seq) AS bid_open, max(bid) AS bid_high,
       min(bid) AS bid_low, last(bid ORDER BY tick_time, seq) AS bid_close,
       first(ask ORDER BY tick_time, seq) AS ask_open, max(ask) AS ask_high,
       min(ask) AS ask_low, last(ask ORDER BY tick_time, seq) AS ask_close,
       first(mid ORDER BY tick_time, seq) AS mid_open, max(mid) AS mid_high,
       min(mid) AS mid_low, last(mid ORDER BY tick_time, seq) AS mid_close,
       count(*) AS tick_count
FROM moments JOIN ticks USING (instrument, bucket)
WHERE known <= known_from
GROUP BY ALL
