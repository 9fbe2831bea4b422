-- One-minute candles from the full tick history (bronze plus landed, distinct
-- raw rows), all brokers pooled, in DuckDB SQL. Ticks tied at one instant may
-- supply open or close in any order, so ties are broken on bid, then ask.
WITH history AS (
    SELECT DISTINCT * FROM (
        SELECT type, time, bids, asks, closeoutBid, closeoutAsk, status, tradeable,
               instrument, broker, ingest_date FROM bronze_ticks
        UNION ALL
        SELECT type, time, bids, asks, closeoutBid, closeoutAsk, status, tradeable,
               instrument, broker, ingest_date FROM landed_ticks
    )
),
parsed AS (
    SELECT instrument,
           CASE WHEN regexp_matches(time, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$')
                THEN timezone('UTC', TRY_CAST(time AS TIMESTAMPTZ)) END AS tick_time,
           TRY_CAST(bids[1].price AS DOUBLE) AS bid,
           TRY_CAST(asks[1].price AS DOUBLE) AS ask
    FROM history
    WHERE status = 'tradeable' AND instrument IS NOT NULL
),
ticks AS (
    SELECT instrument, tick_time, bid, ask, (bid + ask) / 2 AS mid
    FROM parsed
    WHERE tick_time IS NOT NULL AND isfinite(bid) AND isfinite(ask)
)
SELECT instrument, date_trunc('minute', tick_time) AS bucket,
       first(bid ORDER BY tick_time, bid, ask) AS bid_open, max(bid) AS bid_high,
       min(bid) AS bid_low, last(bid ORDER BY tick_time, bid, ask) AS bid_close,
       first(ask ORDER BY tick_time, bid, ask) AS ask_open, max(ask) AS ask_high,
       min(ask) AS ask_low, last(ask ORDER BY tick_time, bid, ask) AS ask_close,
       first(mid ORDER BY tick_time, bid, ask) AS mid_open, max(mid) AS mid_high,
       min(mid) AS mid_low, last(mid ORDER BY tick_time, bid, ask) AS mid_close,
       count(*) AS tick_count
FROM ticks
GROUP BY ALL
