-- Lenient parse of landed ticks into typed quotes, in DuckDB SQL.
WITH parsed AS (
    SELECT seq, broker, instrument, status,
           CASE WHEN regexp_matches(time, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$')
                THEN timezone('UTC', TRY_CAST(time AS TIMESTAMPTZ)) END AS tick_time,
           TRY_CAST(bids[1].price AS DOUBLE) AS bid,
           TRY_CAST(asks[1].price AS DOUBLE) AS ask
    FROM landed_ticks
    WHERE status = 'tradeable' AND instrument IS NOT NULL
),
ticks AS (
    SELECT seq, broker, instrument, tick_time, bid, ask, (bid + ask) / 2 AS mid, status
    FROM parsed
    WHERE tick_time IS NOT NULL AND isfinite(bid) AND isfinite(ask)
)
SELECT seq, broker, instrument, tick_time, bid, ask, mid, status FROM ticks
