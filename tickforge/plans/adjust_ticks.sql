-- New York trading-day time of every clean compacted tick, in DuckDB SQL.
WITH parsed AS (
    SELECT broker, instrument, status,
           CASE WHEN regexp_matches(time, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$')
                THEN timezone('UTC', TRY_CAST(time AS TIMESTAMPTZ)) END AS tick_time,
           TRY_CAST(bids[1].price AS DOUBLE) AS bid,
           TRY_CAST(asks[1].price AS DOUBLE) AS ask
    FROM bronze_ticks
    WHERE status = 'tradeable' AND instrument IS NOT NULL
),
ticks AS (
    SELECT broker, instrument, tick_time, bid, ask, (bid + ask) / 2 AS mid, status
    FROM parsed
    WHERE tick_time IS NOT NULL AND isfinite(bid) AND isfinite(ask)
),
shifted AS (
    SELECT *, timezone('America/New_York', timezone('UTC', tick_time)) - INTERVAL 17 HOURS AS shifted_ny
    FROM ticks
)
SELECT instrument, mid, bid, ask, tick_time, shifted_ny, CAST(shifted_ny AS DATE) AS trading_date
FROM shifted
