-- Spread and share of the best price per broker and instrument, weighted by how
-- long quotes stood, in DuckDB SQL.
WITH raw AS (
    SELECT broker, instrument, status, time, bids, asks FROM bronze_ticks
    UNION ALL
    SELECT broker, instrument, status, time, bids, asks FROM landed_ticks
),
parsed AS (
    SELECT broker, instrument,
           CASE WHEN regexp_matches(time, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$')
                THEN timezone('UTC', TRY_CAST(time AS TIMESTAMPTZ)) END AS tick_time,
           TRY_CAST(bids[1].price AS DOUBLE) AS bid,
           TRY_CAST(asks[1].price AS DOUBLE) AS ask
    FROM raw
    WHERE status = 'tradeable' AND instrument IS NOT NULL
),
quotes AS (
    SELECT instrument, broker, tick_time, max(bid) AS bid, min(ask) AS ask,
           CAST(timezone('America/New_York', timezone('UTC', tick_time)) - INTERVAL 17 HOURS AS DATE) AS trading_date
    FROM parsed
    WHERE tick_time IS NOT NULL AND isfinite(bid) AND isfinite(ask)
    GROUP BY ALL
),
moments AS (
    SELECT m.*, b.broker
    FROM (SELECT DISTINCT instrument, trading_date, tick_time FROM quotes) m
    JOIN (SELECT DISTINCT instrument, trading_date, broker FROM quotes) b USING (instrument, trading_date)
),
standing AS (
    SELECT m.instrument, m.trading_date, m.tick_time, m.broker, q.bid, q.ask
    FROM moments m
    ASOF JOIN quotes q
      ON m.instrument = q.instrument AND m.trading_date = q.trading_date AND m.broker = q.broker AND m.tick_time >= q.tick_time
),
lasting AS (
    SELECT instrument, trading_date, tick_time,
           coalesce(epoch(lead(tick_time) OVER (PARTITION BY instrument, trading_date ORDER BY tick_time) - tick_time), 0) AS seconds
    FROM (SELECT DISTINCT instrument, trading_date, tick_time FROM quotes)
),
ranked AS (
    SELECT *, max(bid) OVER moment AS best_bid, min(ask) OVER moment AS best_ask
    FROM standing JOIN lasting USING (instrument, trading_date, tick_time)
    WINDOW moment AS (PARTITION BY instrument, tick_time)
)
SELECT broker, instrument, sum(seconds) AS quoted_seconds,
       sum((ask - bid) * seconds) / nullif(sum(seconds), 0) AS mean_spread,
       coalesce(sum(seconds) FILTER (bid = best_bid), 0) / nullif(sum(seconds), 0) AS best_bid_share,
       coalesce(sum(seconds) FILTER (ask = best_ask), 0) / nullif(sum(seconds), 0) AS best_ask_share
FROM ranked
GROUP BY ALL
