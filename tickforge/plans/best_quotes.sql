-- Best bid and ask across brokers at every quoted moment, in DuckDB SQL: each
-- broker's latest quote of the trading day is looked up for every moment.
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
    SELECT m.instrument, m.tick_time, m.broker, q.bid, q.ask
    FROM moments m
    ASOF JOIN quotes q
      ON m.instrument = q.instrument AND m.trading_date = q.trading_date AND m.broker = q.broker AND m.tick_time >= q.tick_time
)
SELECT instrument, tick_time, max(bid) AS best_bid, min(ask) AS best_ask,
       first(broker ORDER BY bid DESC, broker) AS bid_broker, first(broker ORDER BY ask, broker) AS ask_broker,
       count(*) AS n_brokers
FROM standing
GROUP BY ALL
