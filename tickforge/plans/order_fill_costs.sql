-- Mean cost of filling orders from the whole book, per broker, instrument, hour,
-- side and size, in DuckDB SQL. Each level fills what the levels before it left.
WITH history AS (
    SELECT type, time, bids, asks, closeoutBid, closeoutAsk, status, tradeable,
           instrument, broker, ingest_date FROM bronze_ticks
    UNION
    SELECT type, time, bids, asks, closeoutBid, closeoutAsk, status, tradeable,
           instrument, broker, ingest_date FROM landed_ticks
),
ticks AS (
    SELECT row_number() OVER () AS tick, broker, instrument, bids, asks,
           CASE WHEN regexp_matches(time, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$')
                THEN timezone('UTC', TRY_CAST(time AS TIMESTAMPTZ)) END AS tick_time,
           (TRY_CAST(bids[1].price AS DOUBLE) + TRY_CAST(asks[1].price AS DOUBLE)) / 2 AS mid
    FROM history
    WHERE status = 'tradeable' AND instrument IS NOT NULL
),
clean AS (SELECT * FROM ticks WHERE tick_time IS NOT NULL AND isfinite(mid) AND mid <> 0),
books AS (
    SELECT tick, 'buy' AS side, unnest(asks) AS level, generate_subscripts(asks, 1) AS place FROM clean
    UNION ALL
    SELECT tick, 'sell', unnest(bids), generate_subscripts(bids, 1) FROM clean
),
levels AS (
    SELECT tick, side, price, units,
           coalesce(sum(units) OVER (PARTITION BY tick, side ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM (SELECT tick, side, place, TRY_CAST(level.price AS DOUBLE) AS price, level.liquidity AS units FROM books)
    WHERE isfinite(price) AND units > 0
),
sizes AS (SELECT unnest([100000, 1000000, 10000000])::BIGINT AS order_size),
fills AS (
    SELECT tick, side, order_size, sum(price * greatest(0, least(units, order_size - before))) / order_size AS fill
    FROM levels CROSS JOIN sizes
    GROUP BY tick, side, order_size
    HAVING sum(units) >= order_size
),
orders AS (
    SELECT * FROM clean CROSS JOIN sizes CROSS JOIN (SELECT unnest(['buy', 'sell']) AS side)
)
SELECT broker, instrument, hour(tick_time)::INT AS hour, side, order_size,
       count(*) AS n_ticks, count(fill) AS n_filled,
       avg(CASE side WHEN 'buy' THEN fill - mid ELSE mid - fill END / mid) AS mean_cost
FROM orders LEFT JOIN fills USING (tick, side, order_size)
GROUP BY ALL
