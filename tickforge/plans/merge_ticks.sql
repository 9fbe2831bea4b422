-- Bronze plus landed rows of every partition with landed rows, repeats kept, in DuckDB SQL.
WITH parts AS (SELECT DISTINCT broker, instrument, ingest_date FROM landed_ticks)
SELECT type, time, bids, asks, closeoutBid, closeoutAsk, status, tradeable,
       instrument, broker, ingest_date
FROM bronze_ticks SEMI JOIN parts USING (broker, instrument, ingest_date)
UNION ALL
SELECT type, time, bids, asks, closeoutBid, closeoutAsk, status, tradeable,
       instrument, broker, ingest_date
FROM landed_ticks
