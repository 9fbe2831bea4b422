-- The bronze table after all requests: requested partitions with landed rows
-- become the distinct rows of bronze plus landed; the rest stay as they are.
WITH requested AS (
    SELECT DISTINCT r.broker, r.instrument, r.ingest_date
    FROM compaction_requests r
    JOIN (SELECT DISTINCT broker, instrument, ingest_date FROM landed_ticks) l
      USING (broker, instrument, ingest_date)
),
cols AS (
    SELECT type, time, bids, asks, closeoutBid, closeoutAsk, status, tradeable,
           instrument, broker, ingest_date FROM bronze_ticks
),
merged AS (
    SELECT DISTINCT * FROM (
        SELECT c.* FROM cols c SEMI JOIN requested USING (broker, instrument, ingest_date)
        UNION ALL
        SELECT type, time, bids, asks, closeoutBid, closeoutAsk, status, tradeable,
               instrument, broker, ingest_date
        FROM landed_ticks SEMI JOIN requested USING (broker, instrument, ingest_date)
    )
)
SELECT * FROM merged
UNION ALL
SELECT c.* FROM cols c ANTI JOIN requested USING (broker, instrument, ingest_date)
