-- What each nightly run merges without a request list, in DuckDB SQL: a file goes to
-- the first 00:10 after it is complete, on a later date than its ingest date.
WITH files AS (
    SELECT broker, instrument, ingest_date, file_name,
           greatest(CAST(timezone('UTC', max(written_at)) - INTERVAL 10 MINUTES AS DATE), ingest_date) + INTERVAL 1 DAY + INTERVAL 10 MINUTES AS run_at
    FROM landed_ticks
    GROUP BY broker, instrument, ingest_date, file_name
),
every_row AS (
    SELECT type, time, bids, asks, closeoutBid, closeoutAsk, status, tradeable, instrument, broker, ingest_date, run_at
    FROM landed_ticks JOIN files USING (broker, instrument, ingest_date, file_name)
    UNION ALL
    SELECT type, time, bids, asks, closeoutBid, closeoutAsk, status, tradeable, instrument, broker, ingest_date, TIMESTAMP '1970-01-01'
    FROM bronze_ticks
),
first_seen AS (SELECT * EXCLUDE (run_at), min(run_at) AS run_at FROM every_row GROUP BY ALL),
runs AS (SELECT run_at, broker, instrument, ingest_date, count(*) AS files_merged FROM files GROUP BY ALL)
SELECT timezone('UTC', r.run_at) AS run_at, r.broker, r.instrument, r.ingest_date, any_value(files_merged) AS files_merged,
       count(*) FILTER (f.run_at = r.run_at) AS rows_added, count(*) FILTER (f.run_at <= r.run_at) AS row_count
FROM runs r JOIN first_seen f ON f.broker = r.broker AND f.instrument = r.instrument AND f.ingest_date = r.ingest_date
GROUP BY r.run_at, r.broker, r.instrument, r.ingest_date
