-- Nulls per required staged tick column among tradeable compacted ticks, in DuckDB SQL.
WITH raw AS (
    SELECT instrument, time, status, bids[1].price AS bid_text, asks[1].price AS ask_text
    FROM bronze_ticks WHERE status = 'tradeable'
)
SELECT 'instrument' AS column_name, count(*) FILTER (WHERE instrument IS NULL) AS null_count FROM raw
UNION ALL SELECT 'tick_time', count(*) FILTER (WHERE time IS NULL) FROM raw
UNION ALL SELECT 'bid', count(*) FILTER (WHERE bid_text IS NULL) FROM raw
UNION ALL SELECT 'ask', count(*) FILTER (WHERE ask_text IS NULL) FROM raw
UNION ALL SELECT 'mid', count(*) FILTER (WHERE bid_text IS NULL OR ask_text IS NULL) FROM raw
UNION ALL SELECT 'status', count(*) FILTER (WHERE status IS NULL) FROM raw
