-- Tradeable compacted ticks whose staged time, bid, ask or mid would be null, in DuckDB SQL.
WITH raw AS (
    SELECT broker, instrument, time, bids[1].price AS bid_text, asks[1].price AS ask_text
    FROM bronze_ticks WHERE status = 'tradeable'
)
SELECT broker, instrument, time, 'tick_time' AS null_column FROM raw WHERE time IS NULL
UNION ALL SELECT broker, instrument, time, 'bid' FROM raw WHERE bid_text IS NULL
UNION ALL SELECT broker, instrument, time, 'ask' FROM raw WHERE ask_text IS NULL
UNION ALL SELECT broker, instrument, time, 'mid' FROM raw WHERE bid_text IS NULL OR ask_text IS NULL
