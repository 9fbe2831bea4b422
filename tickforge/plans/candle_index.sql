-- Time-ordered index of the cached candles per instrument, in DuckDB SQL.
WITH cache AS (
    SELECT DISTINCT instrument, bucket FROM m1_candles
    WHERE (instrument, bucket) IN (
        SELECT (instrument, bucket) FROM m1_candles
        GROUP BY instrument, bucket
        HAVING max(written_at) > (SELECT max(written_at) FROM m1_candles) - INTERVAL 48 HOURS
    )
),
members AS (
    SELECT 'candle_index:alderfx:' || instrument || ':m1' AS index_key,
           CAST(epoch(bucket) AS BIGINT) AS member
    FROM cache
)
SELECT index_key, member, row_number() OVER (PARTITION BY index_key ORDER BY member) AS position
FROM members
