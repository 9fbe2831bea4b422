-- Rank of every compacted tick by its time text within its partition, null
-- first and ties sharing a rank, in DuckDB SQL.
SELECT *, rank() OVER (PARTITION BY broker, instrument, ingest_date
                       ORDER BY time NULLS FIRST) AS time_rank
FROM bronze_ticks
