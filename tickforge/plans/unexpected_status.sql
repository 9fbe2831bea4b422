-- Raw ticks whose status is neither tradeable nor non-tradeable, in DuckDB SQL.
SELECT broker, instrument, time, status FROM bronze_ticks
WHERE status IS NOT NULL AND status NOT IN ('tradeable', 'non-tradeable')
