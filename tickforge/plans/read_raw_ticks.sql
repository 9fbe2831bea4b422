-- Every compacted raw tick, unchanged, in DuckDB SQL.
SELECT * FROM bronze_ticks
