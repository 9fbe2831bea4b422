-- Repeated (instrument, minute) keys of the one-minute candle store, in DuckDB SQL.
SELECT instrument, bucket AS candle_open, count(*) AS n
FROM m1_candles GROUP BY ALL HAVING count(*) > 1
