-- Landed ticks of broker alderfx and instrument EUR_USD on every landed day, in DuckDB SQL.
SELECT * FROM landed_ticks
WHERE broker = 'alderfx' AND instrument = 'EUR_USD'
  AND ingest_date IN (SELECT ingest_date FROM landed_ticks)
