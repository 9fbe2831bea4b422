-- Distinct landed ticks per partition with the smallest arrival offset, in DuckDB SQL.
SELECT min(seq) AS seq, type, time, bids, asks, closeoutBid, closeoutAsk, status, tradeable,
       instrument, broker, ingest_date
FROM landed_ticks
GROUP BY type, time, bids, asks, closeoutBid, closeoutAsk, status, tradeable,
         instrument, broker, ingest_date
