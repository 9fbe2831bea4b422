-- Raw feed lines to raw price ticks, in DuckDB SQL: valid JSON objects whose
-- type is exactly PRICE, fields read with the declared types.
WITH decoded AS (
    SELECT seq, broker, received_at,
           json_transform(value, '{"type": "VARCHAR", "time": "VARCHAR",
               "bids": [{"price": "VARCHAR", "liquidity": "BIGINT"}],
               "asks": [{"price": "VARCHAR", "liquidity": "BIGINT"}],
               "closeoutBid": "VARCHAR", "closeoutAsk": "VARCHAR", "status": "VARCHAR",
               "tradeable": "BOOLEAN", "instrument": "VARCHAR"}') AS m
    FROM quote_feed
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT seq, broker, received_at, m.type, m.time, m.bids, m.asks, m.closeoutBid, m.closeoutAsk,
       m.status, m.tradeable, m.instrument
FROM decoded
WHERE m.type = 'PRICE'
