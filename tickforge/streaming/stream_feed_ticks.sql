-- Decoded and cleaned feed lines as typed ticks, in DuckDB SQL.
WITH decoded AS (
    SELECT seq, broker,
           TRY_CAST(json_extract(trim(value), '$') AS JSON) AS msg
    FROM quote_feed
    WHERE json_valid(trim(value)) AND json_type(trim(value)) = 'OBJECT'
),
fields AS (
    SELECT seq, broker,
           msg->>'type' AS type, msg->>'time' AS time, msg->>'status' AS status,
           msg->>'instrument' AS instrument,
           msg->'bids'->0->>'price' AS bid_text, msg->'asks'->0->>'price' AS ask_text
    FROM decoded
    WHERE json_type(msg->'type') = 'VARCHAR' AND msg->>'type' = 'PRICE'
),
parsed AS (
    SELECT seq, broker, instrument, status,
           CASE WHEN regexp_matches(time, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$')
                THEN timezone('UTC', TRY_CAST(time AS TIMESTAMPTZ)) END AS tick_time,
           TRY_CAST(bid_text AS DOUBLE) AS bid, TRY_CAST(ask_text AS DOUBLE) AS ask
    FROM fields
    WHERE status = 'tradeable' AND instrument IS NOT NULL
),
ticks AS (
    SELECT seq, broker, instrument, tick_time, bid, ask, (bid + ask) / 2 AS mid, status
    FROM parsed
    WHERE tick_time IS NOT NULL AND isfinite(bid) AND isfinite(ask)
)
SELECT * FROM ticks
