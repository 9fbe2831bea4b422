-- One-minute candles from a replay of the raw feed, in DuckDB SQL.
-- Every decoded, clean price line is a tick, repeats included.
WITH decoded AS (
    SELECT seq,
           TRY_CAST(json_extract(trim(value), '$') AS JSON) AS msg
    FROM quote_feed
    WHERE json_valid(trim(value)) AND json_type(trim(value)) = 'OBJECT'
),
fields AS (
    SELECT seq,
           msg->>'type' AS type, msg->>'time' AS time, msg->>'status' AS status,
           msg->>'instrument' AS instrument,
           msg->'bids'->0->>'price' AS bid_text, msg->'asks'->0->>'price' AS ask_text
    FROM decoded
    WHERE json_type(msg->'type') = 'VARCHAR' AND msg->>'type' = 'PRICE'
),
parsed AS (
    SELECT seq, instrument,
           CASE WHEN regexp_matches(time, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$')
                THEN timezone('UTC', TRY_CAST(time AS TIMESTAMPTZ)) END AS tick_time,
           TRY_CAST(bid_text AS DOUBLE) AS bid, TRY_CAST(ask_text AS DOUBLE) AS ask
    FROM fields
    WHERE status = 'tradeable' AND instrument IS NOT NULL
),
ticks AS (
    SELECT seq, instrument, tick_time, bid, ask, (bid + ask) / 2 AS mid
    FROM parsed
    WHERE tick_time IS NOT NULL AND isfinite(bid) AND isfinite(ask)
)
SELECT instrument, date_trunc('minute', tick_time) AS bucket,
       first(bid ORDER BY tick_time, seq) AS bid_open, max(bid) AS bid_high,
       min(bid) AS bid_low, last(bid ORDER BY tick_time, seq) AS bid_close,
       first(ask ORDER BY tick_time, seq) AS ask_open, max(ask) AS ask_high,
       min(ask) AS ask_low, last(ask ORDER BY tick_time, seq) AS ask_close,
       first(mid ORDER BY tick_time, seq) AS mid_open, max(mid) AS mid_high,
       min(mid) AS mid_low, last(mid ORDER BY tick_time, seq) AS mid_close,
       count(*) AS tick_count
FROM ticks
GROUP BY ALL
