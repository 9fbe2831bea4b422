-- One-minute candles breaking an OHLC invariant or with ask below bid, in DuckDB SQL.
WITH m1 AS (SELECT instrument, bucket AS candle_open, mid_open AS open, mid_high AS high, mid_low AS low,
       mid_close AS close, bid_open, bid_high, bid_low, bid_close,
       ask_open, ask_high, ask_low, ask_close FROM m1_candles)
SELECT * FROM m1
WHERE coalesce(high < low, false)
   OR coalesce(high < open, false)
   OR coalesce(high < close, false)
   OR coalesce(low > open, false)
   OR coalesce(low > close, false)
   OR coalesce(bid_high < bid_low, false)
   OR coalesce(bid_high < bid_open, false)
   OR coalesce(bid_high < bid_close, false)
   OR coalesce(bid_low > bid_open, false)
   OR coalesce(bid_low > bid_close, false)
   OR coalesce(ask_high < ask_low, false)
   OR coalesce(ask_high < ask_open, false)
   OR coalesce(ask_high < ask_close, false)
   OR coalesce(ask_low > ask_open, false)
   OR coalesce(ask_low > ask_close, false)
   OR coalesce(ask_open < bid_open, false)
   OR coalesce(ask_high < bid_high, false)
   OR coalesce(ask_low < bid_low, false)
   OR coalesce(ask_close < bid_close, false)
