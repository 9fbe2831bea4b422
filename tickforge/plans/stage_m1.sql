-- One-minute candles under standard names, in DuckDB SQL.
SELECT instrument, bucket AS candle_open, mid_open AS open, mid_high AS high, mid_low AS low,
       mid_close AS close, bid_open, bid_high, bid_low, bid_close,
       ask_open, ask_high, ask_low, ask_close, tick_count FROM m1_candles
