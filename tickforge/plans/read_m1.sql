-- Every completed one-minute candle without its flush time, in DuckDB SQL.
SELECT instrument, bucket, bid_open, bid_high, bid_low, bid_close, ask_open, ask_high, ask_low, ask_close, mid_open, mid_high, mid_low, mid_close, tick_count FROM m1_candles
