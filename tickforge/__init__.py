"""Spark-native market quote analytics: ticks, candles, sessions and checks."""
