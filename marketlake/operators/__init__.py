"""DataFrame-to-DataFrame operators over ticks, candles, features and trading records."""
