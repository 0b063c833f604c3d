"""Spark-native market-data engine.

Normalises and validates price ticks, rolls them into OHLCV candles in batch
or with Structured Streaming, reconciles those candles against an official
feed, keeps them in idempotent versioned Parquet tables, reports on their
quality and derives technical features. Every operator is a
``DataFrame -> DataFrame`` transformation that handles all symbols in one plan.
"""

__version__ = "0.1.0"
