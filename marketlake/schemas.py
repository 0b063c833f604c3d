"""Entity shapes and the label sets the contracts use."""

from __future__ import annotations

from pyspark.sql import types as T

# Candle sources: official vendor bars, bars the stream builds, and the merge of both.
OFFICIAL = "yahoo_finance"
CALCULATED = "spark_streaming"
RECONCILED = "reconciled"
CANDLE_SOURCES = (OFFICIAL, CALCULATED, RECONCILED)

# Bar interval labels and their length in minutes.
INTERVAL_MINUTES = {"1m": 1, "5m": 5, "15m": 15, "30m": 30, "1h": 60, "1d": 1440}
INTERVALS = tuple(INTERVAL_MINUTES)

# Reconciliation outcomes.
MATCHED = "matched"
CORRECTED = "corrected"
RAW_ONLY = "raw_only"
CALCULATED_ONLY = "calculated_only"
STATUSES = (MATCHED, CORRECTED, RAW_ONLY, CALCULATED_ONLY)

# Topics.
TICK_TOPIC = "market.ticks"
RAW_CANDLE_TOPIC = "market.candles.raw"
CALCULATED_CANDLE_TOPIC = "market.candles.calculated"
RECONCILED_CANDLE_TOPIC = "market.candles.reconciled"
SIGNAL_TOPIC = "market.signals"
ORDER_TOPIC = "market.orders"
TRADE_TOPIC = "market.trades"
POSITION_TOPIC = "market.positions"

SYMBOL_PATTERN = r"^[A-Z0-9.-]+$"

# Market session in UTC and the two market-context symbols.
SESSION_OPEN = "13:30:00"
SESSION_CLOSE = "20:00:00"
CONTEXT_SYMBOLS = ("SPY", "QQQ")

CANDLE_KEY = ("symbol", "interval", "timestamp", "source")
SERIES = ("symbol", "interval")

TICK = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("source", T.StringType()),
])

CANDLE = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("reconciliation_status", T.StringType()),
])
CANDLE_COLUMNS = tuple(f.name for f in CANDLE.fields)
TICK_COLUMNS = tuple(f.name for f in TICK.fields)

FEATURE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("interval", T.StringType()),
    T.StructField("feature_name", T.StringType()),
    T.StructField("feature_value", T.DoubleType()),
    T.StructField("computed_at", T.TimestampType()),
])

# Feature names in the order the feature job emits them.
BAR_FEATURES = (
    "return_1", "return_5", "log_return_1", "candle_body", "upper_wick", "lower_wick",
    "ema_9", "ema_21", "rsi_14", "atr_14", "rolling_std_10", "relative_volume", "vwap",
)
CONTEXT_FEATURES = ("context_spy_return_1", "context_qqq_return_1")
ALL_FEATURES = BAR_FEATURES + CONTEXT_FEATURES
