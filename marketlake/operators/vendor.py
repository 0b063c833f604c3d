"""Vendor inputs to ticks and candles: quote messages and history bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake import schemas as S
from marketlake.functions.jsonfields import is_finite
from marketlake.functions.time import event_id, from_epoch_millis_text


def normalize_quotes(quotes: DataFrame) -> DataFrame:
    """Vendor quote messages to ticks, with ``status`` published or rejected and a ``reason``.

    Messages without a price vanish. The symbol is a non-empty ``id``, else
    ``symbol``, else the empty string. ``time`` is decimal epoch milliseconds
    (null meaning 0); text that is not a number is a conversion failure, after
    which every tick column is null.
    """
    priced = quotes.filter(F.col("price").isNotNull())
    symbol = (F.when(F.col("id").isNotNull() & (F.col("id") != ""), F.col("id"))
              .when(F.col("symbol").isNotNull(), F.col("symbol"))
              .otherwise(F.lit("")))
    ts = from_epoch_millis_text(F.col("time"))
    converted = ts.isNotNull()
    staged = priced.select("recv_seq", converted.alias("converted"), symbol.alias("symbol"),
                           ts.alias("timestamp"), F.col("received_at").alias("ingestion_timestamp"),
                           "price", "volume", "bid", "ask")

    def keep(c: Column) -> Column:
        return F.when(F.col("converted"), c)

    rules = F.array_compact(F.array(
        F.when(~F.col("converted"), F.lit("conversion: time is not a number")),
        F.when(F.col("converted") & ~F.col("symbol").rlike(S.SYMBOL_PATTERN), F.lit("pattern:symbol")),
        F.when(F.col("converted") & (F.col("price") < 0), F.lit("range:price")),
        *[F.when(F.col("converted") & (F.col(c) < 0), F.lit(f"range:{c}")) for c in ("volume", "bid", "ask")],
    ))
    valid = F.size(rules) == 0
    return staged.select(
        "recv_seq",
        F.when(valid, F.lit("published")).otherwise(F.lit("rejected")).alias("status"),
        keep(event_id(F.col("symbol"), F.col("timestamp"))).alias("event_id"),
        keep(F.col("symbol")).alias("symbol"),
        keep(F.col("timestamp")).alias("timestamp"),
        keep(F.col("ingestion_timestamp")).alias("ingestion_timestamp"),
        *[keep(F.col(c)).alias(c) for c in ("price", "volume", "bid", "ask")],
        keep(F.lit(S.OFFICIAL)).alias("source"),
        F.when(~valid, F.array_join(rules, "; ")).alias("reason"),
    )


def bars_valid() -> Column:
    """Candle rules for vendor bars: symbol pattern and five finite values >= 0."""
    ok = F.col("symbol").rlike(S.SYMBOL_PATTERN)
    for c in ("open", "high", "low", "close", "volume"):
        ok = ok & F.col(c).isNotNull() & is_finite(F.col(c)) & (F.col(c) >= 0)
    return F.coalesce(ok, F.lit(False))


def bars_to_candles(bars: DataFrame, created_at: Column | None = None) -> DataFrame:
    """Vendor bars in the candle shape, ``created_at`` the fetch time unless given."""
    created = created_at if created_at is not None else F.col("fetched_at")
    return bars.select(
        "symbol", "interval", F.col("ts").alias("timestamp"), created.alias("created_at"),
        event_id(F.col("symbol"), F.col("ts")).alias("event_id"),
        F.col("Open").alias("open"), F.col("High").alias("high"), F.col("Low").alias("low"),
        F.col("Close").alias("close"), F.col("Volume").alias("volume"),
        F.lit(S.OFFICIAL).alias("source"),
    )


# Backfill chunk length in days per interval; other labels use the 1m length.
CHUNK_DAYS = {"1m": 7, "5m": 30, "15m": 30, "30m": 30, "1h": 300, "1d": 3650}
