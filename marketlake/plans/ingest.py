"""Ingestion queries: vendor quotes and bars, the tick archive and the candle topics."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas as S
from marketlake.functions.time import date_parts
from marketlake.operators import candles as candle_ops
from marketlake.operators import contracts, series, vendor, versions
from marketlake.plans import clock
from marketlake.sources import tables

CANDLE_OUT = ["event_id", "symbol", "interval", "timestamp", "open", "high", "low", "close",
              "volume", "source", "created_at"]


def ingest_vendor_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor quote messages normalised to ticks, validated, marked published or rejected."""
    return vendor.normalize_quotes(tables.vendor_quotes(spark, data_dir))


def archive_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tick message the archive stores, with its lake date labels."""
    msgs = tables.tick_messages(spark, data_dir).select("msg_offset", "value")
    parsed = candle_ops.stored_ticks(msgs).filter("stored")
    parts = date_parts(F.col("timestamp"))
    return parsed.select("msg_offset", *S.TICK_COLUMNS, *[v.alias(k) for k, v in parts.items()])


def sink_candle_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candle message checked against the candle contract and routed to a lake zone."""
    msgs = tables.candle_messages(spark, data_dir).select("msg_offset", "topic", "value")
    checked = contracts.check(msgs, contracts.CANDLE)
    zone = (F.when(F.col("topic") == S.CALCULATED_CANDLE_TOPIC, F.lit("calculated"))
            .when(F.col("topic") == S.RECONCILED_CANDLE_TOPIC, F.lit("reconciled"))
            .otherwise(F.lit("raw")))
    return checked.select("msg_offset", zone.alias("zone"), "valid", *S.CANDLE_COLUMNS)


def normalize_vendor_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vendor history bar in the candle shape, marked valid when it passes the candle rules."""
    bars = vendor.bars_to_candles(tables.vendor_bars(spark, data_dir))
    valid = vendor.bars_valid() & F.col("interval").isin(*S.INTERVALS)
    return bars.withColumn("valid", F.coalesce(valid, F.lit(False)))


def fetch_recent_bars(spark: SparkSession, data_dir: str, as_of=None, interval: str = "1m",
                      overlap_minutes: int = 5) -> DataFrame:
    """Official bars of the last ``overlap + interval length`` minutes before ``as_of``,
    newest fetch per bar, as candles with ``created_at = as_of``."""
    bars = tables.vendor_bars(spark, data_dir)
    if as_of is None:
        as_of = clock.column_max(bars.filter(F.col("interval") == interval), "fetched_at") or datetime(1970, 1, 1)
    length = S.INTERVAL_MINUTES.get(interval, 1)
    start = as_of - timedelta(minutes=overlap_minutes + length)
    recent = bars.filter((F.col("interval") == interval) & (F.col("fetched_at") <= F.lit(as_of))
                         & (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(as_of)))
    newest = versions.latest_by(recent, ["symbol", "ts"], ["fetched_at"])
    out = vendor.bars_to_candles(newest, F.lit(as_of).cast("timestamp"))
    return out.withColumn("valid", vendor.bars_valid()).select(*CANDLE_OUT, "valid")


def backfill_bars(spark: SparkSession, data_dir: str, interval: str = "1m",
                  start: datetime | None = None, end: datetime | None = None,
                  created_at=None) -> DataFrame:
    """Official bars in [start, end) as candles, each with the bounds of its
    chunk; chunks are consecutive and interval-sized (7 days for 1m)."""
    bars = tables.vendor_bars(spark, data_dir)
    if start is None and end is None:
        lo, hi = clock.column_range(bars.filter(F.col("interval") == interval), "ts")
        if lo is None:
            lo = hi = datetime(1970, 1, 1)
        start = datetime(lo.year, lo.month, lo.day)
        end = datetime(hi.year, hi.month, hi.day) + timedelta(days=1)
        created_at = created_at if created_at is not None else clock.column_max(bars, "fetched_at")
    return backfill_candles(bars, interval, start, end, created_at)


def backfill_candles(bars: DataFrame, interval: str, start, end, created_at) -> DataFrame:
    if start is None:
        raise ValueError("backfill needs a start time")
    if end is None or end <= start:
        raise ValueError("backfill needs an end after its start")
    size_us = vendor.CHUNK_DAYS.get(interval, 7) * 86_400 * 1_000_000
    start_us = F.unix_micros(F.lit(start).cast("timestamp"))
    end_ts = F.lit(end).cast("timestamp")
    picked = bars.filter((F.col("interval") == interval) & (F.col("ts") >= F.lit(start).cast("timestamp"))
                         & (F.col("ts") < end_ts))
    newest = versions.latest_by(picked, ["symbol", "ts"], ["fetched_at"])
    out = vendor.bars_to_candles(newest, F.lit(created_at).cast("timestamp"))
    offset = F.floor((F.unix_micros("timestamp") - start_us) / F.lit(size_us)) * F.lit(size_us)
    chunk_start = F.timestamp_micros(start_us + offset)
    chunk_end = F.least(F.timestamp_micros(start_us + offset + F.lit(size_us)), end_ts)
    return out.select(*CANDLE_OUT, vendor.bars_valid().alias("valid"),
                      chunk_start.alias("chunk_start"), chunk_end.alias("chunk_end"))


def select_symbols(spark: SparkSession, data_dir: str, text: str = " orbt, SPY,,qqq ") -> DataFrame:
    """Instruments selected by a comma-separated symbol list (trimmed, upper-cased)."""
    return series.select_symbols(tables.instruments(spark, data_dir), text)

