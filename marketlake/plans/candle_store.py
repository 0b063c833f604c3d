"""Queries over the versioned candle table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas as S
from marketlake.functions.time import utc_iso
from marketlake.operators import candles as candle_ops
from marketlake.operators import quality, series, versions
from marketlake.plans import clock
from marketlake.sources import tables


def current_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible version of every candle key (newest created_at wins)."""
    return versions.visible_candles(tables.candle_log(spark, data_dir))


def compact_candle_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a compaction writes: exactly the visible versions (see ``sinks.tables.compact``)."""
    return current_candles(spark, data_dir)


def latest_candles(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Newest ``n`` visible candles of every (symbol, interval, source), ranked newest first."""
    ranked = series.newest_n(current_candles(spark, data_dir), ["symbol", "interval", "source"], n)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def candles_in_window(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Visible candles opening in [start, end), oldest first; either bound may be
    left out; without both, it is the last UTC day."""
    log = tables.candle_log(spark, data_dir)
    if start is None and end is None:
        start, end = clock.last_day(log)
    # Filtering before versioning is exact (the window is on a key column) and
    # lets the time range reach the Parquet scan.
    visible = versions.visible_candles(series.in_window(log, start, end))
    return visible.orderBy("symbol", "interval", "source", "timestamp")


def prefer_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preferred candles per series: reconciled if the series has any, else official, flagged."""
    return series.prefer_source(tables.candle_log(spark, data_dir))


def rollup_candles(spark: SparkSession, data_dir: str,
                   targets: Sequence[str] = ("5m", "15m", "30m", "1h", "1d")) -> DataFrame:
    """5m, 15m, 30m, 1h and 1d candles rolled up from visible 1m candles of every source."""
    log = tables.candle_log(spark, data_dir).filter(F.col("interval") == "1m")
    return candle_ops.rollup_candles(versions.visible_candles(log), targets)


def replay_candles(spark: SparkSession, data_dir: str,
                   intervals: Sequence[str] = ("1m", "5m")) -> DataFrame:
    """Candles rebuilt in batch from every archived tick, with no watermark drops."""
    ticks = candle_ops.counted_ticks(tables.tick_messages(spark, data_dir))
    return candle_ops.candles_from_ticks(ticks, intervals)


def publish_candles_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible candles as keyed JSON messages for the candle topics, nulls written out."""
    visible = current_candles(spark, data_dir)
    topic = (F.when(F.col("source") == S.OFFICIAL, F.lit(S.RAW_CANDLE_TOPIC))
             .when(F.col("source") == S.CALCULATED, F.lit(S.CALCULATED_CANDLE_TOPIC))
             .when(F.col("source") == S.RECONCILED, F.lit(S.RECONCILED_CANDLE_TOPIC)))
    payload = F.struct(*[utc_iso(F.col(c)).alias(c) if c in ("timestamp", "created_at") else F.col(c)
                         for c in S.CANDLE_COLUMNS])
    value = F.to_json(payload, {"ignoreNullFields": "false"})
    return visible.select(topic.alias("topic"), F.col("symbol").alias("key"), value.alias("value"))


def duplicate_candle_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and source: stored rows, distinct bar times, duplicate keys and exact repeats."""
    return quality.duplicate_candle_keys(tables.candle_log(spark, data_dir))


def ohlc_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible candles breaking the OHLC or volume rules, with the rules broken in fixed order."""
    return quality.ohlc_violation_rows(current_candles(spark, data_dir))


def candle_freshness(spark: SparkSession, data_dir: str, as_of=None,
                     max_age_minutes: float = 10.0) -> DataFrame:
    """Newest bar and its age per series and source; ``as_of`` defaults to the store clock."""
    log = tables.candle_log(spark, data_dir)
    as_of = as_of if as_of is not None else clock.store_clock(log)
    return quality.candle_freshness(log, as_of, max_age_minutes)


def missing_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar times missing inside each trading day of every candle series, for refetching."""
    return quality.missing_bars(current_candles(spark, data_dir))

