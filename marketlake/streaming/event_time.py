"""Watermark rules of the streaming candle job, evaluated over an archived topic.

The live job reads the tick topic in micro-batches. Before each batch its
watermark is the greatest tick time seen in earlier batches minus a delay
(10 seconds); a tick whose window has already ended at that watermark is
dropped, and a window is emitted once the watermark passes its end. Taking
one micro-batch per minute of arrival time, these functions reproduce that
outcome as a batch plan over the archived topic, so streamed candles can be
audited, late drops counted, and repeats removed by the same rules.

The watermark is global to the query, so the per-batch table has one row per
arrival minute: its size is bounded by the time span, not by the tick volume.
Its running maximum is the only step without a partition key, and it runs over
that small table; joined back, AQE broadcasts it after measuring it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.candles import candles_from_tagged_ticks, interval_table
from marketlake.functions.time import interval_minutes, window_start

WATERMARK_DELAY_SECONDS = 10


def with_arrival_batch(ticks: DataFrame) -> DataFrame:
    """Adds ``batch``: the arrival minute that forms the tick's micro-batch."""
    return ticks.withColumn("batch", F.date_trunc("minute", F.col("msg_timestamp")))


def batch_watermarks(ticks: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS,
                     prior_max: datetime | None = None) -> DataFrame:
    """One row per micro-batch: ``batch``, ``batch_max`` and the ``watermark``
    in force while it runs (null before any tick was seen).

    ``prior_max`` is the greatest tick time of batches processed before these
    (a restarted job's checkpoint).
    """
    per_batch = (with_arrival_batch(ticks).groupBy("batch")
                 .agg(F.max("timestamp").alias("batch_max")))
    earlier = F.max("batch_max").over(
        Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1))
    if prior_max is not None:
        earlier = F.greatest(earlier, F.lit(prior_max).cast("timestamp"))
    delay = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_seconds))
    return per_batch.select("batch", "batch_max", (earlier - delay).alias("watermark"))


def final_watermark(watermarks: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS,
                    prior_max: datetime | None = None) -> datetime | None:
    """Watermark after the last batch: greatest tick time minus the delay."""
    top = watermarks.agg(F.max("batch_max")).first()[0]
    if prior_max is not None and (top is None or prior_max > top):
        top = prior_max
    if top is None:
        return None
    return top - timedelta(seconds=delay_seconds)


def tag_late(ticks: DataFrame, watermarks: DataFrame,
             intervals: Sequence[str] = ("1m", "5m")) -> DataFrame:
    """One row per tick and interval with ``window_end``, ``watermark`` and ``late``."""
    joined = with_arrival_batch(ticks).join(watermarks.select("batch", "watermark"), "batch", "left")
    spread = joined.select("*", F.explode(interval_table(intervals)).alias("iv"))
    start = window_start(F.col("timestamp"), F.col("iv.minutes"))
    end = start + F.make_dt_interval(F.lit(0), F.lit(0), F.col("iv.minutes"), F.lit(0))
    return spread.select(
        "*", F.col("iv.interval").alias("interval"), F.col("iv.minutes").alias("minutes"),
        end.alias("window_end"),
        F.coalesce(end <= F.col("watermark"), F.lit(False)).alias("late"),
    ).drop("iv")


def streamed_candles(ticks: DataFrame, intervals: Sequence[str] = ("1m", "5m"),
                     delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Candles the streaming job emits over the given ticks, late ticks dropped and
    windows still open at the final watermark withheld."""
    marks = batch_watermarks(ticks, delay_seconds)
    closing = final_watermark(marks, delay_seconds)
    kept = tag_late(ticks, marks, intervals).filter(~F.col("late"))
    candles = candles_from_tagged_ticks(kept)
    if closing is None:
        return candles.limit(0)
    d = F.col("timestamp") + F.make_dt_interval(
        F.lit(0), F.lit(0), interval_minutes(F.col("interval")), F.lit(0))
    return candles.filter(d <= F.lit(closing).cast("timestamp"))


def late_tick_report(ticks: DataFrame, intervals: Sequence[str] = ("1m", "5m"),
                     delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Per (symbol, interval): ticks counted, ticks dropped as late, and the
    greatest lateness (watermark at arrival minus tick time) in seconds."""
    marks = batch_watermarks(ticks, delay_seconds)
    tagged = tag_late(ticks, marks, intervals)
    lateness = (F.unix_micros("watermark") - F.unix_micros("timestamp")) / F.lit(1e6)
    return (tagged.groupBy("symbol", "interval")
            .agg(F.count(F.lit(1)).alias("ticks"),
                 F.count_if("late").alias("dropped"),
                 F.max(F.when(F.col("late"), lateness)).alias("max_lateness_seconds")))


TICK_FIELDS = ("event_id", "symbol", "timestamp", "ingestion_timestamp", "price", "volume",
               "bid", "ask", "source")


def dedupe_ticks(ticks: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Ticks kept by the opt-in de-duplication step, with ``late`` and repeat
    counts available through ``dedupe_counts``.

    A tick is late when its time is below the watermark of its batch. Among the
    others, a tick repeats an earlier one when all nine tick fields are equal
    (nulls equal nulls); the one with the smallest offset is kept. Grouping on
    the nine fields combines map-side, so a payload sent many times is reduced
    before the shuffle. The event id alone never makes two ticks repeats.
    """
    marks = batch_watermarks(ticks, delay_seconds)
    joined = with_arrival_batch(ticks).join(marks.select("batch", "watermark"), "batch", "left")
    on_time = joined.filter(F.col("watermark").isNull() | (F.col("timestamp") >= F.col("watermark")))
    kept = (on_time.groupBy(*TICK_FIELDS)
            .agg(F.min("msg_offset").alias("msg_offset")))
    return kept.select("msg_offset", *TICK_FIELDS)


def dedupe_counts(ticks: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """One row: ticks seen, dropped as late, and dropped as repeats."""
    marks = batch_watermarks(ticks, delay_seconds)
    joined = with_arrival_batch(ticks).join(marks.select("batch", "watermark"), "batch", "left")
    late = F.coalesce(F.col("timestamp") < F.col("watermark"), F.lit(False))
    groups = (joined.withColumn("late", late)
              .groupBy(*TICK_FIELDS)
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("late").alias("late_n")))
    return groups.agg(
        F.sum("n").alias("ticks"), F.sum("late_n").alias("dropped_late"),
        F.sum(F.greatest(F.col("n") - F.col("late_n") - 1, F.lit(0))).alias("dropped_repeats"))
