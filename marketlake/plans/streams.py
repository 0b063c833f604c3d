"""Streaming-job queries over the archived tick topic.

These evaluate the live candle job's rules (arrival-minute micro-batches,
10-second watermark) as batch plans, to audit what the stream emitted,
count late drops and de-duplicate ticks; ``restart_candle_stream`` runs the
streaming job itself, in two runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas as S
from marketlake.operators.candles import counted_ticks
from marketlake.plans import clock
from marketlake.plans.jobs import Store
from marketlake.session import cut_lineage, scratch_dir
from marketlake.sources import tables
from marketlake.streaming import candle_stream, event_time, signal_stream

CANDLE_OUT = ["event_id", "symbol", "interval", "timestamp", "open", "high", "low", "close",
              "volume", "source", "created_at"]


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted ticks, parsed once and checkpointed: the watermark table, the
    tick side of its join and the closing watermark all read them."""
    return cut_lineage(counted_ticks(tables.tick_messages(spark, data_dir)))


def stream_candles(spark: SparkSession, data_dir: str, created_at=None) -> DataFrame:
    """1m and 5m candles the streaming job emits over the whole topic."""
    ticks = _ticks(spark, data_dir)
    created_at = created_at if created_at is not None else clock.column_max(ticks, "msg_timestamp")
    candles = event_time.streamed_candles(ticks)
    return candles.withColumn("created_at", F.lit(created_at).cast("timestamp")).select(*CANDLE_OUT)


def late_tick_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and interval: ticks the streaming candle job drops as late."""
    return event_time.late_tick_report(_ticks(spark, data_dir))


def dedupe_tick_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks kept by the opt-in de-duplication step (late ticks and repeats dropped)."""
    return event_time.dedupe_ticks(_ticks(spark, data_dir))


def restart_candle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles of the streaming job, stopped halfway through the topic and started
    again from its checkpoint.

    Each run reads its half of the topic in one large batch. Spark's watermark then
    never runs ahead of the per-minute one, so the ticks that the latter drops as
    late are left out first and the stream drops no others.
    """
    ticks = _ticks(spark, data_dir)
    created_at = clock.column_max(ticks, "msg_timestamp")
    on_time = cut_lineage(event_time.tag_late(ticks, event_time.batch_watermarks(ticks)).filter("not late").select(
        "interval", "batch", "symbol", "timestamp", "msg_offset", "price", "volume"))
    middle = on_time.agg(F.percentile_approx(F.unix_micros("batch"), 0.5)).first()[0]
    early = F.coalesce(F.unix_micros("batch") < F.lit(middle), F.lit(False))
    folder = scratch_dir(spark, "candle-restart")
    for half in (early, ~early):
        on_time.filter(half).write.mode("append").parquet(f"{folder}/ticks")
        arriving = spark.readStream.schema(on_time.schema).parquet(f"{folder}/ticks")
        runs = [candle_stream.start_candles(
            candle_stream.candles_of_ticks(arriving.filter(F.col("interval") == interval), interval), interval,
            f"{folder}/candles", f"{folder}/checkpoints", {"availableNow": True}) for interval in ("1m", "5m")]
        for run in runs:
            run.awaitTermination()
    candles = spark.read.option("recursiveFileLookup", "true").parquet(f"{folder}/candles")
    return candles.withColumn("created_at", F.lit(created_at).cast("timestamp")).select(*CANDLE_OUT)


def live_signals(spark: SparkSession, data_dir: str, topic: str = S.RAW_CANDLE_TOPIC) -> DataFrame:
    """Signals of all strategies, published as the candles of a topic stream in."""
    store = Store(scratch_dir(spark, "live-signals"))
    archived = tables.candle_messages(spark, data_dir).filter(F.col("topic") == topic)
    archived.select(*candle_stream.MESSAGE_ENVELOPE.names).repartitionByRange("msg_offset").write.parquet(f"{store.root}/arriving")
    messages = candle_stream.message_source(spark, f"{store.root}/arriving")
    for query in signal_stream.start_live_signals(messages, store, f"{store.root}/checkpoints", topic, {"availableNow": True}):
        query.awaitTermination()
    return signal_stream.read_live_signals(spark, store).drop("features", "created_at")


def dedupe_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: ticks seen by the de-duplication step, dropped as late, dropped as repeats."""
    return event_time.dedupe_counts(_ticks(spark, data_dir))
