"""The live jobs as Structured Streaming queries.

``tick_source`` reads the tick topic (Kafka, or a folder of message files with
the same envelope); ``candle_stream`` declares the windowed aggregation under
a watermark; ``start_candle_streams`` runs one query per interval, each with
its own checkpoint, publishing closed candles keyed by symbol. Append mode
emits a window once, after the watermark passes its end, and never revises it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from marketlake import schemas as S
from marketlake.functions.time import event_id
from marketlake.operators.candles import counted_ticks
from marketlake.sinks.batches import add_rows, named_batches
from marketlake.sinks.topics import keyed_json

MESSAGE_ENVELOPE = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("msg_timestamp", T.TimestampType()),
])

WATERMARK = "10 seconds"


def message_source(spark: SparkSession, path: str | None = None,
                kafka_options: Mapping[str, str] | None = None,
                max_per_trigger: int = 500, starting_offsets: str = "earliest") -> DataFrame:
    """Streaming DataFrame of topic messages in the ``MESSAGE_ENVELOPE`` shape.

    With Kafka options (``subscribe`` may list several topics; each record keeps
    its topic) the topics are read from ``starting_offsets`` with at most
    ``max_per_trigger`` offsets per micro-batch; otherwise message files in
    ``path`` are read, ``max_per_trigger`` files per micro-batch.
    """
    if kafka_options:
        raw = (spark.readStream.format("kafka").options(**kafka_options)
               .option("startingOffsets", starting_offsets)
               .option("maxOffsetsPerTrigger", str(max_per_trigger)).load())
        return raw.select(F.col("offset").alias("msg_offset"), "topic",
                          F.col("partition").alias("msg_partition"),
                          F.col("key").cast("string").alias("msg_key"),
                          F.col("value").cast("string").alias("value"),
                          F.col("timestamp").alias("msg_timestamp"))
    return (spark.readStream.schema(MESSAGE_ENVELOPE)
            .option("maxFilesPerTrigger", str(max_per_trigger)).parquet(path))


def tick_source(spark: SparkSession, path: str | None = None,
                kafka_options: Mapping[str, str] | None = None,
                max_per_trigger: int = 500, starting_offsets: str = "latest") -> DataFrame:
    """The tick topic as a stream, from the latest offset by default."""
    return message_source(spark, path, kafka_options, max_per_trigger, starting_offsets)


def candle_stream(messages: DataFrame, interval: str, watermark: str = WATERMARK) -> DataFrame:
    """Streaming OHLCV candles of one interval from tick messages."""
    return candles_of_ticks(counted_ticks(messages), interval, watermark)


def candles_of_ticks(ticks: DataFrame, interval: str, watermark: str = WATERMARK) -> DataFrame:
    """Streaming OHLCV candles of one interval from parsed ticks."""
    minutes = S.INTERVAL_MINUTES[interval]
    ticks = ticks.withWatermark("timestamp", watermark)
    agg = (ticks.groupBy("symbol", F.window("timestamp", f"{minutes} minutes"))
           .agg(F.min(F.struct("timestamp", "msg_offset", "price")).alias("first"),
                F.max(F.struct("timestamp", "msg_offset", "price")).alias("last"),
                F.max("price").alias("high"), F.min("price").alias("low"),
                F.sum("volume").alias("volume")))
    ts = F.col("window.start")
    return agg.select(
        event_id(F.col("symbol"), ts).alias("event_id"), "symbol", F.lit(interval).alias("interval"),
        ts.alias("timestamp"), F.col("first.price").alias("open"), "high", "low",
        F.col("last.price").alias("close"), F.coalesce(F.col("volume"), F.lit(0.0)).alias("volume"),
        F.lit(S.CALCULATED).alias("source"), F.current_timestamp().alias("created_at"))


def idempotent_batch_writer(path: str, topic: str | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink that gives each micro-batch a folder of its own, named by query and
    batch. A replayed batch replaces its own rows, and a query that starts with a new
    checkpoint leaves those of earlier ones. With a ``topic`` the rows are written as keyed
    JSON messages (key = symbol)."""
    return named_batches(lambda rows, name: add_rows(keyed_json(rows, topic) if topic else rows, path, batch=name))


def start_candle_streams(messages: DataFrame, output: str, checkpoint_root: str,
                         intervals: Sequence[str] = ("1m", "5m"), watermark: str = WATERMARK,
                         trigger: Mapping[str, object] | None = None,
                         topic: str | None = None) -> list[StreamingQuery]:
    """One query per interval, each with its own checkpoint, appending closed
    candles to ``<output>/interval=<label>`` (as keyed JSON when ``topic`` is given,
    for the calculated-candle topic)."""
    return [start_candles(candle_stream(messages, interval, watermark), interval, output, checkpoint_root, trigger, topic)
            for interval in intervals]


def start_candles(candles: DataFrame, interval: str, output: str, checkpoint_root: str,
                  trigger: Mapping[str, object] | None = None, topic: str | None = None) -> StreamingQuery:
    """The query that appends the closed candles of one interval. Started again with the
    same folders, it goes on from its checkpoint."""
    q = (candles.writeStream.outputMode("append")
         .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{interval}")
         .foreachBatch(idempotent_batch_writer(f"{output.rstrip('/')}/interval={interval}", topic)))
    return q.trigger(**(trigger or {"processingTime": "10 seconds"})).queryName(f"candles_{interval}").start()


class LateDrops(StreamingQueryListener):
    """Counts the rows that each query drops as late, from its first batch on.

    Add it with ``spark.streams.addListener`` before the queries start; a query's own
    ``recentProgress`` forgets old batches.
    """

    def __init__(self) -> None:
        self.by_query: dict[str, int] = {}

    def onQueryStarted(self, event) -> None:
        self.by_query.setdefault(str(event.id), 0)

    def onQueryProgress(self, event) -> None:
        dropped = sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)
        key = str(event.progress.id)
        self.by_query[key] = self.by_query.get(key, 0) + dropped

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def dedupe_stream(messages: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Opt-in step before candle building: ticks repeated within the watermark
    (all nine tick fields equal) are dropped; the event id alone never makes
    two ticks repeats, since distinct ticks share it."""
    ticks = counted_ticks(messages).withWatermark("timestamp", watermark)
    return ticks.dropDuplicatesWithinWatermark(list(S.TICK_COLUMNS))


def publish_stream(df: DataFrame, topic: str, checkpoint: str, path: str | None = None,
                   kafka_options: Mapping[str, str] | None = None, key_col: str = "symbol",
                   trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Append a stream to a topic as keyed JSON (nulls written): to Kafka when
    options are given, else to a message folder, one folder per micro-batch."""
    if path is None and not kafka_options:
        raise ValueError("publish_stream needs a folder or Kafka options")
    if kafka_options:
        out = keyed_json(df, topic, key_col).selectExpr("topic", "key", "value").writeStream.format("kafka").options(
            **kafka_options)
    else:
        out = df.writeStream.foreachBatch(idempotent_batch_writer(path, topic))
    return out.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"})).start()
