"""Jobs that write: each runs a query's plan and performs its storage steps.

Writes go to folders the caller names (table roots, lake root, topic and
error folders). Inputs reused by several writes are persisted for the job and
released at its end; a failed write raises, so a streaming batch that fails
does not commit its offsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import schemas as S
from marketlake.operators import candles as candle_ops
from marketlake.operators import contracts, features as feats, reconcile, series
from marketlake.sinks import lake, tables as table_sink, topics
from marketlake.sinks.batches import named_batches


@dataclass(frozen=True)
class Store:
    """Where a deployment keeps its tables, lake, topics and dead letters."""
    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/tables/{name}"

    @property
    def lake(self) -> str:
        return f"{self.root.rstrip('/')}/lake"

    @property
    def topics(self) -> str:
        return f"{self.root.rstrip('/')}/topics"

    @property
    def errors(self) -> str:
        return f"{self.root.rstrip('/')}/errors"


def archive_ticks_batch(batch: DataFrame, store: Store, at=None, name: str | None = None) -> dict[str, int]:
    """Store a batch of tick messages: tick table, lake, and dead letters for the rest.
    A batch with a ``name`` can be stored again without adding rows twice."""
    parsed = candle_ops.stored_ticks(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = parsed.filter("stored")
        table_sink.append(good, store.table("ticks"), S.TICK, batch=name)
        lake.write_ticks(good, store.lake, name)
        bad = parsed.filter("NOT stored")
        when = F.current_timestamp() if at is None else F.lit(at)
        topics.write_dead_letters(topics.dead_letters(bad, F.lit("tick not stored"), F.col("value"), when),
                                  store.errors, name)
        return {"stored": good.count(), "rejected": bad.count()}
    finally:
        parsed.unpersist()


def run_tick_archive(spark: SparkSession, messages_stream: DataFrame, store: Store, checkpoint: str,
                     processing_time: str = "10 seconds"):
    """Stream the tick topic into the archive, one micro-batch per trigger
    (at most 500 messages per batch with the default source settings)."""
    body = named_batches(lambda rows, name: archive_ticks_batch(rows, store, name=name))
    return (messages_stream.writeStream
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=processing_time)
            .foreachBatch(body)
            .start())


def run_candle_sink(spark: SparkSession, messages_stream: DataFrame, store: Store, checkpoint: str,
                    processing_time: str = "10 seconds"):
    """Stream the candle topics into the lake and the candle table."""
    body = named_batches(lambda rows, name: sink_candles_batch(rows, store, name))
    return (messages_stream.writeStream.option("checkpointLocation", checkpoint)
            .trigger(processingTime=processing_time).foreachBatch(body).start())


def sink_candles_batch(batch: DataFrame, store: Store, name: str | None = None) -> dict[str, int]:
    """Validate candle messages, route valid ones to their topic's lake zone,
    upsert them, and dead-letter the rest with their violations. A batch with a
    ``name`` can be stored again without adding rows twice."""
    checked = contracts.check(batch, contracts.CANDLE).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = contracts.split_rejects(checked)
        for topic, zone in ((S.CALCULATED_CANDLE_TOPIC, "calculated"), (S.RECONCILED_CANDLE_TOPIC, "reconciled")):
            lake.write_candles(good.filter(F.col("topic") == topic), store.lake, zone, name)
        routed = [S.CALCULATED_CANDLE_TOPIC, S.RECONCILED_CANDLE_TOPIC]
        lake.write_candles(good.filter(~F.col("topic").isin(*routed)), store.lake, "raw", name)
        table_sink.upsert_candles(good, store.table("candles"), name)
        topics.write_dead_letters(
            topics.dead_letters(bad, F.array_join("violations", "; "), F.col("value"), F.current_timestamp()),
            store.errors, name)
        return {"written": good.count(), "rejected": bad.count()}
    finally:
        checked.unpersist()


def reconcile_job(spark: SparkSession, store: Store, start, end, run_time,
                  intervals: Sequence[str] = ("1m", "5m"), symbols: str | None = None) -> dict:
    """Reconcile [start, end) from the candle table, for all symbols or a comma-separated
    list: publish, upsert, write the reconciled zone, and return the run counts and
    coverage. Re-running an overlapping window appends newer versions of the same keys,
    so readers still see one row per key. Only the months of the window are read."""
    log = table_sink.read_table(spark, store.table("candles"), S.CANDLE, start, end).drop(table_sink.PARTITION)
    pairs = reconcile.pair_candles(series.only_symbols(log, symbols), intervals, start, end)
    return write_reconciled(reconcile.classify(pairs, run_time), store)


def write_reconciled(classified: DataFrame, store: Store) -> dict:
    """Publishes and stores reconciled candles; returns their counts and coverage."""
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = classified.filter("emitted").drop("emitted", "official")
        topics.publish(topics.keyed_json(out, S.RECONCILED_CANDLE_TOPIC), store.topics)
        table_sink.upsert_candles(out, store.table("candles"))
        lake.write_candles(out, store.lake, "reconciled")
        counts = reconcile.outcome_counts(classified).first().asDict()
    finally:
        classified.unpersist()
    official = counts.pop("official")
    counts["coverage"] = (official - counts[S.RAW_ONLY]) / official if official else None
    return counts


def store_vendor_candles(candles: DataFrame, store: Store) -> int:
    """Upsert valid vendor candles into the table and raw zone; dead-letter the rest."""
    marked = candles.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = table_sink.project(marked.filter("valid"), S.CANDLE)
        table_sink.upsert_candles(good, store.table("candles"))
        lake.write_candles(good, store.lake, "raw")
        bad = marked.filter("NOT valid")
        topics.write_dead_letters(
            topics.dead_letters(bad, F.lit("bar fails the candle contract"), F.to_json(F.struct("*")),
                                F.current_timestamp()), store.errors)
        return good.count()
    finally:
        marked.unpersist()


def generate_features_job(spark: SparkSession, store: Store, computed_at, interval: str = "1m",
                          lookback: int = feats.LOOKBACK, instruments: DataFrame | None = None,
                          symbols: str | None = None) -> int:
    """Compute the feature snapshot from the candle table and append it to the feature
    table: for the active symbols of ``instruments`` that are in the comma-separated list
    ``symbols``; without either, for all."""
    log = table_sink.read_table(spark, store.table("candles"), S.CANDLE).drop(table_sink.PARTITION)
    bars = series.prefer_source(log.filter(F.col("interval") == interval))
    own = bars if instruments is None else bars.join(series.active_symbols(instruments), "symbol", "left_semi")
    rows = feats.feature_snapshot(series.only_symbols(own, symbols), feats.market_context(bars), computed_at, lookback)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        table_sink.append(rows, store.table("features"), S.FEATURE)
        return rows.count()
    finally:
        rows.unpersist()


# Values stored for optional fields a valid record leaves out.
STORED_DEFAULTS = {"features": "{}", "strategy": ""}


def store_valid(checked: DataFrame, contract: contracts.Contract, store: Store, table: str,
                time_col: str = "timestamp") -> dict[str, int]:
    """Store valid trading records in their table, stamped with ``created_at`` and
    with absent optional fields defaulted (features ``{}``, strategy ``''``);
    dead-letter the invalid messages."""
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = contracts.split_rejects(checked)
        for name, default in STORED_DEFAULTS.items():
            if name in contract.keys:
                good = good.withColumn(name, F.coalesce(F.col(name), F.lit(default)))
        schema = T.StructType([T.StructField(f.name, T.TimestampType() if f.kind == "time" else
                                             T.DoubleType() if f.kind == "number" else T.StringType())
                               for f in contract.fields] + [T.StructField("created_at", T.TimestampType())])
        table_sink.append(good.withColumn("created_at", F.current_timestamp()), store.table(table), schema,
                          time_col=time_col)
        topics.write_dead_letters(
            topics.dead_letters(bad, F.array_join("violations", "; "), F.col("value"), F.current_timestamp()),
            store.errors)
        return {"stored": good.count(), "rejected": bad.count()}
    finally:
        checked.unpersist()



def ingest_vendor_ticks_job(quotes: DataFrame, store: Store) -> dict[str, int]:
    """Normalise vendor quotes, publish valid ticks keyed by symbol (nulls
    written) and dead-letter each failed message with its reason and the
    original message."""
    from marketlake.operators import vendor

    ticks = vendor.normalize_quotes(quotes).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = ticks.filter(F.col("status") == "published").select(*S.TICK_COLUMNS)
        topics.publish(topics.keyed_json(good, S.TICK_TOPIC), store.topics)
        originals = quotes.select("recv_seq", F.to_json(F.struct(*quotes.columns)).alias("original"))
        bad = ticks.filter(F.col("status") == "rejected").join(originals, "recv_seq")
        topics.write_dead_letters(
            topics.dead_letters(bad, F.col("reason"), F.col("original"), F.current_timestamp()), store.errors)
        counts = ticks.groupBy("status").count().collect()
        out = {"published": 0, "rejected": 0}
        out.update({r["status"]: r["count"] for r in counts})
        return out
    finally:
        ticks.unpersist()


HEALTH = T.StructType([
    T.StructField("check", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("target", T.DoubleType()), T.StructField("passed", T.BooleanType()),
    T.StructField("as_of", T.TimestampType()),
])


def health_verdict_job(verdict: DataFrame, store: Store, as_of) -> None:
    """Append a verdict, stamped with its as_of time, to the health table for trending."""
    table_sink.append(verdict.withColumn("as_of", F.lit(as_of).cast("timestamp")), store.table("health"),
                      HEALTH, time_col="as_of", sort=("check",))


def replay_from_lake(spark: SparkSession, store: Store, intervals: Sequence[str] = ("1m", "5m"),
                     symbols: str | None = None) -> DataFrame:
    """Candles rebuilt in batch from the archived tick lake, for any interval and for all or
    the listed symbols, with no watermark drops (ticks stored under ``UNKNOWN`` keep that
    folder label)."""
    from marketlake.sinks.lake import read_ticks

    return candle_ops.candles_from_ticks(series.only_symbols(read_ticks(spark, store.lake), symbols), intervals)
