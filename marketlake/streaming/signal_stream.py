"""Trading signals as soon as a new official candle triggers one.

The stream keeps the newest candles of every series as its state. A micro-batch
hands them on together with the new ones, and the strategies run over both with
the same plan as in batch. So a signal doesn't depend on how the stream was cut.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketlake import schemas as S
from marketlake.functions.time import utc_iso
from marketlake.operators import contracts
from marketlake.operators.signals import BARS_BEFORE, every_strategy
from marketlake.plans.jobs import Store
from marketlake.session import cut_lineage
from marketlake.sinks import topics
from marketlake.sinks.batches import BATCH, add_rows, named_batches

VALUES = ["at", "open", "high", "low", "close", "volume"]
SIGNALS = T.StructType([T.StructField(n, t) for n, t in (
    ("event_id", T.StringType()), ("symbol", T.StringType()), ("interval", T.StringType()), ("timestamp", T.TimestampType()),
    ("strategy", T.StringType()), ("signal", T.StringType()), ("confidence", T.DoubleType()), ("price", T.DoubleType()),
    ("features", T.StringType()), ("created_at", T.TimestampType()))])
_BARS = "symbol string, interval string, at long, open double, high double, low double, close double, volume double, fresh boolean"
_STATE = ", ".join(f"{v} array<{'long' if v == 'at' else 'double'}>" for v in VALUES)


def _with_earlier(series: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """New candles of a series after those kept from earlier batches. Only candles later
    than all before them count, so repeats, revisions and latecomers are left out."""
    kept = pd.DataFrame(dict(zip(VALUES, state.get, strict=True)) if state.exists else {v: [] for v in VALUES})
    rows = pd.concat(arrived).sort_values("msg_offset")
    newest = rows["at"].cummax().shift()
    if len(kept):
        newest = newest.fillna(-float("inf")).clip(lower=kept["at"].iloc[-1])
    new = rows.loc[newest.isna() | (rows["at"] > newest), VALUES]
    if new.empty:
        return
    bars = pd.concat([kept.assign(fresh=False), new.assign(fresh=True)]) if len(kept) else new.assign(fresh=True)
    last = bars[VALUES].tail(BARS_BEFORE).astype({"at": "int64"})
    state.update(tuple(last[v].tolist() for v in VALUES))
    yield bars.assign(symbol=series[0], interval=series[1])[["symbol", "interval", *VALUES, "fresh"]].astype({"at": "int64"})


def bars_with_earlier(candles: DataFrame) -> DataFrame:
    """Counted candles of a stream, each batch with up to ``BARS_BEFORE`` earlier ones per series."""
    rows = candles.select("msg_offset", "symbol", "interval", F.unix_micros("timestamp").alias("at"), *VALUES[1:])
    bars = rows.groupBy("symbol", "interval").applyInPandasWithState(
        _with_earlier, _BARS, _STATE, "append", GroupStateTimeout.NoTimeout)
    return bars.select("symbol", "interval", F.timestamp_micros("at").alias("timestamp"), *VALUES[1:], "fresh")


def publish_signals(bars: DataFrame, store: Store, name: str) -> None:
    """Judges the new bars of a batch: valid signals go to the signal topic and table,
    others to the dead letters. A batch that is tried again adds nothing twice."""
    bars = cut_lineage(bars)
    new = bars.filter("fresh").select("symbol", "interval", "timestamp")
    judged = cut_lineage(every_strategy(bars.drop("fresh")).join(new, ["symbol", "interval", "timestamp"], "left_semi"))
    valid = judged.filter("valid")
    record = F.struct("event_id", "symbol", utc_iso(F.col("timestamp")).alias("timestamp"), "strategy", "signal", "confidence",
                      "price", F.from_json("features", "map<string,double>").alias("features"))
    messages = valid.select(F.lit(S.SIGNAL_TOPIC).alias("topic"), F.col("symbol").alias("key"), F.to_json(record).alias("value"))
    add_rows(messages, store.topics, ["topic"], name)
    add_rows(valid.withColumn("created_at", F.current_timestamp()).select(*SIGNALS.names), store.table("live_signals"), batch=name)
    broken = topics.dead_letters(judged.filter("not valid"), F.array_join("violations", "; "), F.to_json(F.struct("*")),
                                 F.current_timestamp())
    topics.write_dead_letters(broken, store.errors, name)


def start_live_signals(messages: DataFrame, store: Store, checkpoint: str, topic: str = S.RAW_CANDLE_TOPIC,
                       trigger: Mapping[str, object] | None = None) -> list[StreamingQuery]:
    """Runs all strategies over the candles of ``topic``; a second query puts messages that
    break the candle contract with the dead letters. Started again with the same folders,
    both go on from their checkpoints."""
    checked = contracts.check(messages.filter(F.col("topic") == topic).select("msg_offset", "value"), contracts.CANDLE)
    trigger = trigger or {"processingTime": "10 seconds"}

    def start(rows: DataFrame, name: str, write) -> StreamingQuery:
        return rows.writeStream.option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}").trigger(**trigger).foreachBatch(
            named_batches(write)).start()

    def reject(rows: DataFrame, name: str) -> None:
        topics.write_dead_letters(topics.dead_letters(rows, F.array_join("violations", "; "), F.col("value"),
                                                      F.current_timestamp()), store.errors, name)

    return [start(bars_with_earlier(checked.filter("valid")), "signals", lambda rows, name: publish_signals(rows, store, name)),
            start(checked.filter("not valid"), "rejected", reject)]


def read_live_signals(spark: SparkSession, store: Store) -> DataFrame:
    """All signals that were published, from every batch."""
    return spark.read.schema(SIGNALS).parquet(store.table("live_signals")).drop(BATCH)
