"""Signals of a candle stream against the strategies over the same candles in batch."""

import json
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from marketlake import schemas as S
from marketlake.operators.signals import every_strategy
from marketlake.plans.jobs import Store
from marketlake.streaming import candle_stream, signal_stream

T0 = datetime(2026, 3, 2, 14, 0)
KEY = "symbol", "interval", "timestamp", "strategy", "signal", "price"


def topic(rng, n=260):
    """Made-up candle messages with repeats, revisions, latecomers and broken records, and those that count."""
    messages, counted, newest, price = [], [], {}, {"AAA": 100.0, "BB": 50.0}
    for i in range(n):
        symbol = rng.choice(list(price))
        price[symbol] = max(1.0, price[symbol] + rng.choice([-2, -1, 0, 1, 2, 9 if i % 50 == 0 else 0]))
        c = price[symbol]
        at = T0 + timedelta(minutes=i - rng.choice([0, 0, 0, 0, 5]))
        value = {"event_id": f"{symbol}-{i}", "symbol": symbol, "interval": "1m", "timestamp": at.isoformat() + "Z", "open": c, "high": c + 1,
                 "low": c - 1, "close": c, "volume": 10.0, "source": S.OFFICIAL, "created_at": T0.isoformat() + "Z"}
        texts = [json.dumps(value)] * rng.choice([1, 1, 2])
        if i % 40 == 7:
            texts.append("{broken")
        if at > newest.get(symbol, datetime.min):
            newest[symbol] = at
            counted.append((symbol, "1m", at, c, c + 1, c - 1, c, 10.0))
        messages += [(S.RAW_CANDLE_TOPIC, text) for text in texts] + [(S.CALCULATED_CANDLE_TOPIC, texts[0])]
    return [(i, name, 0, None, text, T0) for i, (name, text) in enumerate(messages)], counted


def test_any_cut_and_a_restart_give_the_signals_of_a_batch_run(spark, scratch):
    messages, counted = topic(random.Random(4))
    bars = spark.createDataFrame(counted, "symbol string, interval string, timestamp timestamp, open double, high double, "
                                          "low double, close double, volume double")
    wanted = sorted(tuple(r) for r in every_strategy(bars).filter("valid").select(*KEY).collect())
    assert {w[3] for w in wanted} == {"ema_crossover", "breakout", "vwap_reversion"}
    whole, half = len(messages), 2 * len(messages) // 3
    for run, cuts in (("one", [0, whole]), ("several", [0, 90, half, whole])):
        store = Store(f"{scratch}/{run}")
        for a, b in zip(cuts, cuts[1:]):  # each part arrives after the queries have stopped
            spark.createDataFrame(messages[a:b], candle_stream.MESSAGE_ENVELOPE).coalesce(1).write.mode("append").parquet(f"{scratch}/{run}-in")
            for query in signal_stream.start_live_signals(candle_stream.message_source(spark, f"{scratch}/{run}-in"), store,
                                                          f"{scratch}/{run}-at", trigger={"availableNow": True}):
                query.awaitTermination()
        assert sorted(tuple(r) for r in signal_stream.read_live_signals(spark, store).select(*KEY).collect()) == wanted
        sent = spark.read.parquet(store.topics)
        assert sent.count() == len(wanted) and sent.filter("key = get_json_object(value, '$.symbol')").count() == len(wanted)
        assert spark.read.parquet(store.errors).filter(F.col("original") == "{broken").count() == 7


def test_a_new_checkpoint_keeps_old_output(spark, scratch):
    bars = spark.createDataFrame([("A", T0, 1.0)], "symbol string, timestamp timestamp, close double")
    bars.write.parquet(f"{scratch}/in")
    for checkpoint in "ab":
        stream = spark.readStream.schema(bars.schema).parquet(f"{scratch}/in")
        candle_stream.start_candles(stream, "1m", f"{scratch}/out", f"{scratch}/{checkpoint}", {"availableNow": True}).awaitTermination()
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/out").count() == 2
