"""Streaming candle job: watermark, late ticks, append mode and restart.

Scenario: one symbol, 1-minute windows, 10-second watermark, one message file
per micro-batch.
"""

import json
import os
import time
from types import SimpleNamespace
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from marketlake.plans import streams
from marketlake.streaming import candle_stream

BATCHES = [
    [("00:00:30", 2), ("00:00:05", 1), ("00:00:30", 2)],
    [("00:00:55", 3)],
    [("00:00:10", 9)],
    [("00:02:00", 4)],
    [("00:02:01", 5)],
    [("00:00:20", 99)],
    [("00:10:00", 6)],
]
DAY = "2026-03-02T"


def messages(batches):
    rows, offset = [], 0
    for b, ticks in enumerate(batches):
        for t, price in ticks:
            value = json.dumps({"event_id": "X", "symbol": "X", "timestamp": DAY + t + "Z",
                                "ingestion_timestamp": DAY + t + "Z", "price": float(price), "volume": 1.0,
                                "source": "yahoo_finance"})
            rows.append((offset, "market.ticks", 0, "X", value, datetime(2026, 3, 2, 1, b)))
            offset += 1
    return rows


def write_batches(spark, folder, batches):
    rows = messages(batches)
    per = {}
    for r in rows:
        per.setdefault(r[5], []).append(r)
    for i, (_, rs) in enumerate(sorted(per.items())):
        spark.createDataFrame(rs, candle_stream.MESSAGE_ENVELOPE).coalesce(1).write.mode("append").parquet(folder)


def test_structured_stream_equals_batch_rules(spark, scratch):
    src = os.path.join(scratch, "in")
    write_batches(spark, src, BATCHES)
    stream = candle_stream.tick_source(spark, path=src, max_per_trigger=1)
    out = os.path.join(scratch, "out")
    drops = candle_stream.LateDrops()
    spark.streams.addListener(drops)
    q = candle_stream.start_candle_streams(stream, out, os.path.join(scratch, "ckpt"), ["1m"],
                                           trigger={"availableNow": True})[0]
    q.awaitTermination(120)
    got = spark.read.parquet(os.path.join(out, "interval=1m"))
    rows = {r["timestamp"].strftime("%H:%M"): (r["open"], r["high"], r["low"], r["close"]) for r in got.collect()}
    assert rows == {"00:00": (1, 9, 1, 3), "00:02": (4, 5, 4, 5)}
    for _ in range(50):  # events arrive a little later
        if drops.by_query.get(str(q.id)):
            break
        time.sleep(0.2)
    spark.streams.removeListener(drops)
    assert drops.by_query[str(q.id)] == 1


def test_late_drops_add_up_over_many_batches():
    drops = candle_stream.LateDrops()
    for _ in range(250):
        operator = SimpleNamespace(numRowsDroppedByWatermark=2)
        drops.onQueryProgress(SimpleNamespace(progress=SimpleNamespace(id="q", stateOperators=[operator])))
    assert drops.by_query == {"q": 500}


def test_a_restarted_job_emits_what_one_run_does(spark, scratch):
    spark.createDataFrame(messages(BATCHES), candle_stream.MESSAGE_ENVELOPE).write.parquet(
        os.path.join(scratch, "tick_messages.parquet"))
    whole, halves = (sorted(map(str, query(spark, scratch).collect()))
                     for query in (streams.stream_candles, streams.restart_candle_stream))
    assert len(whole) == 3 and halves == whole


def test_structured_stream_restart_from_checkpoint(spark, scratch):
    src = os.path.join(scratch, "in")
    out = os.path.join(scratch, "out")
    ckpt = os.path.join(scratch, "ckpt")
    write_batches(spark, src, BATCHES[:3])
    stream = candle_stream.tick_source(spark, path=src, max_per_trigger=1)
    q = candle_stream.start_candle_streams(stream, out, ckpt, ["1m"], trigger={"availableNow": True})[0]
    q.awaitTermination(120)
    extra = messages(BATCHES)[5:]
    by_batch = {}
    for r in extra:
        by_batch.setdefault(r[5], []).append(r)
    for _, rs in sorted(by_batch.items()):
        spark.createDataFrame(rs, candle_stream.MESSAGE_ENVELOPE).coalesce(1).write.mode("append").parquet(src)
    stream = candle_stream.tick_source(spark, path=src, max_per_trigger=1)
    q = candle_stream.start_candle_streams(stream, out, ckpt, ["1m"], trigger={"availableNow": True})[0]
    q.awaitTermination(120)
    got = spark.read.parquet(os.path.join(out, "interval=1m"))
    rows = sorted((r["timestamp"].strftime("%H:%M"), r["open"], r["high"], r["low"], r["close"]) for r in got.collect())
    assert rows == [("00:00", 1, 9, 1, 3), ("00:02", 4, 5, 4, 5)]


def test_a_retried_batch_adds_no_row_twice(spark, scratch, monkeypatch):
    from marketlake import schemas as S
    from marketlake.plans import jobs

    src, store = os.path.join(scratch, "in"), jobs.Store(os.path.join(scratch, "store"))
    write_batches(spark, src, BATCHES)

    def archive():
        stream = candle_stream.message_source(spark, path=src)
        return jobs.run_tick_archive(spark, stream, store, os.path.join(scratch, "ckpt"), processing_time="0 seconds")

    def broken(*args):
        raise OSError("made up for the test: the lake can't be written")

    with monkeypatch.context() as patch:  # the tick table is written before the lake
        patch.setattr(jobs.lake, "write_ticks", broken)
        with pytest.raises(StreamingQueryException):
            archive().awaitTermination(60)
    stored = lambda: jobs.table_sink.read_table(spark, store.table("ticks"), S.TICK).count()
    assert stored() == 9
    query = archive()
    query.processAllAvailable()
    query.stop()
    assert (stored(), jobs.lake.read_ticks(spark, store.lake).count()) == (9, 9)
