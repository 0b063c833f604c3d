"""Filling gaps, catching up and rebuilding the candle store, with small made-up inputs."""

import contextlib
import io
import json
from datetime import datetime, timedelta

from marketlake import schemas as S
from marketlake.operators import recovery
from marketlake.plans import jobs, recovery as plans
from marketlake.sinks import tables as table_sink

T0 = datetime(2026, 3, 2, 14, 0)
LATER = T0 + timedelta(days=1)
BARS = "symbol string, interval string, ts timestamp, Open double, High double, Low double, Close double, Volume double, fetched_at timestamp"


def at(minute):
    return T0 + timedelta(minutes=minute)


def bar(minute, close=1.0, symbol="A", fetched=T0 + timedelta(hours=2)):
    return symbol, "1m", at(minute), 1.0, 2.0, 0.5, close, 5.0, fetched


def candle(minute, symbol="A", source=S.OFFICIAL):
    return f"{symbol}{minute}", symbol, "1m", at(minute), 1.0, 2.0, 0.5, 1.0, 5.0, source, T0, None


def store_with(spark, root, rows):
    store = jobs.Store(root)
    table_sink.upsert_candles(spark.createDataFrame(rows, S.CANDLE), store.table("candles"))
    return store


def test_gaps_are_filled_once(spark, scratch):
    store = store_with(spark, scratch, [candle(0), candle(6), candle(1, source=S.CALCULATED), candle(0, "B"), candle(2, "B")])
    bars = spark.createDataFrame([bar(1), bar(2, 7.0, fetched=T0), bar(2, 8.0), bar(2, 9.0, fetched=LATER + timedelta(1)),
                                  bar(3, None), bar(4, float("nan")), bar(1, 3.0, "B")], BARS)
    first = plans.repair_gaps_job(spark, store, bars, LATER, " a,")
    assert first == {"filled": 2, "invalid": 2, "unavailable": 1}
    visible = {(r.symbol, r.timestamp, r.source): r for r in table_sink.read_visible_candles(spark, store.table("candles")).collect()}
    assert visible["A", at(2), S.OFFICIAL].close == 8.0
    assert visible["A", at(1), S.RECONCILED].reconciliation_status == S.MATCHED
    assert visible["A", at(2), S.RECONCILED].reconciliation_status == S.RAW_ONLY
    assert ("B", at(1), S.OFFICIAL) not in visible
    assert spark.read.parquet(store.errors).count() == 2
    assert plans.repair_gaps_job(spark, store, bars, LATER, "A") == {"invalid": 2, "unavailable": 1}


def test_catching_up_starts_at_the_newest_stored_bar(spark, scratch):
    store = store_with(spark, scratch, [candle(0), candle(3), candle(9, source=S.CALCULATED)])
    bars = spark.createDataFrame([bar(m) for m in (1, 3, 4, 5)] + [bar(0, symbol="NEW"), bar(1, symbol="OTHER"), bar(2000)], BARS)
    symbols = spark.createDataFrame([("A",), ("NEW",), ("NONE",)], "symbol string")
    report = plans.catch_up_job(spark, store, bars, symbols, LATER, ["1m"])
    assert {tuple(r) for r in report.collect()} == {("A", "1m", 3), ("NEW", "1m", 1), ("NONE", "1m", 0)}
    log = table_sink.read_table(spark, store.table("candles"), S.CANDLE)
    again = recovery.catch_up(log, bars, symbols, ["1m"], LATER)
    assert {(r.symbol, r.timestamp) for r in again.collect()} == {("A", at(5)), ("NEW", at(0))}


def tick(offset, seconds, price, spelled="Z", **more):
    t = (T0 + timedelta(seconds=seconds)).isoformat() + spelled
    return offset, json.dumps({"event_id": "e", "symbol": "A", "timestamp": t, "ingestion_timestamp": t, "price": price, "source": "s",
                               "volume": 1.0} | more)


def test_a_rebuild_can_be_repeated_and_counts_once_listed(spark, scratch):
    rows = [tick(1, 1, 1.0), tick(2, 30, 2.0), tick(3, 40, 0.5), tick(4, 59, 1.0), tick(5, 65, 9.0), tick(6, 66, -1.0), (7, "{broken")]
    repeats = [tick(8, 1, 1.0, "+00:00"), tick(9, 30, 2.0, bid=None)]
    bars = spark.createDataFrame([bar(0)[:7] + (4.0, T0), bar(2), bar(3, None)], BARS)
    store = jobs.Store(scratch)
    results = []
    for messages in (rows, rows + repeats):
        ticks = spark.createDataFrame(messages, "msg_offset long, value string")
        counts = plans.rebuild_job(spark, ticks, bars, store, "first", LATER)
        assert counts == {"matched": 1, "corrected": 0, "raw_only": 1, "calculated_only": 2, "missing": 0, "coverage": 0.5}
        target = plans.newest_rebuild(spark, store)
        results.append(sorted(map(str, table_sink.read_table(spark, target.table("candles"), S.CANDLE).collect())))
        assert spark.read.parquet(target.errors).count() == 3
    assert results[0] == results[1]
