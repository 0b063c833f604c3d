"""Jobs that write: archive, candle sink, reconciliation re-runs, vendor candles, features."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from marketlake import schemas as S
from marketlake.plans import jobs
from marketlake.sinks import tables as table_sink
from marketlake.sources import tables


def test_archive_ticks_batch(spark, data_root, scratch):
    store = jobs.Store(scratch)
    msgs = tables.tick_messages(spark, os.path.join(data_root, "sf0.001"))
    counts = jobs.archive_ticks_batch(msgs, store, at=datetime(2026, 3, 3))
    assert counts["stored"] + counts["rejected"] == msgs.count()
    lake = spark.read.parquet(os.path.join(store.lake, "raw", "ticks"))
    assert lake.count() == counts["stored"]
    assert spark.read.parquet(store.errors).count() == counts["rejected"]
    assert table_sink.read_table(spark, store.table("ticks"), S.TICK).count() == counts["stored"]


def test_sink_candles_routes_and_upserts(spark, data_root, scratch):
    store = jobs.Store(scratch)
    msgs = tables.candle_messages(spark, os.path.join(data_root, "sf0.001"))
    first = jobs.sink_candles_batch(msgs, store)
    jobs.sink_candles_batch(msgs, store)
    assert first["written"] + first["rejected"] == msgs.count()
    visible = table_sink.read_visible_candles(spark, store.table("candles"))
    keys = visible.select(*S.CANDLE_KEY).distinct().count()
    assert visible.count() == keys
    zones = {p for p in os.listdir(store.lake)}
    assert zones <= {"raw", "calculated", "reconciled"} and "calculated" in zones


def test_reconcile_rerun_keeps_one_row_per_key(spark, data_root, scratch):
    store = jobs.Store(scratch)
    log = tables.candle_log(spark, os.path.join(data_root, "sf0.001"))
    table_sink.upsert_candles(log, store.table("candles"))
    start, end = datetime(2026, 3, 2, 14, 0), datetime(2026, 3, 2, 15, 0)
    a = jobs.reconcile_job(spark, store, start, end, datetime(2026, 3, 3, 0, 0))
    b = jobs.reconcile_job(spark, store, start, end, datetime(2026, 3, 3, 0, 5))
    assert a["matched"] + a["corrected"] + a["raw_only"] + a["calculated_only"] > 0
    assert (a["coverage"] is None) or 0 <= a["coverage"] <= 1
    assert b["raw_only"] == a["raw_only"]
    visible = table_sink.read_visible_candles(spark, store.table("candles"))
    rec = visible.filter(F.col("source") == S.RECONCILED)
    assert rec.count() == rec.select("symbol", "interval", "timestamp").distinct().count()


def test_vendor_ticks_job(spark, data_root, scratch):
    store = jobs.Store(scratch)
    quotes = tables.vendor_quotes(spark, os.path.join(data_root, "sf0.001"))
    counts = jobs.ingest_vendor_ticks_job(quotes, store)
    assert counts["published"] + counts["rejected"] == quotes.filter("price IS NOT NULL").count()
    published = spark.read.parquet(store.topics)
    assert published.count() == counts["published"]
    assert published.filter(F.col("value").contains('"bid":null')).count() > 0


def test_lake_round_trip_keeps_labels_and_rows(spark, scratch):
    from marketlake.sinks import lake

    t = datetime(2026, 3, 2, 14, 0)
    ticks = spark.createDataFrame(
        [("A20260302140000", "A", t, t, 1.0, None, None, None, "yahoo_finance"),
         ("A20260302140000", "A", t, t, 1.0, None, None, None, "yahoo_finance"),
         ("20260302140000", "", t, t, 2.0, 5.0, None, None, "yahoo_finance")], S.TICK)
    lake.write_ticks(ticks, scratch)
    back = lake.read_ticks(spark, scratch)
    assert back.count() == 3
    assert {r["symbol"] for r in back.collect()} == {"A", "UNKNOWN"}
    assert {r["month"] for r in back.collect()} == {"03"}
    day = datetime(2026, 3, 2)
    candle = spark.createDataFrame(
        [("A20260302000000", "A", "1d", day, 1.0, 2.0, 0.5, 1.5, 9.0, S.RECONCILED, t, "matched")], S.CANDLE)
    lake.write_candles(candle, scratch)
    got = lake.read_candles(spark, scratch, "reconciled").collect()
    assert len(got) == 1 and got[0]["interval"] == "1d" and got[0]["source"] == S.RECONCILED
    assert got[0]["reconciliation_status"] == "matched" and got[0]["close"] == 1.5


def test_store_valid_signals(spark, data_root, scratch):
    from marketlake.operators import contracts

    store = jobs.Store(scratch)
    msgs = tables.trading_messages(spark, os.path.join(data_root, "sf0.01")).filter(F.col("topic") == S.SIGNAL_TOPIC)
    counts = jobs.store_valid(contracts.check(msgs, contracts.SIGNAL), contracts.SIGNAL, store, "signals")
    stored = spark.read.parquet(store.table("signals"))
    assert stored.count() == counts["stored"] and counts["rejected"] > 0
    assert stored.filter(F.col("features").isNull() | F.col("created_at").isNull()).count() == 0
    assert spark.read.parquet(store.errors).count() == counts["rejected"]


def test_published_candles_parse_back(spark, small_dir):
    from marketlake.functions.time import parse_time
    from marketlake.plans import candle_store

    published = candle_store.publish_candles_keyed(spark, small_dir)
    schema = ", ".join(f"{f.name} {'string' if f.dataType.typeName() == 'timestamp' else f.dataType.simpleString()}"
                       for f in S.CANDLE.fields)
    back = published.select("topic", "key", F.from_json("value", schema).alias("c")).select("topic", "key", "c.*")
    back = back.withColumn("timestamp", parse_time(F.col("timestamp"))).withColumn(
        "created_at", parse_time(F.col("created_at")))
    visible = candle_store.current_candles(spark, small_dir)
    assert back.select(*S.CANDLE_COLUMNS).exceptAll(visible).count() == 0
    assert visible.exceptAll(back.select(*S.CANDLE_COLUMNS)).count() == 0
    assert back.filter(F.col("key") != F.col("symbol")).count() == 0
    assert published.filter(F.col("value").contains('"reconciliation_status":null')).count() > 0
    topics = {r["topic"] for r in published.select("topic").distinct().collect()}
    assert topics == {S.RAW_CANDLE_TOPIC, S.CALCULATED_CANDLE_TOPIC, S.RECONCILED_CANDLE_TOPIC}
