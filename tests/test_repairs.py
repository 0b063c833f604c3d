"""Edge cases of stored candles, vendor times, trades and table writers."""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from marketlake import schemas as S
from marketlake.functions.time import from_epoch_millis_text
from marketlake.operators import positions
from marketlake.plans import candle_store
from marketlake.sinks import tables

DAY = datetime(2031, 2, 3)


def candle(minute, source, symbol="ZED"):
    ts = DAY + timedelta(minutes=minute)
    return f"{symbol}{minute}", symbol, "1m", ts, 5.0, 6.0, 4.0, 5.5, 90.0, source, ts, None


def test_one_bound_of_a_window_is_enough(spark, scratch):
    spark.createDataFrame([candle(m, S.OFFICIAL) for m in range(6)], S.CANDLE).write.parquet(f"{scratch}/candle_log.parquet")
    count = lambda **bounds: candle_store.candles_in_window(spark, scratch, **bounds).count()
    cut = DAY + timedelta(minutes=2)
    assert (count(start=cut), count(end=cut), count()) == (4, 2, 6)


def test_epoch_text_out_of_range_is_null(spark):
    df = spark.createDataFrame([("99999999999999999999",), ("1000",), ("soon",)], "t string")
    got = [r[0] for r in df.select(F.unix_millis(from_epoch_millis_text(F.col("t")))).collect()]
    assert got == [None, 1000, None]


def test_fractional_trades_close_a_position(spark):
    trades = [("ZED", DAY + timedelta(minutes=i), i, side, q, 10.0)
              for i, (side, q) in enumerate([("BUY", 0.1), ("BUY", 0.2), ("SELL", 0.3)])]
    df = spark.createDataFrame(trades, "symbol string, timestamp timestamp, msg_offset long, side string, quantity double, price double")
    last = positions.running_positions(df).orderBy(F.desc("msg_offset")).first()
    assert (last["quantity"], last["average_entry_price"]) == (0.0, None)


def test_a_large_month_becomes_several_sorted_files(spark, scratch):
    rows = spark.range(4000).select(F.format_string("S%02d", F.col("id") % 40).alias("symbol"), F.lit("1m").alias("interval"),
                                    (F.lit(DAY) + F.make_dt_interval(mins=F.col("id").cast("int"))).alias("timestamp"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else small test files are merged
    try:
        tables.upsert_candles(rows, f"{scratch}/t")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    files = spark.read.parquet(f"{scratch}/t").groupBy(F.input_file_name()).agg(F.min("symbol").alias("a"), F.max("symbol").alias("b"))
    spans = sorted((r.a, r.b) for r in files.collect())
    assert len(spans) > 3 and all(x[1] <= y[0] for x, y in zip(spans, spans[1:]))
