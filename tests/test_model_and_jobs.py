from datetime import datetime, timedelta

from pyspark.sql import functions as F

from marketlake import schemas as S
from marketlake.operators import model, versions
from marketlake.sinks import tables as table_sink


def test_direction_model_learns_a_planted_signal(spark):
    # Made-up bars: the next bar goes up exactly when return_1 is positive.
    rows, t0 = [], datetime(2026, 3, 2, 14, 0)
    for i in range(400):
        rows.append(("AAA", "1m", t0 + timedelta(minutes=i), 1.0 if (i * 7919) % 13 < 6 else -1.0))
    feats = spark.createDataFrame(rows, "symbol string, interval string, timestamp timestamp, return_1 double")
    for n in S.ALL_FEATURES:
        if n != "return_1":
            feats = feats.withColumn(n, F.lit(None).cast("double"))
    labels = feats.select("symbol", "interval", "timestamp", (F.col("return_1") > 0).cast("double").alias("up"))
    scored = model.train_and_score(feats, labels)
    acc = model.holdout_accuracy(scored).first()
    assert acc["bars"] > 50 and acc["accuracy"] > 0.95
    assert scored.count() == 400


def test_upsert_and_compaction_round_trip(spark, scratch):
    t = datetime(2026, 3, 2, 14, 0)
    row = ("A20260302140000", "A", "1m", t, 1.0, 2.0, 0.5, 1.5, 10.0, S.OFFICIAL, t, None)
    newer = row[:10] + (t + timedelta(minutes=1), None)
    df = spark.createDataFrame([row], S.CANDLE)
    path = f"{scratch}/candles"
    table_sink.upsert_candles(df, path)
    table_sink.upsert_candles(df, path)
    assert table_sink.read_visible_candles(spark, path).count() == 1
    table_sink.upsert_candles(spark.createDataFrame([newer], S.CANDLE), path)
    compacted = table_sink.compact(spark, path, f"{scratch}/compacted")
    assert compacted.count() == 1 and compacted.first()["created_at"] == newer[10]
    again = table_sink.compact(spark, f"{scratch}/compacted", f"{scratch}/compacted2")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, compacted.collect()))
    assert table_sink.read_table(spark, path, S.CANDLE).count() == 3
    assert versions.visible_candles(compacted).count() == 1
