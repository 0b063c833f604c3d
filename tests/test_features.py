from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from marketlake.operators import features as feats

T0 = datetime(2026, 1, 1)


def bars(spark, rows, symbol="TEST", interval="1m"):
    """rows: (open, high, low, close, volume) per bar, one minute apart."""
    data = [(symbol, interval, T0 + timedelta(minutes=i), *map(float, r)) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "symbol string, interval string, timestamp timestamp, "
                                       "open double, high double, low double, close double, volume double")


def closes(spark, values):
    return bars(spark, [(v, v, v, v, 1.0) for v in values])


def last(df, col):
    return df.orderBy(F.col("timestamp").desc()).first()[col]


def uptrend(spark, n=30, symbol="TEST"):
    return bars(spark, [(100 + i, 101 + i, 99 + i, 100.5 + i, 1000) for i in range(n)], symbol)


def test_ema_fixtures(spark):
    f = feats.per_bar_features(closes(spark, range(1, 11)))
    from marketlake.functions import folds
    arr = spark.createDataFrame([([float(x) for x in range(1, 11)],)], "p array<double>")
    assert arr.select(folds.ema(F.col("p"), F.size("p"), 3)).first()[0] == pytest.approx(9.001953125, abs=1e-12)
    assert last(feats.per_bar_features(closes(spark, [1, 2])), "ema_9") is None
    assert last(feats.per_bar_features(closes(spark, [42] * 21)), "ema_21") == pytest.approx(42.0)
    assert f.count() == 10


def test_rsi_fixtures(spark):
    seq = [44.34, 44.09, 44.15, 43.61, 44.33, 44.83, 45.10, 45.42, 45.84, 46.08, 45.89, 46.03,
           45.61, 46.28, 46.28]
    assert last(feats.per_bar_features(closes(spark, seq)), "rsi_14") == pytest.approx(70.4641, abs=1e-3)
    assert last(feats.per_bar_features(closes(spark, seq + [46.50])), "rsi_14") == pytest.approx(71.870170, abs=1e-5)
    assert last(feats.per_bar_features(closes(spark, range(1, 31))), "rsi_14") == pytest.approx(100.0)
    assert last(feats.per_bar_features(closes(spark, range(30, 0, -1))), "rsi_14") == pytest.approx(0.0)
    assert last(feats.per_bar_features(closes(spark, [5] * 20)), "rsi_14") == pytest.approx(100.0)
    assert last(feats.per_bar_features(closes(spark, range(14))), "rsi_14") is None


def test_atr_fixtures(spark):
    from marketlake.functions import folds
    # period 1 over three bars: the true ranges are 4 and 2.5; Wilder with period 1 keeps the last.
    arr = spark.createDataFrame([([4.0, 2.5],)], "r array<double>")
    assert arr.select(folds.wilder(F.col("r"), F.size("r"), 1)).first()[0] == pytest.approx(2.5)
    up20 = uptrend(spark, 20)
    assert last(feats.per_bar_features(up20), "atr_14") == pytest.approx(2.0)
    assert last(feats.per_bar_features(uptrend(spark, 10)), "atr_14") is None


def test_relative_volume_and_vwap(spark):
    def vol(vs):
        return bars(spark, [(1, 1, 1, 1, v) for v in vs])

    assert last(feats.per_bar_features(vol([100] * 20 + [300])), "relative_volume") == pytest.approx(3.0)
    assert last(feats.per_bar_features(vol([100] * 21)), "relative_volume") == pytest.approx(1.0)
    assert last(feats.per_bar_features(vol([0] * 5 + [10])), "relative_volume") is None
    two = bars(spark, [(9, 10, 8, 9, 100), (11, 12, 10, 11, 300)])
    assert last(feats.per_bar_features(two), "vwap") == pytest.approx(10.5)


def test_uptrend_snapshot_values(spark):
    f = feats.per_bar_features(uptrend(spark)).orderBy(F.col("timestamp").desc()).first()
    expected = {
        "return_1": 0.007782101167, "return_5": 0.040160642570, "log_return_1": 0.007751976804,
        "candle_body": 0.5, "upper_wick": 0.5, "lower_wick": 1.0, "ema_9": 125.506189700196,
        "ema_21": 120.130394086313, "rsi_14": 100.0, "atr_14": 2.0, "rolling_std_10": 0.000187020032,
        "relative_volume": 1.0, "vwap": 114.666666666667,
    }
    for name, value in expected.items():
        assert f[name] == pytest.approx(value, abs=1e-9), name


def test_first_bar_is_null_and_window_is_bounded(spark):
    f = feats.per_bar_features(uptrend(spark, 130)).orderBy("timestamp").collect()
    assert all(f[0][c] is None for c in ("return_1", "candle_body", "vwap"))
    # A later bar never alters earlier features.
    g = feats.per_bar_features(uptrend(spark, 60)).orderBy("timestamp").collect()
    for a, b in zip(f[:60], g):
        assert a["ema_21"] == b["ema_21"] and a["vwap"] == b["vwap"]


def test_zero_close_guards(spark):
    f = feats.per_bar_features(closes(spark, [1, 0, 2, 3, 4, 5, 6])).orderBy("timestamp").collect()
    assert f[2]["return_1"] == 0.0 and f[2]["log_return_1"] == 0.0
    assert f[1]["log_return_1"] is None
    assert f[6]["return_5"] is None
    assert f[5]["rolling_std_10"] is None


def test_context_asof_no_lookahead(spark):
    own = uptrend(spark, 5, "AAA")
    spy = bars(spark, [(1, 1, 1, c, 1) for c in (100, 110, 121)], "SPY")
    out = feats.context_asof_features(own.unionByName(spy)).filter("symbol = 'AAA'").orderBy("timestamp").collect()
    assert out[0]["context_spy_return_1"] is None
    assert out[1]["context_spy_return_1"] == pytest.approx(0.1)
    assert out[4]["context_spy_return_1"] == pytest.approx(0.1)
    assert out[4]["context_qqq_return_1"] is None


def test_market_context_and_snapshot(spark):
    data = uptrend(spark, 30, "TEST").unionByName(uptrend(spark, 30, "SPY")).unionByName(uptrend(spark, 30, "QQQ"))
    ctx = feats.market_context(data)
    names = {r["feature_name"] for r in ctx.collect()}
    assert names == {"context_spy_return_1", "context_qqq_return_1"}
    snap = feats.feature_snapshot(data.filter("symbol = 'TEST'"), ctx, datetime(2026, 1, 2))
    got = {r["feature_name"]: r["feature_value"] for r in snap.collect()}
    assert len(got) == 15 and got["rsi_14"] == pytest.approx(100.0)
    none = feats.feature_snapshot(uptrend(spark, 1), feats.market_context(uptrend(spark, 1)), datetime(2026, 1, 2))
    assert none.count() == 0
