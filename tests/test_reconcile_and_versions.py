from datetime import datetime

from pyspark.sql import functions as F

from marketlake import schemas as S
from marketlake.functions.time import parse_time, utc_iso
from marketlake.operators import series, versions

TS = datetime(2026, 8, 22, 15, 30)
RUN = datetime(2026, 8, 22, 16, 0)


def candle(event_id, source, o=41.0, h=44.5, lo=40.25, c=43.0, v=800.0, created=TS, ts=TS,
           symbol="ZED", status=None):
    return (event_id, symbol, "1m", ts, o, h, lo, c, v, source, created, status)


def frame(spark, rows):
    return spark.createDataFrame(rows, S.CANDLE)


def test_times_and_keys(spark):
    df = spark.createDataFrame([("2026-08-22T15:30:00",), ("2026-08-22T17:30:00+02:00",),
                                ("2026-08-22 15:30:00",), ("2026-08-22T15:30:00.000Z",), ("nope",)], "s string")
    got = [r[0] for r in df.select(utc_iso(parse_time(F.col("s")))).collect()]
    assert got == ["2026-08-22T15:30:00Z"] * 4 + [None]
    frac = spark.createDataFrame([("2026-08-22T15:30:00.25Z",)], "s string")
    assert frac.select(utc_iso(parse_time(F.col("s")))).first()[0] == "2026-08-22T15:30:00.250000Z"


def test_visible_version_is_newest_and_idempotent(spark):
    later = datetime(2026, 8, 22, 15, 40)
    rows = [candle("a", S.OFFICIAL), candle("a", S.OFFICIAL, c=101.0, created=later), candle("a", S.OFFICIAL)]
    vis = versions.visible_candles(frame(spark, rows)).collect()
    assert len(vis) == 1 and vis[0]["close"] == 101.0
    twice = versions.visible_candles(frame(spark, rows + rows)).collect()
    assert [r.asDict() for r in twice] == [r.asDict() for r in vis]
    tie = versions.visible_candles(frame(spark, [candle("a", S.OFFICIAL, c=1.0), candle("a", S.OFFICIAL, c=2.0)]))
    assert tie.first()["close"] == 2.0


def test_prefer_source_never_mixes(spark):
    rows = [candle("r1", S.OFFICIAL, symbol="AAA"), candle("c1", S.RECONCILED, symbol="AAA"),
            candle("r2", S.OFFICIAL, symbol="BBB"), candle("x", S.CALCULATED, symbol="CCC")]
    out = {r["symbol"]: (r["source"], r["used_fallback"]) for r in series.prefer_source(frame(spark, rows)).collect()}
    assert out == {"AAA": (S.RECONCILED, False), "BBB": (S.OFFICIAL, True)}


def test_window_end_is_exclusive(spark):
    rows = [candle("a", S.OFFICIAL, ts=datetime(2026, 8, 22, 15, m)) for m in (29, 30, 31)]
    got = series.in_window(frame(spark, rows), datetime(2026, 8, 22, 15, 29), datetime(2026, 8, 22, 15, 31))
    assert got.count() == 2
