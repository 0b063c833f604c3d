"""Queries whose output is not fixed by SQL, checked against brute-force Python versions."""

import math
from datetime import datetime, timedelta

import pytest

from marketlake.operators import features as feats
from marketlake.operators import positions, signals

T0 = datetime(2026, 3, 2, 14, 0)


def bars(spark, closes, symbol="AAA"):
    rows = [(symbol, "1m", T0 + timedelta(minutes=i), c, c + 0.5, c - 0.5, c, 100.0) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, interval string, timestamp timestamp, open double, "
                                       "high double, low double, close double, volume double")


def ema(values, period):
    if len(values) < period:
        return None
    k, e = 2 / (period + 1), values[0]
    for x in values[1:]:
        e = (x - e) * k + e
    return e


def epoch_step(pos, q, price, cost, qty):
    """One trade of the brute-force fold: adding to a position adds to its cost, reducing it
    takes away cost in proportion, and turning it opens a new one."""
    new = pos + q
    if new == 0:
        return new, (0.0, 0.0)
    if pos == 0 or (pos > 0) != (new > 0):
        return new, (price * abs(new), abs(new))
    if (q > 0) == (pos > 0):
        return new, (cost + price * abs(q), abs(new))
    return new, (cost * new / pos, abs(new))


def test_positions_match_a_brute_force_fold(spark):
    # Made-up trades: add, add, reduce, flip short, back to flat, open long again.
    trades = [("BUY", 10, 100.0), ("BUY", 10, 110.0), ("SELL", 5, 120.0), ("SELL", 20, 90.0), ("BUY", 5, 95.0),
              ("BUY", 4, 80.0)]
    rows = [(i, "AAA", T0 + timedelta(minutes=i), side, float(q), p) for i, (side, q, p) in enumerate(trades)]
    df = spark.createDataFrame(rows, "msg_offset long, symbol string, timestamp timestamp, side string, "
                                     "quantity double, price double")
    got = [(r["quantity"], r["average_entry_price"]) for r in
           positions.running_positions(df).orderBy("msg_offset").collect()]
    pos, expected = 0.0, []
    cost = qty = 0.0
    for side, q, p in trades:
        q = q if side == "BUY" else -q
        pos, (cost, qty) = epoch_step(pos, q, p, cost, qty)
        expected.append((pos, cost / qty if pos != 0 else None))
    assert len(got) == len(expected)
    for (gq, ga), (eq, ea) in zip(got, expected):
        assert gq == eq
        assert (ga is None and ea is None) or ga == pytest.approx(ea)


def test_macd_matches_python(spark):
    closes = [100 + 10 * math.sin(i / 5) + i * 0.1 for i in range(80)]
    out = feats.macd(bars(spark, closes)).orderBy("timestamp").collect()
    for end in (30, 45, 79):
        loaded = closes[max(0, end - 49): end + 1]
        line = ema(loaded, 12) - ema(loaded, 26)
        lines = []
        for j in range(max(0, end - 49), end + 1):
            lj = closes[max(0, j - 49): j + 1]
            if len(lj) >= 26:
                lines.append(ema(lj, 12) - ema(lj, 26))
        assert out[end]["macd"] == pytest.approx(line, abs=1e-9)
        want = ema(lines, 9)
        assert (out[end]["signal"] is None and want is None) or out[end]["signal"] == pytest.approx(want, abs=1e-9)


def test_ema_crossover_signals_match_python(spark):
    closes = [100 + 10 * math.sin(i / 6) for i in range(120)]
    got = signals.ema_crossover(bars(spark, closes)).orderBy("timestamp").collect()
    diffs = []
    for end in range(len(closes)):
        loaded = closes[max(0, end - 49): end + 1]
        a, b = ema(loaded, 9), ema(loaded, 21)
        diffs.append(None if a is None or b is None else a - b)
    want = []
    for i in range(1, len(diffs)):
        p, d = diffs[i - 1], diffs[i]
        if p is not None and d is not None and ((p <= 0 < d) or (p >= 0 > d)):
            want.append((T0 + timedelta(minutes=i), "BUY" if d > 0 else "SELL"))
    assert [(r["timestamp"], r["signal"]) for r in got] == want
    assert want and all(r["valid"] for r in got)


def test_breakout_and_reversion_signals_are_valid_signals(spark):
    closes = [100.0] * 25 + [110.0] + [100.0] * 5 + [80.0]
    got = signals.breakout(bars(spark, closes)).orderBy("timestamp").collect()
    assert [r["signal"] for r in got] == ["BUY", "SELL"]
    assert all(r["valid"] and 0 <= r["confidence"] <= 1 for r in got)
    bad = signals.breakout(bars(spark, closes, symbol="bad sym")).collect()
    assert bad and not any(r["valid"] for r in bad)
    assert all("pattern:symbol" in r["violations"] for r in bad)
    rev = signals.vwap_reversion(bars(spark, [100.0 + (i % 3) for i in range(40)] + [130.0])).collect()
    assert rev and rev[-1]["signal"] == "SELL"


def test_positions_across_days_match_single_pass(spark):
    import random

    rng = random.Random(7)
    rows, pos = [], 0
    for i in range(300):
        side = "BUY" if (pos <= 0 and rng.random() < 0.7) or (pos > 0 and rng.random() < 0.4) else "SELL"
        q = float(rng.randint(1, 20))
        pos += q if side == "BUY" else -q
        rows.append((i, "AAA", T0 + timedelta(hours=7 * i), side, q, float(rng.randint(90, 110))))
    df = spark.createDataFrame(rows, "msg_offset long, symbol string, timestamp timestamp, side string, "
                                     "quantity double, price double")
    got = positions.running_positions(df).orderBy("msg_offset").collect()
    p, cost, qty = 0.0, 0.0, 0.0
    for (_, _, _, side, q, price), r in zip(rows, got):
        q = q if side == "BUY" else -q
        p, (cost, qty) = epoch_step(p, q, price, cost, qty)
        avg = cost / qty if p != 0 else None
        assert r["quantity"] == p
        assert (r["average_entry_price"] is None and avg is None) or r["average_entry_price"] == pytest.approx(avg)
