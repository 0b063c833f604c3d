"""Portfolios, backtests, signal outcomes and order checks against brute-force versions."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from marketlake.functions.time import duration_micros
from marketlake.operators import backtest as bt
from marketlake.operators import orders, positions, signals

T0 = datetime(2026, 3, 2, 14, 0)
BARS = "symbol string, interval string, timestamp timestamp, open double, high double, low double, close double, volume double"
TRADES = "msg_offset long, symbol string, timestamp timestamp, side string, quantity double, price double, commission double"


def some_bars(rng, symbol="AAA", n=120, step=7, gap=0.0):
    rows, price = [], 100.0
    for i in range(n):
        price = max(1.0, price + rng.choice([-3, -1, 0, 0, 1, 3]))
        if rng.random() >= gap:
            rows.append((symbol, "1m", T0 + timedelta(minutes=step * i), price + 0.25, price + 1, price - 1, price, 10.0))
    return rows


def test_profit_and_value_add_up_to_the_cash(spark):
    rng = random.Random(5)
    trades = [(i, s, T0 + timedelta(hours=5 * i), rng.choice(["BUY", "SELL"]), rng.choice([0.1, 0.2, 1.0, 3.0, 10.0]),
               float(rng.randint(90, 110)), rng.choice([None, 0.5])) for s in ("AAA", "BBB") for i in range(60)]
    bars = some_bars(rng, n=150, step=600, gap=0.5)  # the other symbol has none
    out = positions.portfolio_history(spark.createDataFrame(trades, TRADES), spark.createDataFrame(bars, BARS)).orderBy("day").collect()
    realized = {"AAA": 0.0, "BBB": 0.0}
    days = {s: [] for s in realized}
    for r in out:
        realized[r.symbol] += r.realized_pnl
        days[r.symbol].append(r.day)
        done = [t for t in trades if t[1] == r.symbol and t[2].date() <= r.day]
        cash = sum((1 if side == "SELL" else -1) * q * p for _, _, _, side, q, p, _ in done)
        held = sum((1 if side == "BUY" else -1) * q for _, _, _, side, q, _, _ in done)
        closes = [b[6] for b in bars if b[0] == r.symbol and b[2].date() <= r.day]
        assert r.quantity == pytest.approx(held, abs=1e-9)
        assert r.commission == sum(t[6] or 0 for t in done if t[2].date() == r.day)
        if closes:
            assert r.close == closes[-1] and r.exposure == pytest.approx(abs(held) * closes[-1], abs=1e-9)
            assert realized[r.symbol] + r.unrealized_pnl == pytest.approx(cash + held * closes[-1], abs=1e-6)
        else:
            assert r.close is None and r.unrealized_pnl is None and r.exposure is None
    for s in days:
        wanted = {t[2].date() for t in trades if t[1] == s} | {b[2].date() for b in bars if b[0] == s}
        assert days[s] == sorted(d for d in wanted if d >= T0.date())


def test_trades_too_large_for_exact_sums_are_left_out(spark):
    trades = spark.createDataFrame([(1, "A", T0, "BUY", 1e19, 1.0, None), (2, "A", T0, "BUY", 2.0, 5.0, None)], TRADES)
    [row] = positions.running_positions(trades).collect()
    assert (row.quantity, row.average_entry_price) == (2.0, 5.0)


def replay(signals, bars, slippage, commission):
    """Holdings of one series and strategy, bar by bar."""
    out, held, wanted = [], None, None
    by_time = {t: s for t, s in signals}
    for _, _, at, open_, _, _, _, _ in bars:
        if wanted and (held is None or held[0] != wanted):
            price = open_ * (1 + (slippage if wanted == "BUY" else -slippage))
            if held:
                out.append((*held, at, price, True))
            held = (wanted, at, price)
        wanted = by_time.get(at)
    if held:
        out.append((*held, bars[-1][2], bars[-1][6], False))
    rows = []
    for side, t1, p1, t2, p2, closed in out:
        fees = commission * (p1 + (p2 if closed else 0))
        rows.append(("LONG" if side == "BUY" else "SHORT", t1, p1, t2, p2, closed, (p2 - p1) * (1 if side == "BUY" else -1) - fees))
    return rows


@pytest.mark.parametrize("slippage, commission", [(0.0, 0.0), (0.01, 0.002)])
def test_backtest_equals_a_replay_bar_by_bar(spark, slippage, commission):
    rng = random.Random(8)
    bars = some_bars(rng, gap=0.1)
    fired = [(b[2], rng.choice(["BUY", "SELL"])) for b in bars if rng.random() < 0.4] + [(bars[-1][2], "BUY")]
    fired = list(dict(fired).items())
    found = spark.createDataFrame([("AAA", "1m", "s", *f) for f in fired],
                                  "symbol string, interval string, strategy string, timestamp timestamp, signal string")
    columns = "direction", "entry_time", "entry_price", "exit_time", "exit_price", "closed", "profit"
    whole = bt.backtest(found, spark.createDataFrame(bars, BARS), slippage, commission).orderBy("entry_time").select(*columns).collect()
    wanted = replay(fired, bars, slippage, commission)
    assert [tuple(r)[:6] for r in whole] == [w[:6] for w in wanted]
    assert [r.profit for r in whole] == pytest.approx([w[6] for w in wanted])
    assert bt.holdings_report(bt.backtest(found, spark.createDataFrame(bars, BARS))).first()["holdings"] == len(whole)
    # later bars change no closed holding
    early = bt.backtest(found.filter(found.timestamp <= bars[60][2]), spark.createDataFrame(bars[:61], BARS), slippage, commission)
    assert {tuple(r) for r in early.filter("closed").select(*columns).collect()} <= {tuple(r) for r in whole}


def test_a_touch_is_no_crossing(spark):
    flat = [100.0] * 30
    closes = [c + i for i, c in enumerate(flat)] + [129.0] * 400  # the averages meet, then the price rises again
    closes += [130.0 + i for i in range(20)]
    rows = [("A", "1m", T0 + timedelta(minutes=i), c, c, c, c, 1.0) for i, c in enumerate(closes)]
    assert signals.ema_crossover(spark.createDataFrame(rows, BARS)).count() == 0


def test_outcomes_equal_a_search_through_the_bars(spark):
    rng = random.Random(2)
    bars = some_bars(rng, n=200, step=43, gap=0.3) + [("ZERO", "1m", T0, 0.0, 1.0, 0.0, 1.0, 1.0)]
    periods = {None: None, "": None, "PT30M": 1800, "P1DT2H": 93600, "PT1.5H": 5400, "P1W": None, "P1M": None, "PT": None, "P": None,
               "PT90S": 90, "PT0S": 0, "P99999999999999D": 1e12, "-PT1H": None, "PT1.5H30M": None}
    rows = []
    for i in range(150):
        at = T0 + timedelta(minutes=rng.randint(-500, 43 * 210))
        rows.append((f"e{i}", rng.choice(["AAA", "AAA", "ZERO", "NONE"]), at, "s", rng.choice(["BUY", "SELL"]), 0.5, rng.choice(list(periods))))
    table = spark.createDataFrame(rows, "event_id string, symbol string, timestamp timestamp, strategy string, signal string, "
                                        "confidence double, expected_holding_period string")
    found = {r.event_id: r for r in bt.signal_outcomes(table, spark.createDataFrame(bars, BARS)).collect()}
    assert len(found) == len(rows)
    for event, symbol, at, _, side, _, period in rows:
        first = lambda t: next((b for b in bars if b[0] == symbol and b[2] >= t), None)
        entry = first(at)
        seconds = periods[period]
        late = seconds is not None and seconds > 1e10
        left = first(entry[2] + timedelta(seconds=seconds)) if entry and seconds is not None and not late else None
        outcome = (left[3] - entry[3]) / entry[3] * (1 if side == "BUY" else -1) if left and entry[3] else None
        r = found[event]
        assert (r.entry_price, r.exit_price) == (entry and entry[3], left and left[3]), (event, period)
        assert r.outcome == (outcome if outcome is None else pytest.approx(outcome)), (event, period)


def test_durations(spark):
    texts = ["P1D", "PT1H", "PT1M", "PT1,5S", "P1DT1H1M1S", "1D", "P1Y", "PT1S1M", "P0.5D"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(duration_micros(F.col("t")).alias("d")).collect()
    assert [r.d and r.d / 1e6 for r in found] == [86400, 3600, 60, 1.5, 90061, None, None, None, 43200]


ORDERS = ("msg_offset long, order_id string, symbol string, side string, quantity double, status string, order_type string, "
          "limit_price double")
FILLS = "order_id string, symbol string, side string, quantity double, price double"


def test_each_issue_of_an_order(spark):
    placed = [
        (1, "fine", "A", "BUY", 0.3, "FILLED", "LIMIT", 10.0), (2, "over", "A", "BUY", 1.0, "FILLED", "MARKET", None),
        (3, "under", "A", "SELL", 5.0, "FILLED", "MARKET", 99.0), (4, "rejected", "A", "BUY", 5.0, "REJECTED", "MARKET", None),
        (5, "dear", "A", "BUY", 5.0, "PENDING", "LIMIT", 10.0), (6, "cheap", "A", "SELL", 5.0, "PENDING", "LIMIT", 10.0),
        (7, "other", "A", "BUY", 5.0, "PENDING", "MARKET", None), (8, "idle", "A", "BUY", 5.0, "PENDING", "MARKET", None),
        (9, "twice", "A", "BUY", 5.0, "PENDING", "MARKET", None), (10, "twice", "B", "BUY", 5.0, "CANCELLED", "MARKET", None),
        (11, "huge", "A", "BUY", 3e19, "PENDING", "MARKET", None)]
    filled = [("fine", "A", "BUY", 0.1, 10.0), ("fine", "A", "BUY", 0.2, 7.0), ("over", "A", "BUY", 2.0, 1.0),
              ("under", "A", "SELL", 4.0, 1.0), ("rejected", "A", "BUY", 1.0, 1.0), ("dear", "A", "BUY", 1.0, 10.5),
              ("dear", "A", "BUY", 1.0, 9.0), ("cheap", "A", "SELL", 1.0, 9.0), ("other", "B", "BUY", 1.0, 1.0),
              ("other", "A", "SELL", 1.0, 1.0), ("lost", "A", "BUY", 0.0, 1.0), ("huge", "A", "BUY", 2e20, 1.0)]
    found = {r.order_id: r for r in orders.reconcile_orders(spark.createDataFrame(placed, ORDERS),
                                                            spark.createDataFrame(filled, FILLS)).collect()}
    assert {k: r.issues for k, r in found.items()} == {
        "fine": [], "over": ["overfilled"], "under": ["underfilled"], "rejected": ["rejected"], "dear": ["past_limit"],
        "cheap": ["past_limit"], "other": ["mismatch"], "idle": [], "twice": [], "lost": ["no_order"], "huge": ["overfilled"]}
    fine, lost, twice = found["fine"], found["lost"], found["twice"]
    assert (fine.fills, fine.filled_quantity, fine.average_fill_price) == (2, 0.3, pytest.approx(8.0))
    assert (lost.symbol, lost.fills, lost.filled_quantity, lost.average_fill_price) == (None, 1, 0.0, None)
    assert (twice.symbol, twice.status, twice.fills, twice.filled_quantity) == ("B", "CANCELLED", 0, 0.0)
