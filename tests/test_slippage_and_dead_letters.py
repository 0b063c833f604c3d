"""Trade costs against a brute-force version, and the mending of rejected messages."""

import json
import random
from datetime import datetime, timedelta

import pytest

from marketlake.operators.slippage import slippage_report, trade_slippage
from marketlake.plans.jobs import Store
from marketlake.plans.recovery import mended_messages, recover_dead_letters_job

T0 = datetime(2026, 3, 2, 14, 0)


def test_trade_costs_use_the_last_tick_of_any_age(spark):
    rng = random.Random(3)
    at = lambda: T0 + timedelta(minutes=rng.choice([0, 1, 2, 59, 60, 61, 500, 3000, 3001]))
    ticks = [(i, rng.choice("AB"), at(), float(rng.randint(0, 9))) for i in range(40)]
    orders = [(f"o{i}", at() - timedelta(minutes=rng.choice([0, 5000]))) for i in range(20)]
    trades = [(f"t{i}", f"o{rng.randrange(25)}", rng.choice("ABC"), at(), rng.choice(["BUY", "SELL"]), 1.0, 5.0) for i in range(60)]
    got = trade_slippage(
        spark.createDataFrame(trades, "trade_id string, order_id string, symbol string, timestamp timestamp, side string, "
                                      "quantity double, price double"),
        spark.createDataFrame(orders, "order_id string, timestamp timestamp"),
        spark.createDataFrame(ticks, "msg_offset long, symbol string, timestamp timestamp, price double"))
    rows = {r.trade_id: r for r in got.collect()}
    assert len(rows) == got.count() == len(trades)

    def price(symbol, time):
        known = [(t, i, p) for i, s, t, p in ticks if s == symbol and p > 0 and time and t <= time]
        return max(known)[2] if known else None

    for trade_id, order_id, symbol, time, side, _, paid in trades:
        r, sign = rows[trade_id], -1 if side == "SELL" else 1
        for base, cost, when in (("market_price", "slippage", time), ("order_price", "shortfall", dict(orders).get(order_id))):
            wanted = price(symbol, when)
            assert r[base] == wanted
            assert r[cost] == (None if wanted is None else pytest.approx(sign * (paid - wanted) / wanted))
    assert {r.symbol for r in slippage_report(got).collect()} == {"A", "B", "C"}


# Trades made up for the test, each broken in one way.
GOOD = {"trade_id": "t", "order_id": "o", "symbol": "ABC", "timestamp": "2026-03-02T14:00:00Z", "side": "BUY",
        "quantity": 2, "price": 1.5, "commission": 0.1}
CASES = [
    (GOOD, None),  # valid, so no dead letter
    (GOOD | {"note": {"a": [1]}}, GOOD),
    (GOOD | {"price": "1.5", "quantity": "2e0"}, GOOD),
    (GOOD | {"symbol": "  aBc "}, GOOD),
    (GOOD | {"price": " 1.5"}, ["type:price"]),
    (GOOD | {"price": "01.5", "x": 1}, ["type:price"]),
    (GOOD | {"symbol": 'a"b\\'}, ["pattern:symbol"]),
    (GOOD | {"price": float("nan")}, ["range:price"]),
    ({k: v for k, v in GOOD.items() if k != "price"}, ["missing:price"]),
    (GOOD | {"trade_id": 'quote " and \n'} | {"y": None}, GOOD | {"trade_id": 'quote " and \n'}),
    ("no object", ["malformed"]),
]


def messages(spark):
    rows = [(i, "market.trades", json.dumps(value)) for i, (value, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "msg_offset long, topic string, value string")


def test_only_the_form_of_a_message_is_mended(spark):
    sent = messages(spark)
    got = {r.msg_offset: r for r in mended_messages(sent).collect()}
    assert sorted(got) == list(range(1, len(CASES)))
    for i, (value, wanted) in list(enumerate(CASES))[1:]:
        if isinstance(wanted, dict):
            assert got[i].recovered and got[i].violations == [] and json.loads(got[i].value) == wanted
        else:
            assert not got[i].recovered and got[i].violations == wanted and got[i].value == json.dumps(value)


def test_a_repeated_recovery_publishes_nothing_twice(spark, scratch):
    store = Store(scratch)
    for _ in range(2):
        [counts] = recover_dead_letters_job(messages(spark), store, "first", T0).collect()
        assert (counts.topic, counts.recovered, counts.remaining) == ("market.trades", 4, 6)
    published = spark.read.parquet(f"{store.topics}/recovered").collect()
    assert [(r.topic, r.key) for r in published] == [("market.trades", "ABC")] * 4
    assert spark.read.parquet(store.errors).count() == 6
