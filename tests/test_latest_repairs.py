"""Cases that once gave wrong rows or stopped with an error."""

from datetime import datetime

import pytest

from marketlake.operators import contracts, quality

TRADE = ('{"trade_id": "t", "order_id": "o", "symbol": "A", "timestamp": "2026-03-02T14:00:00Z", "side": "BUY", '
         '"quantity": 1, "price": 2%s}')


@pytest.mark.parametrize("text, label", [
    (TRADE % "" + "] junk", "malformed"), (TRADE % "" + "} junk", "malformed"), (TRADE % "" + "], [1", "malformed"),
    (TRADE % "" + ', "x": 1', "malformed"), (TRADE % "" + " ]", "malformed"), (TRADE % "" + "  ", None),
    (TRADE % ', "tags": [1]', "unknown_key:tags")])
def test_nothing_may_follow_a_json_object(spark, text, label):
    found = contracts.check(spark.createDataFrame([(text,)], "value string"), contracts.TRADE).first()["violations"]
    assert found == ([label] if label else [])


def test_bars_off_the_grid_do_not_hide_missing_ones(spark):
    rows = [("A", "1m", "yahoo_finance", datetime(2026, 3, 2, 10, m, s)) for m, s in ((0, 0), (0, 30), (1, 30))]
    bars = spark.createDataFrame(rows, "symbol string, interval string, source string, timestamp timestamp")
    assert [r["timestamp"] for r in quality.missing_bars(bars).collect()] == [datetime(2026, 3, 2, 10, 1)]
