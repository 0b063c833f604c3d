"""Plan shapes that keep the queries scalable: one shuffle where one suffices,
columns pruned at the scan, and payloads parsed once."""

import contextlib
import io
import re

from marketlake.plans import candle_store, features, ingest


def plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def operators(text):
    return text.split("\n\n")[0]


def test_features_share_one_series_exchange(spark, small_dir):
    text = operators(plan(features.bar_returns(spark, small_dir)))
    assert text.count("Exchange") == 2
    assert text.count("Sort (") + text.count("+- Sort") >= 1
    assert "BroadcastHashJoin" not in text


def test_payload_is_parsed_once(spark, small_dir):
    for df in (ingest.archive_ticks(spark, small_dir), candle_store.replay_candles(spark, small_dir)):
        text = plan(df)
        assert text.count("from_json") == 1, text.count("from_json")


def test_window_filter_reaches_the_scan(spark, small_dir):
    text = plan(candle_store.candles_in_window(spark, small_dir))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(timestamp,.*LessThan\(timestamp,", text)
