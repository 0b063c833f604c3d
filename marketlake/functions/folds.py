"""Recursive indicators as folds over an ordered array of recent values.

EMA, Wilder RSI and ATR are recursions, not window aggregates. Each bar's
window collects its loaded values (at most the lookback, 50 by default) in
time order, and ``aggregate`` folds them inside the JVM; no Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ema(values: Column, n: Column, period: int) -> Column:
    """EMA seeded with the oldest value, then e = (x - e) * k + e, k = 2 / (period + 1).
    Null when fewer than ``period`` values are loaded."""
    k = F.lit(2.0 / (period + 1))
    rest = F.slice(values, 2, F.greatest(n - 1, F.lit(0)))
    folded = F.aggregate(rest, F.element_at(values, 1).cast("double"),
                         lambda e, x: (x - e) * k + e)
    return F.when(n >= period, folded)


def wilder(values: Column, count: Column, period: int) -> Column:
    """Mean of the first ``period`` values, then a = (a * (period - 1) + x) / period."""
    p = F.lit(float(period))
    seed = F.aggregate(F.slice(values, 1, period), F.lit(0.0), lambda acc, x: acc + x) / p
    rest = F.slice(values, period + 1, F.greatest(count - period, F.lit(0)))
    return F.aggregate(rest, seed, lambda a, x: (a * (p - 1) + x) / p)


def rsi(closes: Column, n: Column, period: int = 14) -> Column:
    """Wilder RSI of the loaded closes: 100 - 100 / (1 + gain / loss), 100 whenever
    the average loss is 0 (even when flat). Null when fewer than period + 1 closes."""
    m = F.greatest(n - 1, F.lit(0))
    deltas = F.zip_with(F.slice(closes, 2, m), F.slice(closes, 1, m), lambda a, b: a - b)
    gains = F.transform(deltas, lambda d: F.greatest(d, F.lit(0.0)))
    losses = F.transform(deltas, lambda d: F.greatest(-d, F.lit(0.0)))
    gain = wilder(gains, m, period)
    loss = wilder(losses, m, period)
    value = F.when(loss == 0, F.lit(100.0)).otherwise(F.lit(100.0) - F.lit(100.0) / (1 + gain / loss))
    return F.when(n >= period + 1, value)


def rsi_from_moves(gains: Column, losses: Column, n: Column, period: int = 14) -> Column:
    """Wilder RSI from the loaded bars' up and down moves (one fewer than the loaded
    closes), already split per bar. Same result as ``rsi`` without rebuilding the
    moves from the closes at every bar."""
    m = F.size(gains)
    gain = wilder(gains, m, period)
    loss = wilder(losses, m, period)
    value = F.when(loss == 0, F.lit(100.0)).otherwise(F.lit(100.0) - F.lit(100.0) / (1 + gain / loss))
    return F.when(n >= period + 1, value)


def atr(ranges: Column, n: Column, period: int = 14) -> Column:
    """Wilder ATR of the loaded true ranges (one fewer than the loaded bars).
    Null when fewer than period + 1 bars are loaded."""
    return F.when(n >= period + 1, wilder(ranges, F.size(ranges), period))
