"""Technical features per bar of every candle series.

A series is one (symbol, interval) of preferred candles ordered by bar time;
the previous bar is the previous row (gaps are not filled). At each bar the
loaded bars are the up to ``lookback`` (50) rows ending at it, so one window
pass gives, at every bar, the value a snapshot job would compute at that bar,
and the newest row is the snapshot itself.

All frames share one partitioning and ordering, so the whole feature set costs
a single shuffle and sort. A series has at most one bar per interval step, so
its size is bounded by its time span whatever the symbol's tick volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake import schemas as S
from marketlake.functions import folds

LOOKBACK = 50


def _series_window():
    return Window.partitionBy("symbol", "interval").orderBy("timestamp")


def per_bar_features(bars: DataFrame, lookback: int = LOOKBACK, keep: Sequence[str] = ()) -> DataFrame:
    """The thirteen bar features at every bar, plus ``n``, the loaded bar count, and the
    bar's own ``keep`` columns (prices or volume)."""
    w = _series_window()
    frame = w.rowsBetween(-(lookback - 1), 0)
    c, o, h, lo, v = (F.col(x) for x in ("close", "open", "high", "low", "volume"))
    c1 = F.lag("close").over(w)
    staged = bars.select(
        "symbol", "interval", "timestamp", "open", "high", "low", "close", "volume",
        c1.alias("c1"), F.lag("close", 5).over(w).alias("c5"),
        F.count(F.lit(1)).over(frame).alias("n"),
        F.collect_list("close").over(frame).alias("closes"),
        F.avg("volume").over(w.rowsBetween(-20, -1)).alias("mean_prev_volume"),
        F.sum((h + lo + c) / 3 * v).over(frame).alias("pv"),
        F.sum("volume").over(frame).alias("vol_sum"),
    )
    c1 = F.col("c1")
    staged = staged.select(
        "*",
        F.when(c1.isNotNull(), F.greatest(h - lo, F.abs(h - c1), F.abs(lo - c1))).alias("tr"),
        F.try_divide(c - c1, c1).alias("ret"),
        (c1 == 0).alias("zero_prev"),
        F.when(c1.isNotNull(), F.greatest(c - c1, F.lit(0.0))).alias("up"),
        F.when(c1.isNotNull(), F.greatest(c1 - c, F.lit(0.0))).alias("down"),
    )
    staged = staged.select(
        "*",
        F.collect_list("tr").over(w.rowsBetween(-(lookback - 2), 0)).alias("ranges"),
        F.collect_list("up").over(w.rowsBetween(-(lookback - 2), 0)).alias("ups"),
        F.collect_list("down").over(w.rowsBetween(-(lookback - 2), 0)).alias("downs"),
        F.stddev_pop("ret").over(w.rowsBetween(-9, 0)).alias("std_ret"),
        F.max(F.col("zero_prev").cast("int")).over(w.rowsBetween(-9, 0)).alias("zero_in_std"),
    )
    n = F.col("n")
    ok = n >= 2
    c5 = F.col("c5")
    feats = {
        "return_1": F.when(c1 == 0, F.lit(0.0)).otherwise((c - c1) / c1),
        "return_5": F.when((n >= 6) & (c5 != 0), (c - c5) / c5),
        "log_return_1": F.when(c1 <= 0, F.lit(0.0)).when(c > 0, F.log(c / c1)),
        "candle_body": F.abs(c - o),
        "upper_wick": h - F.greatest(o, c),
        "lower_wick": F.least(o, c) - lo,
        "ema_9": folds.ema(F.col("closes"), n, 9),
        "ema_21": folds.ema(F.col("closes"), n, 21),
        "rsi_14": folds.rsi_from_moves(F.col("ups"), F.col("downs"), n, 14),
        "atr_14": folds.atr(F.col("ranges"), n, 14),
        "rolling_std_10": F.when(F.coalesce(F.col("zero_in_std"), F.lit(0)) == 0, F.col("std_ret")),
        "relative_volume": F.when(F.col("mean_prev_volume") > 0, v / F.col("mean_prev_volume")),
        "vwap": F.when(F.col("vol_sum") > 0, F.col("pv") / F.col("vol_sum")),
    }
    return staged.select(
        "symbol", "interval", "timestamp", *keep, "n",
        *[F.when(ok, expr).cast("double").alias(name) for name, expr in feats.items()],
    )


def context_returns(bars: DataFrame, symbols: Sequence[str] = S.CONTEXT_SYMBOLS) -> DataFrame:
    """One-bar returns of the context symbols' own series, where defined
    (not the first bar, previous close > 0)."""
    ctx = bars.filter(F.col("symbol").isin(*symbols))
    c1 = F.lag("close").over(_series_window())
    return (ctx.select("symbol", "interval", "timestamp", "close", c1.alias("c1"))
            .filter(F.col("c1") > 0)
            .select("symbol", "interval", "timestamp",
                    ((F.col("close") - F.col("c1")) / F.col("c1")).alias("ret")))


def context_feature_name(symbol: str) -> str:
    return f"context_{symbol.lower()}_return_1"


def context_asof(bars: DataFrame, symbols: Sequence[str] = S.CONTEXT_SYMBOLS) -> DataFrame:
    """Per bar, the latest context return known at its time (timestamp <= bar time).

    The as-of lookup runs on the distinct (interval, timestamp) keys, whose
    number is bounded by the time span, not by the symbol count: keys and
    context returns are unioned and the last non-null value carried forward,
    then the result is joined back on the equi-key. The carry runs in two
    levels, within each (interval, UTC day) and then across days from a table
    of each day's last values, so no single task holds a whole interval's history.
    """
    rets = context_returns(bars, symbols)
    names = [context_feature_name(s) for s in symbols]
    ctx_rows = rets.select(
        "interval", "timestamp", F.lit(0).alias("is_key"),
        *[F.when(F.col("symbol") == s, F.col("ret")).alias(nm) for s, nm in zip(symbols, names)])
    keys = bars.select("interval", "timestamp").distinct().select(
        "interval", "timestamp", F.lit(1).alias("is_key"),
        *[F.lit(None).cast("double").alias(nm) for nm in names])
    rows = ctx_rows.unionByName(keys).withColumn("day", F.to_date("timestamp"))
    within = (Window.partitionBy("interval", "day").orderBy("timestamp", "is_key")
              .rowsBetween(Window.unboundedPreceding, 0))
    carried = rows.select("interval", "day", "timestamp", "is_key",
                          *[F.last(nm, ignorenulls=True).over(within).alias(nm) for nm in names])
    day_last = carried.groupBy("interval", "day").agg(
        *[F.max_by(nm, F.when(F.col(nm).isNotNull(), F.col("timestamp"))).alias(nm) for nm in names])
    before = (Window.partitionBy("interval").orderBy("day")
              .rowsBetween(Window.unboundedPreceding, -1))
    prior = day_last.select("interval", "day",
                            *[F.last(nm, ignorenulls=True).over(before).alias(f"prior_{nm}") for nm in names])
    out = carried.filter(F.col("is_key") == 1).join(prior, ["interval", "day"], "left")
    return out.select("interval", "timestamp",
                      *[F.coalesce(F.col(nm), F.col(f"prior_{nm}")).alias(nm) for nm in names])


def context_asof_features(bars: DataFrame, lookback: int = LOOKBACK,
                          symbols: Sequence[str] = S.CONTEXT_SYMBOLS) -> DataFrame:
    """Per bar of every series: context returns known at its time; null where n < 2."""
    names = [context_feature_name(s) for s in symbols]
    n = F.count(F.lit(1)).over(_series_window().rowsBetween(-(lookback - 1), 0))
    counted = bars.select("symbol", "interval", "timestamp", n.alias("n"))
    joined = counted.join(context_asof(bars, symbols), ["interval", "timestamp"], "left")
    return joined.select("symbol", "interval", "timestamp",
                         *[F.when(F.col("n") >= 2, F.col(nm)).alias(nm) for nm in names])


def market_context(bars: DataFrame, symbols: Sequence[str] = S.CONTEXT_SYMBOLS) -> DataFrame:
    """Per (interval, context feature): the newest one-bar return of each context
    symbol's series, from its two newest bars; no row with fewer than two bars
    or a previous close <= 0."""
    ctx = bars.filter(F.col("symbol").isin(*symbols))
    rank = F.row_number().over(Window.partitionBy("symbol", "interval").orderBy(F.col("timestamp").desc()))
    two = ctx.withColumn("r", rank).filter(F.col("r") <= 2)
    last = two.groupBy("symbol", "interval").agg(
        F.count(F.lit(1)).alias("k"),
        F.max(F.struct("timestamp", "close")).alias("cur"),
        F.min(F.struct("timestamp", "close")).alias("prev"))
    name = F.concat(F.lit("context_"), F.lower(F.col("symbol")), F.lit("_return_1"))
    return (last.filter((F.col("k") == 2) & (F.col("prev.close") > 0))
            .select("interval", name.alias("feature_name"), F.col("cur.timestamp").alias("timestamp"),
                    ((F.col("cur.close") - F.col("prev.close")) / F.col("prev.close")).alias("feature_value")))


def to_long(wide: DataFrame, names: Sequence[str]) -> DataFrame:
    """Long rows (feature_name, feature_value) for the non-null features of each bar."""
    long = wide.unpivot([c for c in wide.columns if c not in names], list(names),
                        "feature_name", "feature_value")
    return long.filter(F.col("feature_value").isNotNull())


def feature_history(bars: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Every feature at every bar with n >= 2, in long format."""
    wide = per_bar_features(bars, lookback).drop("n")
    ctx = context_asof_features(bars, lookback)
    joined = wide.join(ctx, ["symbol", "interval", "timestamp"], "left")
    return to_long(joined, list(S.ALL_FEATURES)).select(
        "symbol", "interval", "timestamp", "feature_name", "feature_value")


def feature_snapshot(bars: DataFrame, context: DataFrame, computed_at,
                     lookback: int = LOOKBACK) -> DataFrame:
    """Feature rows at each series' newest bar from its newest ``lookback`` bars,
    with the market context of its interval attached; null features omitted."""
    newest = F.row_number().over(Window.partitionBy("symbol", "interval").orderBy(F.col("timestamp").desc()))
    recent = bars.withColumn("__r", newest).filter(F.col("__r") <= lookback).drop("__r")
    feats = per_bar_features(recent, lookback)
    last = F.row_number().over(Window.partitionBy("symbol", "interval").orderBy(F.col("timestamp").desc()))
    snap = feats.withColumn("__r", last).filter((F.col("__r") == 1) & (F.col("n") >= 2)).drop("__r", "n")
    own = to_long(snap, list(S.BAR_FEATURES))
    ctx = snap.select("symbol", "interval", "timestamp").join(
        context.select("interval", "feature_name", "feature_value"), "interval")
    rows = own.select("symbol", "timestamp", "interval", "feature_name", "feature_value").unionByName(
        ctx.select("symbol", "timestamp", "interval", "feature_name", "feature_value"))
    return rows.withColumn("computed_at", F.lit(computed_at).cast("timestamp"))


def feature_vector(log: DataFrame) -> DataFrame:
    """Per series: its newest bar and a name-to-value map of the features stored
    there, each from its newest computation (ties: greatest value, NaN highest)."""
    newest = log.groupBy("symbol", "interval").agg(F.max("timestamp").alias("timestamp"))
    at_newest = log.join(newest, ["symbol", "interval", "timestamp"], "left_semi")
    best = (at_newest.groupBy("symbol", "interval", "timestamp", "feature_name")
            .agg(F.max(F.struct("computed_at", "feature_value")).alias("b")))
    return (best.groupBy("symbol", "interval", "timestamp")
            .agg(F.map_from_entries(F.collect_list(
                F.struct("feature_name", F.col("b.feature_value")))).alias("features")))


def feature_matrix(log: DataFrame, names: Sequence[str] = S.ALL_FEATURES) -> DataFrame:
    """One wide row per (symbol, interval, timestamp) of the feature table,
    one column per known feature from its newest computation."""
    aggs = [F.max(F.when(F.col("feature_name") == nm, F.struct("computed_at", "feature_value"))).alias(nm)
            for nm in names]
    wide = log.groupBy("symbol", "interval", "timestamp").agg(
        F.max("computed_at").alias("computed_at"), *aggs)
    return wide.select("symbol", "interval", "timestamp", "computed_at",
                       *[F.col(f"{nm}.feature_value").alias(nm) for nm in names])


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9,
         lookback: int = LOOKBACK) -> DataFrame:
    """MACD line (EMA fast - EMA slow of the loaded closes), its signal line (EMA
    of the MACD values over the loaded bars that have one) and the histogram."""
    w = _series_window()
    frame = w.rowsBetween(-(lookback - 1), 0)
    staged = bars.select("symbol", "interval", "timestamp",
                         F.count(F.lit(1)).over(frame).alias("n"),
                         F.collect_list("close").over(frame).alias("closes"))
    line = folds.ema(F.col("closes"), F.col("n"), fast) - folds.ema(F.col("closes"), F.col("n"), slow)
    staged = staged.select("symbol", "interval", "timestamp", "n", line.alias("macd"))
    lines = F.collect_list("macd").over(frame)
    staged = staged.select("*", lines.alias("lines"))
    sig = folds.ema(F.col("lines"), F.size("lines"), signal)
    return staged.select("symbol", "interval", "timestamp", "macd",
                         F.when(F.col("macd").isNotNull(), sig).alias("signal"),
                         (F.col("macd") - F.when(F.col("macd").isNotNull(), sig)).alias("histogram"))
