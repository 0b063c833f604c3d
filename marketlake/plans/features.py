"""Feature queries: per-bar series, snapshots and the stored feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake import schemas as S
from marketlake.operators import features as feats
from marketlake.operators import series
from marketlake.plans import clock
from marketlake.session import cut_lineage
from marketlake.sources import tables

KEY = ["symbol", "interval", "timestamp"]


def preferred_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preferred candles of every series (reconciled if any, else official)."""
    return series.prefer_source(tables.candle_log(spark, data_dir))


def _per_bar(spark, data_dir, names):
    return feats.per_bar_features(preferred_bars(spark, data_dir)).select(*KEY, *names)


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-bar, five-bar and log returns of the close at every bar of every series."""
    return _per_bar(spark, data_dir, ["return_1", "return_5", "log_return_1"])


def bar_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candle body and upper and lower wicks at every bar of every series."""
    return _per_bar(spark, data_dir, ["candle_body", "upper_wick", "lower_wick"])


def ema_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """EMA 9 and EMA 21 of the close over the loaded 50 bars, at every bar."""
    return _per_bar(spark, data_dir, ["ema_9", "ema_21"])


def rsi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wilder RSI 14 of the close over the loaded 50 bars, at every bar."""
    return _per_bar(spark, data_dir, ["rsi_14"])


def atr_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wilder ATR 14 over the loaded 50 bars, at every bar."""
    return _per_bar(spark, data_dir, ["atr_14"])


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population standard deviation of the last ten one-bar returns, at every bar."""
    return _per_bar(spark, data_dir, ["rolling_std_10"])


def relative_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume over the mean of up to 20 preceding loaded bars, at every bar."""
    return _per_bar(spark, data_dir, ["relative_volume"])


def vwap_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted typical price over the loaded 50 bars (no session reset), at every bar."""
    return _per_bar(spark, data_dir, ["vwap"])


def macd_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD line, signal line and histogram from EMA folds over the loaded bars, at every bar."""
    return feats.macd(preferred_bars(spark, data_dir))


def market_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest one-bar return of each market-context symbol per interval."""
    return feats.market_context(preferred_bars(spark, data_dir))


def context_asof_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Context-symbol returns known at each bar's time (as-of, no look-ahead)."""
    return feats.context_asof_features(preferred_bars(spark, data_dir))


def feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature at every bar; the preferred bars feed both the bar features
    and the context lookup, so they are materialised once."""
    return feats.feature_history(cut_lineage(preferred_bars(spark, data_dir)))


def generate_features(spark: SparkSession, data_dir: str, interval: str = "1m",
                      lookback: int = feats.LOOKBACK, computed_at=None) -> DataFrame:
    """Feature rows at every active symbol's newest bar, market context attached."""
    log = tables.candle_log(spark, data_dir)
    computed_at = computed_at if computed_at is not None else clock.store_clock(log)
    bars = cut_lineage(series.prefer_source(log.filter(F.col("interval") == interval)))
    wanted = series.active_symbols(tables.instruments(spark, data_dir))
    own = bars.join(wanted, "symbol", "left_semi")
    context = feats.market_context(bars)
    return feats.feature_snapshot(own, context, computed_at, lookback)


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' stored features at its newest bar as a name-to-value map."""
    return feats.feature_vector(tables.feature_log(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long feature table as one wide row per series and bar."""
    return feats.feature_matrix(tables.feature_log(spark, data_dir))


def latest_feature_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Newest ``n`` stored feature rows per series, repeats and recomputes kept."""
    log = tables.feature_log(spark, data_dir)
    order = [F.col("timestamp").desc(), F.col("computed_at").desc(), F.col("feature_name").asc(),
             F.col("feature_value").desc()]
    rank = F.row_number().over(Window.partitionBy("symbol", "interval").orderBy(*order))
    out = log.withColumn("rank", rank).filter(F.col("rank") <= n)
    return out.select(*[f.name for f in S.FEATURE.fields], F.col("rank").cast("int").alias("rank"))
