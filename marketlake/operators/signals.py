"""Rule-based trading signals over per-bar features, validated as signal messages.

Each rule emits BUY or SELL at the bars where it fires. The signal is then
encoded as a signal message and run through the signal contract, so a
generated signal obeys the same rules as one arriving on the topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators import contracts
from marketlake.operators.features import LOOKBACK, per_bar_features

OUT = ["event_id", "symbol", "interval", "timestamp", "strategy", "signal", "confidence", "price",
       "features", "valid", "violations"]


def _emit(fired: DataFrame, strategy: str, side: Column, confidence: Column,
          feature_cols: list[str]) -> DataFrame:
    feats = F.to_json(F.struct(*[F.col(c) for c in feature_cols]))
    sig = fired.select(
        F.concat(F.lit("sig-"), F.lit(strategy), F.lit("-"), F.col("symbol"), F.lit("-"), F.col("interval"),
                 F.lit("-"), F.date_format("timestamp", "yyyyMMddHHmmss")).alias("event_id"),
        "symbol", "interval", "timestamp", F.lit(strategy).alias("strategy"), side.alias("signal"),
        F.least(F.greatest(confidence, F.lit(0.0)), F.lit(1.0)).alias("confidence"),
        F.col("close").alias("price"), feats.alias("features"))
    payload = F.to_json(F.struct(
        "event_id", "symbol",
        F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp"),
        "strategy", "signal", "confidence", "price",
        F.from_json("features", "map<string,double>").alias("features")))
    staged = contracts.with_fields(sig.withColumn("value", payload), contracts.SIGNAL)
    checked = staged.withColumn("violations", contracts.violations(contracts.SIGNAL))
    return checked.select(*[c for c in OUT if c not in ("valid",)],
                          (F.size("violations") == 0).alias("valid")).select(*OUT)


def ema_crossover(bars: DataFrame) -> DataFrame:
    """BUY when EMA 9 crosses above EMA 21, SELL when it crosses below.

    A crossing turns the sign of the last difference that wasn't zero among the loaded
    bars before, so a short EMA that only touches the long one gives no signal.
    """
    f = per_bar_features(bars, keep=("close",))
    earlier = Window.partitionBy("symbol", "interval").orderBy("timestamp").rowsBetween(-(LOOKBACK - 1), -1)
    f = f.withColumn("diff", F.col("ema_9") - F.col("ema_21")).withColumn(
        "before", F.last(F.when(F.col("diff") != 0, F.col("diff")), ignorenulls=True).over(earlier))
    fired = f.filter(F.signum("before") * F.signum("diff") < 0)
    side = F.when(F.col("diff") > 0, F.lit("BUY")).otherwise(F.lit("SELL"))
    conf = F.coalesce(F.try_divide(F.abs(F.col("diff")), F.col("close")), F.lit(1.0)) * F.lit(100.0)
    return _emit(fired, "ema_crossover", side, conf, ["ema_9", "ema_21", "rsi_14"])


def breakout(bars: DataFrame, lookback: int = 20) -> DataFrame:
    """BUY when the close tops the highest high of the previous ``lookback`` bars,
    SELL when it falls under their lowest low."""
    w = Window.partitionBy("symbol", "interval").orderBy("timestamp").rowsBetween(-lookback, -1)
    cnt = F.count(F.lit(1)).over(w)
    staged = bars.select("symbol", "interval", "timestamp", "close",
                         F.max("high").over(w).alias("range_high"),
                         F.min("low").over(w).alias("range_low"), cnt.alias("k"))
    full = staged.filter(F.col("k") == lookback)
    up = F.col("close") > F.col("range_high")
    down = F.col("close") < F.col("range_low")
    fired = full.filter(up | down)
    width = F.col("range_high") - F.col("range_low")
    side = F.when(up, F.lit("BUY")).otherwise(F.lit("SELL"))
    excess = F.when(up, F.col("close") - F.col("range_high")).otherwise(F.col("range_low") - F.col("close"))
    conf = F.when(width > 0, F.lit(0.5) + excess / width).otherwise(F.lit(0.5))
    return _emit(fired, "breakout", side, conf, ["range_high", "range_low"])


def vwap_reversion(bars: DataFrame, band_atr: float = 2.0) -> DataFrame:
    """SELL when the close is more than ``band_atr`` ATRs above VWAP, BUY when as far
    below: the price is expected to revert to VWAP."""
    f = per_bar_features(bars, keep=("close",))
    dev = F.col("close") - F.col("vwap")
    fired = f.filter(F.col("atr_14").isNotNull() & (F.col("atr_14") > 0)
                     & (F.abs(dev) > F.lit(band_atr) * F.col("atr_14")))
    side = F.when(dev > 0, F.lit("SELL")).otherwise(F.lit("BUY"))
    conf = (F.abs(dev) / F.col("atr_14") - F.lit(band_atr)) / F.lit(band_atr)
    return _emit(fired.withColumn("deviation", dev), "vwap_reversion", side, conf,
                 ["vwap", "atr_14", "deviation"])


#: How many bars before a bar decide on its signals: the loaded bars of each loaded bar.
BARS_BEFORE = 2 * (LOOKBACK - 1)


def every_strategy(bars: DataFrame) -> DataFrame:
    """The signals of all strategies. Materialise ``bars`` first, as each strategy reads them."""
    return ema_crossover(bars).unionByName(breakout(bars)).unionByName(vwap_reversion(bars))
