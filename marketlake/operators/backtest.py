"""What signals would have earned: replayed holdings, and the market after each signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.time import duration_micros

SERIES = ["symbol", "interval"]


def backtest(signals: DataFrame, bars: DataFrame, slippage: float = 0.0, commission: float = 0.0) -> DataFrame:
    """Holdings of one share per (symbol, interval, strategy): long after BUY, short after SELL.

    A signal fills at the open of the next bar of its series, or never if it has none; one
    for the direction already held does nothing. Each fill is worse for the trader by the
    share ``slippage`` and costs ``commission`` times its price. The last holding is valued
    at the series' last close, free of charge, and isn't ``closed``.

    Runs of equal signals are collapsed by looking one signal back, so later bars never
    change a closed holding.
    """
    series = Window.partitionBy(*SERIES).orderBy("timestamp")
    following = bars.select(*SERIES, "timestamp", F.lead("timestamp").over(series).alias("fill_time"),
                            F.lead("open").over(series).alias("fill_open"))
    ends = bars.groupBy(*SERIES).agg(F.max("timestamp").alias("last_time"), F.max_by("close", "timestamp").alias("last_close"))
    order = Window.partitionBy(*SERIES, "strategy").orderBy("timestamp")
    side = F.when(F.col("signal") == "BUY", 1).otherwise(-1)
    fills = signals.select(*SERIES, "strategy", "timestamp", side.alias("side")).join(following, [*SERIES, "timestamp"]).filter(
        "fill_time is not null").withColumn("held", F.lag("side").over(order)).filter("held is null or held != side")
    fills = fills.withColumn("price", F.col("fill_open") * (1 + F.col("side") * F.lit(slippage)))
    held = fills.select("*", F.lead("fill_time").over(order).alias("exit_fill"), F.lead("price").over(order).alias("exit_fill_price"))
    closed = F.col("exit_fill").isNotNull()
    held = held.join(ends, SERIES).select(
        *SERIES, "strategy", F.when(F.col("side") > 0, "LONG").otherwise("SHORT").alias("direction"),
        F.col("fill_time").alias("entry_time"), F.col("price").alias("entry_price"),
        F.coalesce("exit_fill", "last_time").alias("exit_time"),
        F.when(closed, F.col("exit_fill_price")).otherwise(F.col("last_close")).alias("exit_price"), closed.alias("closed"), "side")
    fees = F.lit(commission) * (F.col("entry_price") + F.when(F.col("closed"), F.col("exit_price")).otherwise(0.0))
    return held.withColumn("profit", F.col("side") * (F.col("exit_price") - F.col("entry_price")) - fees).drop("side")


def holdings_report(holdings: DataFrame) -> DataFrame:
    """Per strategy: holdings, their total profit and the share that made one."""
    return holdings.groupBy("strategy").agg(F.count("*").alias("holdings"), F.sum("profit").alias("profit"),
                                            F.avg((F.col("profit") > 0).cast("int")).alias("winners"))


def first_bars_from(points: DataFrame, bars: DataFrame, at: str, out: str) -> DataFrame:
    """Adds ``out``, the symbol's first bar (timestamp, open) at or after the time ``at``;
    null without one.

    Times and bars are sorted together per symbol and UTC day, and the bar after a day's
    last one comes from a table of each day's first bar. So no task holds a whole symbol.
    """
    bar = F.struct("timestamp", "open")
    own = F.struct(*points.columns)
    rows = points.select("symbol", F.col(at).alias("at"), own.alias("point")).unionByName(
        bars.select("symbol", F.col("timestamp").alias("at"), bar.alias("bar")), allowMissingColumns=True)
    rows = rows.withColumn("day", F.to_date("at"))
    backwards = Window.partitionBy("symbol", "day").orderBy(F.desc("at"), F.col("bar").isNull())
    found = rows.withColumn("same_day", F.last("bar", ignorenulls=True).over(
        backwards.rowsBetween(Window.unboundedPreceding, 0))).filter("point is not null")
    days = rows.groupBy("symbol", "day").agg(F.min("bar").alias("first"))
    later = Window.partitionBy("symbol").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    after = days.select("symbol", "day", F.last("first", ignorenulls=True).over(later).alias("later"))
    return found.join(after, ["symbol", "day"], "left").select(
        "point.*", F.when(F.col("at").isNotNull(), F.coalesce("same_day", "later")).alias(out))


def signal_outcomes(signals: DataFrame, bars: DataFrame) -> DataFrame:
    """Each signal with what its symbol's price did over the expected holding period.

    Entry is at the open of the first bar from the signal on, exit at that of the first bar
    from a holding period later on. ``outcome`` is the gain per unit of the entry price,
    negated for SELL, and null where a price is missing or the entry price is 0.
    """
    entered = first_bars_from(signals, bars, "timestamp", "entry")
    due = F.unix_micros("entry.timestamp") + duration_micros(F.col("expected_holding_period"))
    left = first_bars_from(entered.withColumn("due", F.timestamp_micros(due)), bars, "due", "exit")
    entry, exit_ = F.col("entry.open"), F.col("exit.open")
    gain = F.when(entry != 0, (exit_ - entry) / entry)
    return left.select("event_id", "symbol", "timestamp", "strategy", "signal", "confidence", entry.alias("entry_price"),
                       exit_.alias("exit_price"), F.when(F.col("signal") == "SELL", -gain).otherwise(gain).alias("outcome"))


def outcomes_report(outcomes: DataFrame) -> DataFrame:
    """Per strategy: signals, their mean outcome and the share with a gain among those with an outcome."""
    return outcomes.groupBy("strategy").agg(F.count("*").alias("signals"), F.avg("outcome").alias("mean_outcome"),
                                            F.avg((F.col("outcome") > 0).cast("int")).alias("winners"))
