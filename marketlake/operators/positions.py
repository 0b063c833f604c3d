"""Positions and their profit, derived from trades.

Per symbol, trades in time order build a signed position (BUY adds, SELL
subtracts). Its average entry price is its cost over its size: adding to a
position adds to its cost, reducing it takes away cost in proportion and leaves
the average as it was, and a trade that turns it opens a new one at its own
price. So realised and unrealised profit together always equal the cash that
came in plus the value of what is held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.running import running_recurrence, running_sum
from marketlake.operators.versions import latest_by
from marketlake.schemas import SYMBOL_PATTERN
from marketlake.session import cut_lineage


def running_positions(trades: DataFrame) -> DataFrame:
    """Position after every trade: quantity, average entry price (null if flat), and the
    ``realized_pnl`` of the trade. A ``commission`` is passed on, 0 if there is none.

    Running values are computed in two levels (per symbol and UTC day, then over days),
    so a symbol with a large share of all trades is never held in one task. Quantities
    are added exactly, as decimals; a trade of 1e18 or more fits none and is left out.
    """
    commission = F.coalesce("commission", F.lit(0.0)) if "commission" in trades.columns else F.lit(0.0)
    exact = F.col("quantity").try_cast("decimal(28,10)")  # sums of doubles would miss zero
    order = ["at", "msg_offset"]
    t = cut_lineage(trades.select(
        "symbol", F.unix_micros("timestamp").alias("at"), "msg_offset", "price", commission.alias("commission"),
        F.when(F.col("side") == "BUY", exact).otherwise(-exact).alias("q"), F.to_date("timestamp").alias("day"))
        .filter("q is not null"))
    t = running_sum(t, ["symbol"], "day", order, {"pos": "q"}).withColumn("pos", F.col("pos").cast("decimal(36,10)"))
    t = t.withColumn("before", F.col("pos") - F.col("q"))
    t = t.select("symbol", "day", *order, "price", "commission", *[F.col(c).cast("double").alias(c) for c in ("q", "before", "pos")])
    same_side = F.signum("before") * F.signum("pos") > 0
    grows = F.abs("pos") >= F.abs("before")
    keep = F.when(same_side & ~grows, F.abs("pos") / F.abs("before")).when(same_side, 1.0).otherwise(0.0)
    opened = F.when(same_side & grows, F.abs("q")).when(same_side, 0.0).otherwise(F.abs("pos"))
    t = running_recurrence(t.withColumns({"keep": keep, "add": opened * F.col("price")}), ["symbol"], "day", order,
                           "keep", "add", "cost")
    closed = F.when(F.signum("before") * F.signum("q") < 0, F.least(F.abs("q"), F.abs("before"))).otherwise(0.0)
    gain = F.when(closed > 0, closed * F.signum("before") * (F.col("price") - F.col("cost") / F.abs("before")))
    average = F.when(F.col("pos") != 0, (F.col("keep") * F.col("cost") + F.col("add")) / F.abs("pos"))
    return t.select("symbol", F.timestamp_micros("at").alias("timestamp"), "msg_offset", F.col("pos").alias("quantity"),
                    average.alias("average_entry_price"), F.coalesce(gain, F.lit(0.0)).alias("realized_pnl"), "commission")


def portfolio_history(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Per symbol and UTC day from its first trade on: what is held at the day's end, its
    newest close, and the day's profit.

    A day has a row if the symbol has a trade or a 1m bar on it; what a day lacks is
    carried over from earlier ones. Values that need a close are null before the first bar.
    """
    states = running_positions(trades).withColumn("day", F.to_date("timestamp"))
    held = F.struct("quantity", F.coalesce("average_entry_price", F.lit(0.0)).alias("average_entry_price"))
    traded = states.groupBy("symbol", "day").agg(
        F.max_by(held, F.struct("timestamp", "msg_offset")).alias("held"), F.sum("realized_pnl").alias("realized_pnl"),
        F.sum("commission").alias("commission"))
    closes = bars.filter(F.col("interval") == "1m").groupBy("symbol", F.to_date("timestamp").alias("day")).agg(
        F.max_by("close", "timestamp").alias("close"))
    so_far = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    carried = traded.join(closes, ["symbol", "day"], "full").withColumns(
        {c: F.last(c, ignorenulls=True).over(so_far) for c in ("held", "close")}).filter("held is not null")
    return carried.select(
        "symbol", "day", "held.quantity", "held.average_entry_price", "close",
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("realized_pnl", "commission")],
        (F.col("held.quantity") * (F.col("close") - F.col("held.average_entry_price"))).alias("unrealized_pnl"),
        (F.abs("held.quantity") * F.col("close")).alias("exposure"))


def latest_from_trades(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Latest position per symbol, marked to the symbol's newest preferred close."""
    states = running_positions(trades)
    latest = latest_by(states, ["symbol"], ["timestamp", "msg_offset"])
    marks = latest_by(bars.filter(F.col("interval") == "1m").select("symbol", "timestamp", "close"),
                      ["symbol"], ["timestamp"]).select("symbol", F.col("close").alias("current_price"))
    joined = latest.join(marks, "symbol", "left")
    pnl = F.col("quantity") * (F.col("current_price") - F.coalesce(F.col("average_entry_price"), F.lit(0.0)))
    valid = (F.col("symbol").rlike(SYMBOL_PATTERN) & F.col("current_price").isNotNull()
             & (F.col("current_price") >= 0)
             & (F.col("average_entry_price").isNull() | (F.col("average_entry_price") >= 0)))
    return joined.select(
        "symbol", "quantity", F.coalesce("average_entry_price", F.lit(0.0)).alias("average_entry_price"),
        "current_price", F.when(F.col("current_price").isNotNull(), pnl).alias("unrealized_pnl"),
        F.col("timestamp").alias("updated_at"), F.coalesce(valid, F.lit(False)).alias("valid"))
