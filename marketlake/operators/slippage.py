"""What trades lost against the market price when they were ordered and when they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_ticks_before(points: DataFrame, ticks: DataFrame, at: str, out: str) -> DataFrame:
    """Adds ``out``, the symbol's last tick (timestamp, msg_offset, price) not after the time ``at``.

    Of ticks at one time the last sent counts. Times and ticks are sorted together per
    symbol and hour, and what an hour starts with comes from a table of each hour's last
    tick. So no task sorts a whole symbol, and a quiet hour finds an old tick.
    """
    tick = F.struct("timestamp", "msg_offset", "price")
    rows = points.select("symbol", F.col(at).alias("at"), F.struct(*points.columns).alias("point")).unionByName(
        ticks.select("symbol", F.col("timestamp").alias("at"), tick.alias("tick")), allowMissingColumns=True)
    rows = rows.withColumn("hour", F.date_trunc("hour", "at"))
    so_far = Window.partitionBy("symbol", "hour").orderBy("at", F.col("tick").isNull(), "tick.msg_offset").rowsBetween(
        Window.unboundedPreceding, 0)
    found = rows.withColumn("same_hour", F.last("tick", ignorenulls=True).over(so_far)).filter("point is not null")
    hours = rows.groupBy("symbol", "hour").agg(F.max("tick").alias("last"))
    earlier = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("symbol", "hour", F.last("last", ignorenulls=True).over(earlier).alias("earlier"))
    return found.join(before, ["symbol", "hour"], "left").select("point.*", F.coalesce("same_hour", "earlier").alias(out))


def trade_slippage(trades: DataFrame, orders: DataFrame, ticks: DataFrame) -> DataFrame:
    """Each trade with its cost against the market price at its own time (``slippage``) and
    at its order's (``shortfall``), as shares of that price; a gain is negative.

    ``trades`` and ``orders`` hold each id once. A price is null if the symbol had no tick
    by then or the order is unknown, and so is the cost. Both times of a trade are looked
    up in one pass over the ticks.
    """
    placed = orders.select("order_id", F.col("timestamp").alias("ordered_at"))
    fields = ["trade_id", "order_id", "symbol", "timestamp", "side", "quantity", "price"]
    times = F.array(F.struct(F.lit("market").alias("kind"), F.col("timestamp").alias("at")),
                    F.struct(F.lit("order").alias("kind"), F.col("ordered_at").alias("at")))
    points = trades.join(placed, "order_id", "left").select(*fields, F.inline(times)).filter("at is not null")
    seen = last_ticks_before(points, ticks.filter("price > 0"), "at", "tick")
    price_at = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("tick.price"))).alias(f"{kind}_price")
    priced = seen.groupBy(*fields).agg(price_at("market"), price_at("order"))
    direction = F.when(F.col("side") == "SELL", -1).otherwise(1)
    cost = lambda base: direction * (F.col("price") - F.col(base)) / F.col(base)
    return priced.select("*", cost("market_price").alias("slippage"), cost("order_price").alias("shortfall"))


def slippage_report(costs: DataFrame) -> DataFrame:
    """Median slippage per symbol, a realistic ``slippage`` for backtests."""
    return costs.groupBy("symbol").agg(F.count("slippage").alias("trades"),
                                       F.percentile_approx("slippage", 0.5, 10_000).alias("median_slippage"))
