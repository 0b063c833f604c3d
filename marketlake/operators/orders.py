"""Orders against the trades that filled them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_orders(orders: DataFrame, trades: DataFrame) -> DataFrame:
    """One row per order_id of either side: what was filled, and where both contradict.

    ``issues`` are, sorted: ``no_order``; ``mismatch`` (a trade has another symbol or
    side), ``overfilled``, ``underfilled`` (FILLED, but not in full), ``rejected`` (REJECTED,
    yet traded) and ``past_limit`` (a trade beyond a LIMIT order's price).

    Orders and trades meet in one aggregation, which needs only the extremes of the trades.
    Quantities are added as decimals; only sums that fit none are added as doubles.
    """
    order = F.struct("msg_offset", "symbol", "side", "quantity", "status", "order_type", "limit_price")
    trade = F.struct("symbol", "side", "quantity", "price")
    both = orders.select("order_id", order.alias("o")).unionByName(trades.select("order_id", trade.alias("t")), True)
    exact = F.col("t.quantity").try_cast("decimal(38,18)")
    per_order = both.groupBy("order_id").agg(
        F.max("o").alias("o"), F.count("t").alias("fills"), F.try_sum(exact).alias("exact"), F.count(exact).alias("n_exact"),
        F.sum("t.quantity").alias("rough"), F.sum(F.col("t.quantity") * F.col("t.price")).alias("paid"),
        *[f(f"t.{c}").alias(f"{name}_{c}") for c in ("symbol", "side", "price") for name, f in (("least", F.min), ("most", F.max))])
    filled = F.when(F.col("n_exact") == F.col("fills"), F.col("exact").cast("double"))
    per_order = per_order.withColumn("filled", F.coalesce(filled, "rough", F.lit(0.0)))
    differs = lambda c: (F.col(f"least_{c}") != F.col(f"o.{c}")) | (F.col(f"most_{c}") != F.col(f"o.{c}"))
    beyond = F.when(F.col("o.side") == "BUY", F.col("most_price") > F.col("o.limit_price")).otherwise(
        F.col("least_price") < F.col("o.limit_price"))
    rules = {
        "no_order": F.col("o").isNull(), "mismatch": differs("symbol") | differs("side"),
        "overfilled": F.col("filled") > F.col("o.quantity"),
        "underfilled": (F.col("o.status") == "FILLED") & (F.col("filled") < F.col("o.quantity")),
        "rejected": (F.col("o.status") == "REJECTED") & (F.col("filled") > 0),
        "past_limit": (F.col("o.order_type") == "LIMIT") & beyond,
    }
    issues = F.array_sort(F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()])))
    return per_order.select("order_id", "o.symbol", "o.side", "o.quantity", "o.status", "fills",
                            F.col("filled").alias("filled_quantity"),
                            F.when(F.col("filled") > 0, F.col("paid") / F.col("rough")).alias("average_fill_price"),
                            issues.alias("issues"))
