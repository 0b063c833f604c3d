"""Trading-topic queries: contract checks, positions and signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas as S
from marketlake.operators import (backtest, contracts, features as feats, model, orders, positions, recovery, signals, slippage,
                                  versions)
from marketlake.plans.features import preferred_bars
from marketlake.session import cut_lineage
from marketlake.sources import tables


def _checked(spark: SparkSession, data_dir: str, topic: str, entity: str) -> DataFrame:
    msgs = tables.trading_messages(spark, data_dir).filter(F.col("topic") == topic).select("msg_offset", "value")
    return contracts.check(msgs, contracts.CONTRACTS[entity])


def validate_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal messages checked against the signal contract, typed when valid."""
    c = _checked(spark, data_dir, S.SIGNAL_TOPIC, "signal")
    feats = F.when(F.col("valid"), F.coalesce(F.col("features"), F.lit("{}")))
    return c.select("msg_offset", "valid", "event_id", "symbol", "timestamp", "strategy", "signal",
                    "confidence", "price", feats.alias("features"), "expected_holding_period")


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order messages checked against the order contract, typed when valid."""
    c = _checked(spark, data_dir, S.ORDER_TOPIC, "order")
    strategy = F.when(F.col("valid"), F.coalesce(F.col("strategy"), F.lit("")))
    return c.select("msg_offset", "valid", "order_id", "symbol", "timestamp", "side", "quantity",
                    "order_type", "limit_price", "status", strategy.alias("strategy"))


def validate_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade messages checked against the trade contract, typed when valid."""
    c = _checked(spark, data_dir, S.TRADE_TOPIC, "trade")
    return c.select("msg_offset", "valid", "trade_id", "order_id", "symbol", "timestamp", "side",
                    "quantity", "price", "commission")


def validate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position messages checked against the position contract, typed when valid."""
    c = _checked(spark, data_dir, S.POSITION_TOPIC, "position")
    return c.select("msg_offset", "valid", "symbol", "quantity", "average_entry_price",
                    "current_price", "unrealized_pnl", "updated_at")


def latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest valid position per symbol (greatest updated_at, then offset)."""
    # Materialised before filtering: a filter on the rule result would otherwise be
    # pushed through the rule projections and inline every rule several times.
    valid = cut_lineage(validate_positions(spark, data_dir)).filter("valid").drop("valid")
    latest = versions.latest_by(valid, ["symbol"], ["updated_at", "msg_offset"])
    return latest.select("symbol", "quantity", "average_entry_price", "current_price",
                         "unrealized_pnl", "updated_at", "msg_offset")


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trades, each once: one can be sent twice."""
    trades = cut_lineage(validate_trades(spark, data_dir)).filter("valid").drop("valid")
    return versions.latest_by(trades, ["trade_id"], ["msg_offset"])


def positions_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest position per symbol derived from valid trades, marked to the newest close."""
    return positions.latest_from_trades(_trades(spark, data_dir), preferred_bars(spark, data_dir))


def portfolio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and day: the position at the day's end, its exposure, and its profit."""
    return positions.portfolio_history(_trades(spark, data_dir), preferred_bars(spark, data_dir))


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with how much its trades filled, and where they contradict each other."""
    placed = cut_lineage(validate_orders(spark, data_dir)).filter("valid")
    return orders.reconcile_orders(placed, _trades(spark, data_dir))


def trade_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade with its cost against the market price at its own time and at its order's."""
    placed = versions.latest_by(cut_lineage(validate_orders(spark, data_dir)).filter("valid"), ["order_id"], ["msg_offset"])
    ticks = cut_lineage(recovery.distinct_ticks(tables.tick_messages(spark, data_dir)).select(
        "symbol", "timestamp", "msg_offset", "price"))
    return slippage.trade_slippage(_trades(spark, data_dir), placed, ticks)


def signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published BUY or SELL with what the price did over its expected holding period."""
    published = cut_lineage(validate_signals(spark, data_dir)).filter("valid")
    fields = [c for c in published.columns if c not in ("event_id", "valid", "msg_offset")]
    first = published.groupBy("event_id").agg(F.min_by(F.struct(*fields), "msg_offset").alias("s")).select("event_id", "s.*")
    bars = cut_lineage(preferred_bars(spark, data_dir).filter(F.col("interval") == "1m").select("symbol", "timestamp", "open"))
    return backtest.signal_outcomes(first.filter(F.col("signal") != "HOLD"), bars)


def backtest_strategies(spark: SparkSession, data_dir: str, slippage: float = 0.0, commission: float = 0.0) -> DataFrame:
    """Every holding that the three strategies would have had over the stored history."""
    bars = cut_lineage(preferred_bars(spark, data_dir))
    found = cut_lineage(signals.every_strategy(bars)).filter("valid")
    return backtest.backtest(found, bars, slippage, commission)


def ema_crossover_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """BUY/SELL signals where EMA 9 crosses EMA 21, checked as signal messages."""
    return signals.ema_crossover(preferred_bars(spark, data_dir))


def breakout_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """BUY/SELL signals when the close leaves the previous 20 bars' range, checked as signals."""
    return signals.breakout(preferred_bars(spark, data_dir))


def vwap_reversion_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals when the close strays over two ATRs from VWAP, checked as signals."""
    return signals.vwap_reversion(preferred_bars(spark, data_dir))


def price_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored feature bar scored with the probability that the next bar closes higher."""
    matrix = feats.feature_matrix(tables.feature_log(spark, data_dir))
    labels = model.direction_labels(preferred_bars(spark, data_dir))
    return model.train_and_score(matrix, labels)
