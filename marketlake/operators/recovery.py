"""Filling what the candle table lacks: gaps, outages, or all of it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import schemas as S
from marketlake.functions.time import seconds_between
from marketlake.operators import candles, contracts, quality, vendor, versions

KEY = ["symbol", "interval", "timestamp"]


def official_bars(bars: DataFrame, as_of, intervals: Sequence[str] | None = None) -> DataFrame:
    """Vendor bars fetched up to ``as_of`` as candles created then, the latest fetch of each
    bar, marked ``valid`` by the candle rules."""
    known = bars.filter(F.col("fetched_at") <= F.lit(as_of).cast("timestamp"))
    if intervals is not None:
        known = known.filter(F.col("interval").isin(*intervals))
    newest = versions.latest_by(known, ["symbol", "interval", "ts"], ["fetched_at"])
    return vendor.bars_to_candles(newest, F.lit(as_of).cast("timestamp")).withColumn("valid", vendor.bars_valid())


def repair_gaps(visible: DataFrame, bars: DataFrame, as_of) -> DataFrame:
    """Official bars missing from the visible candles, with the vendor's bar for each.

    ``outcome`` is "filled" (then with the bar's values), "invalid" if the bar breaks the
    candle rules, or "unavailable" without one.
    """
    gaps = quality.missing_bars(visible.filter(F.col("source") == S.OFFICIAL)).drop("source")
    found = gaps.join(official_bars(bars, as_of), KEY, "left")
    outcome = F.when(F.col("valid"), "filled").when(F.col("valid").isNull(), "unavailable").otherwise("invalid")
    return found.select(*KEY, outcome.alias("outcome"), *[F.when(F.col("valid"), F.col(c)).alias(c)
                                                          for c in ("open", "high", "low", "close", "volume")])


def catch_up(log: DataFrame, bars: DataFrame, symbols: DataFrame, intervals: Sequence[str], as_of) -> DataFrame:
    """Official bars of the ``symbols`` from each series' newest stored one on, which may have
    been revised, up to ``as_of``; all of them for a series with none stored. Each has its
    ``chunk``: requests for one chunk stay within the vendor's limits."""
    stored = log.filter(F.col("source") == S.OFFICIAL).groupBy("symbol", "interval").agg(F.max("timestamp").alias("newest"))
    wanted = bars.filter(F.col("ts") < F.lit(as_of).cast("timestamp")).join(symbols.select("symbol"), "symbol", "left_semi")
    due = official_bars(wanted, as_of, intervals).join(stored, ["symbol", "interval"], "left").filter(
        "newest is null or timestamp >= newest")
    first = F.coalesce("newest", F.lit("1970-01-01").cast("timestamp"))
    days = F.create_map(*[F.lit(x) for pair in vendor.CHUNK_DAYS.items() for x in pair])[F.col("interval")]
    chunk = F.floor(seconds_between(F.col("timestamp"), first) / (days * 86400)).alias("chunk")
    return due.select("event_id", *KEY, "open", "high", "low", "close", "volume", "source", "created_at", "valid", chunk)


def distinct_ticks(messages: DataFrame) -> DataFrame:
    """Valid ticks, each once at its smallest offset: ticks equal in all fields are one."""
    checked = contracts.check(messages.select("msg_offset", "value"), contracts.TICK)
    return checked.filter("valid").groupBy(*S.TICK_COLUMNS).agg(F.min("msg_offset").alias("msg_offset"))


def rebuilt_sides(messages: DataFrame, bars: DataFrame, intervals: Sequence[str], run_time) -> DataFrame:
    """Official and calculated candles of the whole history, made from raw data alone."""
    calculated = candles.candles_from_ticks(distinct_ticks(messages), intervals).withColumn(
        "created_at", F.lit(run_time).cast("timestamp"))
    newest = bars.agg(F.max("fetched_at")).first()[0]
    official = official_bars(bars, newest, intervals).filter("valid").withColumn("created_at", F.lit(run_time).cast("timestamp"))
    none = F.lit(None).cast("string").alias("reconciliation_status")
    rest = [c for c in S.CANDLE_COLUMNS if c != "reconciliation_status"]
    return official.select(*rest, none).unionByName(calculated.select(*rest, none))


def rejected_inputs(messages: DataFrame, bars: DataFrame) -> DataFrame:
    """Tick messages and vendor bars that a rebuild can't use: ``reason`` and ``original``."""
    ticks = contracts.check(messages.select("value"), contracts.TICK).filter("not valid").select(
        F.array_join("violations", "; ").alias("reason"), F.col("value").cast("string").alias("original"))
    broken = vendor.bars_to_candles(bars).filter(~vendor.bars_valid())
    return ticks.unionByName(broken.select(F.lit("bar fails the candle rules").alias("reason"), F.to_json(F.struct("*")).alias("original")))
