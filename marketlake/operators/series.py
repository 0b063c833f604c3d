"""Reading candle series: source preference, newest-N and time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake import schemas as S
from marketlake.operators.versions import candle_from_struct, visible_by_source


def prefer_source(log: DataFrame) -> DataFrame:
    """Per series (symbol, interval): its visible reconciled rows if it has any,
    otherwise its visible official rows flagged ``used_fallback``.

    The two sources are never mixed within a series and calculated rows are
    never used. Versioning and the choice share one aggregation per key; the
    per-series flag is a window partitioned and ordered like the feature
    windows downstream, so they reuse its exchange and sort. A candle series
    holds at most one bar per interval step, so a partition is bounded by the
    time span.
    """
    sides = visible_by_source(log, {"rec": S.RECONCILED, "off": S.OFFICIAL})
    whole = (Window.partitionBy(*S.SERIES).orderBy("timestamp")
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    chosen = sides.withColumn("has_rec", F.max(F.col("rec").isNotNull()).over(whole))
    chosen = chosen.select(
        "*",
        F.when(F.col("has_rec"), F.col("rec")).otherwise(F.col("off")).alias("pick"),
        (~F.col("has_rec")).alias("used_fallback"),
    ).filter(F.col("pick").isNotNull())
    src = F.when(F.col("has_rec"), F.lit(S.RECONCILED)).otherwise(F.lit(S.OFFICIAL))
    return chosen.select(*candle_from_struct("pick", src), "used_fallback")


def newest_n(df: DataFrame, partition: tuple[str, ...] | list[str], n: int,
             order=None, rank_col: str | None = "rank") -> DataFrame:
    """Top ``n`` rows per partition, newest ``timestamp`` first, ranked 1..n.

    ``row_number() <= n`` plans as a per-partition limit before the shuffle
    (WindowGroupLimit), so each task ships at most ``n`` rows per group.
    """
    order = order if order is not None else [F.col("timestamp").desc()]
    rank = F.row_number().over(Window.partitionBy(*partition).orderBy(*order))
    out = df.withColumn("__rank", rank).filter(F.col("__rank") <= n)
    if rank_col:
        return out.withColumnRenamed("__rank", rank_col)
    return out.drop("__rank")


def in_window(df: DataFrame, start, end) -> DataFrame:
    """Rows whose bar opens in ``[start, end)``: a bar opening at ``end`` is excluded.
    A bound that is None does not limit them."""
    if start is not None:
        df = df.filter(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.filter(F.col("timestamp") < F.lit(end).cast("timestamp"))
    return df


def normalized_symbols(text: str) -> list[str]:
    """Symbols of a comma-separated list: trimmed, upper-cased, blanks dropped, repeats collapsed."""
    seen: list[str] = []
    for part in (text or "").split(","):
        s = part.strip().upper()
        if s and s not in seen:
            seen.append(s)
    return seen


def select_symbols(instruments: DataFrame, text: str) -> DataFrame:
    """Instrument rows whose symbol, trimmed and upper-cased, is in the list.

    The wanted set is a handful of literals from the caller, so it is an
    ``isin`` filter rather than a join.
    """
    wanted = normalized_symbols(text)
    norm = F.upper(F.trim(F.col("symbol")))
    return (instruments.select("symbol", norm.alias("wanted_symbol"))
            .filter(F.col("wanted_symbol").isin(*wanted) if wanted else F.lit(False)))


def only_symbols(df: DataFrame, text: str | None) -> DataFrame:
    """Rows whose symbol, trimmed and upper-cased, is in a comma-separated list; all without a list."""
    return df if text is None else df.filter(F.upper(F.trim("symbol")).isin(*normalized_symbols(text)))


def active_symbols(instruments: DataFrame) -> DataFrame:
    """Distinct trimmed, upper-cased symbols of active instruments."""
    return (instruments.filter(F.col("active"))
            .select(F.upper(F.trim(F.col("symbol"))).alias("symbol")).distinct())
