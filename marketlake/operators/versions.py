"""Versioned tables resolved on read: the newest version of each key is visible.

Candles and positions are stored as an append log. Rather than a window over
every row, the visible version is one aggregation of ``max(struct(version,
tie-breaks, payload))`` per key. Struct ordering compares field by field, so
the greatest ``created_at`` wins and exact ties fall to the greatest
``(event_id, open, high, low, close, volume)``. The aggregate combines
map-side, so a key rewritten many times (one group of copies holding a large
share of the log) is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake import schemas as S

# Comparison order of a candle version: version first, then the tie-breaks.
VERSION_ORDER = ("created_at", "event_id", "open", "high", "low", "close", "volume",
                 "reconciliation_status")


def version_struct() -> Column:
    return F.struct(*[F.col(c) for c in VERSION_ORDER])


def visible_candles(log: DataFrame) -> DataFrame:
    """One row per (symbol, interval, timestamp, source): its newest version."""
    best = (log.groupBy(*S.CANDLE_KEY)
            .agg(F.max(version_struct()).alias("v")))
    return best.select(*[F.col(f"v.{c}").alias(c) if c in VERSION_ORDER else F.col(c)
                         for c in S.CANDLE_COLUMNS])


def visible_by_source(log: DataFrame, sides: Mapping[str, str],
                      keys: Sequence[str] = ("symbol", "interval", "timestamp")) -> DataFrame:
    """Newest version of each source side by side, one row per key.

    ``sides`` maps an output column to a candle source. Each output column is
    the visible version of that source at the key as a struct (null when the
    source has no row there). Versioning and pairing share one aggregation, so
    official, calculated and reconciled rows meet without a join.
    """
    wanted = log.filter(F.col("source").isin(*sides.values()))
    aggs = [F.max(F.when(F.col("source") == src, version_struct())).alias(name)
            for name, src in sides.items()]
    return wanted.groupBy(*keys).agg(*aggs)


def candle_from_struct(side: str, source: Column | str | None = None) -> list[Column]:
    """Candle columns taken from a side produced by ``visible_by_source``."""
    cols = []
    for c in S.CANDLE_COLUMNS:
        if c in VERSION_ORDER:
            cols.append(F.col(f"{side}.{c}").alias(c))
        elif c == "source":
            cols.append((F.lit(source) if isinstance(source, str) else source).alias(c))
        else:
            cols.append(F.col(c))
    return cols


def latest_by(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Newest row per ``key`` by the ``order`` columns (compared in turn); other
    columns follow the winning row."""
    rest = [c for c in df.columns if c not in key and c not in order]
    best = df.groupBy(*key).agg(F.max(F.struct(*order, *rest)).alias("v"))
    return best.select(*key, *[F.col(f"v.{c}").alias(c) for c in (*order, *rest)]).select(*df.columns)
