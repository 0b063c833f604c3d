"""Partitioned Parquet tables: append, upsert-on-read and compaction.

Tables are partitioned by ``yyyyMM`` of their time column and sorted within
files by symbol first, so reads for a symbol and month skip most files. Rows are
spread by ranges of that order, so a large month becomes several files.
Plain Parquet has no MERGE: an upsert appends the new versions and readers
resolve the newest version per key (``operators.versions``); compaction
rewrites the visible versions to a new location.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import schemas as S
from marketlake.functions.time import year_month
from marketlake.operators.versions import visible_candles
from marketlake.sinks.batches import BATCH, add_rows

PARTITION = "month"


def project(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fixed column list: missing columns become typed nulls, extras are dropped."""
    have = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def append(df: DataFrame, path: str, schema: T.StructType, time_col: str = "timestamp",
           sort: Sequence[str] = ("symbol",), batch: str | None = None) -> None:
    """Append rows partitioned by yyyyMM of ``time_col``. An empty input writes nothing.
    Rows of a named ``batch`` replace those of its earlier attempts."""
    if df.isEmpty():
        return
    out = project(df, schema).withColumn(PARTITION, year_month(F.col(time_col)))
    add_rows(out.repartitionByRange(PARTITION, *sort, time_col).sortWithinPartitions(PARTITION, *sort, time_col), path,
             [PARTITION], batch)


def upsert_candles(candles: DataFrame, path: str, batch: str | None = None) -> None:
    """Append candle versions; the newest created_at per key is what readers see."""
    append(candles, path, S.CANDLE, sort=("symbol", "interval"), batch=batch)


def read_table(spark: SparkSession, path: str, schema: T.StructType, start: datetime | None = None,
               end: datetime | None = None) -> DataFrame:
    """Read a table written by ``append`` with its declared schema, so partition
    labels are never re-inferred (a month like 08 stays text). With a ``start`` or
    ``end`` in UTC, only the months between them are read, from their first to last day."""
    full = T.StructType(schema.fields + [T.StructField(PARTITION, T.StringType())])
    rows = spark.read.schema(full).parquet(path).drop(BATCH)
    if start is not None:
        rows = rows.filter(F.col(PARTITION) >= f"{start:%Y%m}")
    return rows if end is None else rows.filter(F.col(PARTITION) <= f"{end:%Y%m}")


def read_visible_candles(spark: SparkSession, path: str) -> DataFrame:
    return visible_candles(read_table(spark, path, S.CANDLE).drop(PARTITION))


def compact(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the visible version of every key to a new table and return it read back.

    Never writes over its own input; the source table is left unchanged.
    """
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError("compaction writes to a new location, never over its input")
    visible = read_visible_candles(spark, source)
    out = visible.withColumn(PARTITION, year_month(F.col("timestamp")))
    order = PARTITION, "symbol", "interval", "timestamp"
    (out.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("errorifexists").partitionBy(PARTITION).parquet(target))
    return read_table(spark, target, S.CANDLE).drop(PARTITION)
