"""The Parquet lake: ticks and candles in Hive-style folders by symbol and UTC day.

Spark names the files, so rows written in the same second never overwrite
each other, and every row is kept. The innermost folder names the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import schemas as S
from marketlake.functions.time import date_parts
from marketlake.sinks.batches import BATCH, add_rows

CANDLE_ZONES = {S.RECONCILED: "reconciled", S.CALCULATED: "calculated"}


def _with_day_parts(df: DataFrame) -> DataFrame:
    parts = date_parts(F.col("timestamp"))
    return df.select(*[c for c in df.columns if c not in parts], *[v.alias(k) for k, v in parts.items()])


def write_ticks(ticks: DataFrame, root: str, batch: str | None = None) -> None:
    """Append ticks under ``<root>/raw/ticks/symbol=/year=/month=/day=``; an empty
    symbol is stored under ``UNKNOWN``. The message offset is kept when present,
    so candles replayed from the lake break time ties as the stream does."""
    extra = ["msg_offset"] if "msg_offset" in ticks.columns else []
    out = _with_day_parts(ticks.select(*extra, *S.TICK_COLUMNS))
    folder_symbol = F.when(F.coalesce(F.col("symbol"), F.lit("")) == "", F.lit("UNKNOWN")).otherwise(F.col("symbol"))
    out = out.withColumn("symbol", folder_symbol)
    folders = ["symbol", "year", "month", "day"]
    add_rows(out.repartitionByRange(*folders, "timestamp"), f"{root.rstrip('/')}/raw/ticks", folders, batch)


def candle_zone(source_col: str = "source"):
    """Lake zone of a candle by its source: reconciled, calculated, else raw."""
    src = F.col(source_col)
    return (F.when(src == S.RECONCILED, F.lit("reconciled"))
            .when(src == S.CALCULATED, F.lit("calculated"))
            .otherwise(F.lit("raw")))


def write_candles(candles: DataFrame, root: str, zone: str | None = None, batch: str | None = None) -> None:
    """Append candles under ``<root>/<zone>/candles/symbol=/year=/month=/day=/interval=/source=``.

    The zone comes from ``zone`` when given (routing by topic), else from the
    candle's source. Callers persist the input when it feeds several zones.
    """
    base = candles.select(*S.CANDLE_COLUMNS)
    zoned = base.withColumn("__zone", F.lit(zone) if zone else candle_zone())
    zones = [zone] if zone else ["raw", "calculated", "reconciled"]
    for z in zones:
        part = _with_day_parts(zoned.filter(F.col("__zone") == z).drop("__zone"))
        folders = ["symbol", "year", "month", "day", "interval", "source"]
        add_rows(part.repartitionByRange(*folders, "timestamp"), f"{root.rstrip('/')}/{z}/candles", folders, batch)


def _with_labels(schema: T.StructType, labels) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(n, T.StringType()) for n in labels])


def read_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Ticks of the lake with their folder labels as text (``month`` stays '03',
    not 3). The ``symbol`` column is the folder label, so an empty symbol reads
    back as ``UNKNOWN``."""
    fields = [T.StructField("msg_offset", T.LongType())] + [f for f in S.TICK.fields if f.name != "symbol"]
    schema = _with_labels(T.StructType(fields), ("symbol", "year", "month", "day"))
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/raw/ticks").drop(BATCH)


def read_candles(spark: SparkSession, root: str, zone: str) -> DataFrame:
    """Candles of one lake zone with their folder labels as text (``interval`` stays
    '1d' rather than being inferred as a number)."""
    fields = [f for f in S.CANDLE.fields if f.name not in ("symbol", "interval", "source")]
    schema = _with_labels(T.StructType(fields), ("symbol", "year", "month", "day", "interval", "source"))
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{zone}/candles").drop(BATCH)
