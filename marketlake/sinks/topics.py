"""Topic output: keyed JSON messages and dead letters.

Messages go to Kafka when the caller passes Kafka options, otherwise to a
folder of Parquet files with the same ``(topic, key, value)`` envelope, which
is also what the tests use.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.time import utc_iso
from marketlake.sinks.batches import add_rows


def keyed_json(df: DataFrame, topic: str | Column, key_col: str = "symbol") -> DataFrame:
    """``(topic, key, value)`` rows: value is the row as JSON with nulls written out
    and timestamps as UTC ISO text."""
    fields = [utc_iso(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "timestamp" else F.col(f.name)
              for f in df.schema.fields]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    t = F.lit(topic) if isinstance(topic, str) else topic
    return df.select(t.alias("topic"), F.col(key_col).alias("key"), value.alias("value"))


def publish(messages: DataFrame, path: str | None = None,
            kafka_options: Mapping[str, str] | None = None) -> None:
    """Append ``(topic, key, value)`` messages to Kafka or to a message folder."""
    if kafka_options:
        (messages.selectExpr("topic", "CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
         .write.format("kafka").options(**kafka_options).save())
        return
    if path is None:
        raise ValueError("publish needs a folder or Kafka options")
    messages.write.mode("append").partitionBy("topic").parquet(path)


def dead_letters(rejected: DataFrame, reason: Column, original: Column, at) -> DataFrame:
    """Error records ``{timestamp, reason, original}`` for rejected input."""
    return rejected.select(F.lit(at).cast("timestamp").alias("timestamp"), reason.alias("reason"),
                           original.cast("string").alias("original"))


def write_dead_letters(errors: DataFrame, path: str, batch: str | None = None) -> None:
    add_rows(errors, path, batch=batch)
