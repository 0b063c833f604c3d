"""Parquet tables of the store, read by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import use_utc

TABLES = (
    "instruments", "vendor_quotes", "tick_messages", "candle_messages", "vendor_bars",
    "candle_log", "feature_log", "trading_messages",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the store as a DataFrame (``<data_dir>/<name>.parquet``)."""
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def candle_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candle_log")


def feature_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_log")


def tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tick_messages")


def candle_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candle_messages")


def trading_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trading_messages")


def vendor_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vendor_quotes")


def vendor_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vendor_bars")


def instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "instruments")
