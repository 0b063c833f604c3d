"""Writes that can be repeated: rows of a named batch lie in folders of their own."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH = "batch"


def add_rows(df: DataFrame, path: str, partitions: Sequence[str] = (), batch: str | None = None) -> None:
    """Adds rows to a partitioned folder. With a ``batch`` name, they replace what an
    earlier attempt of the same batch has left; without one, they are appended."""
    rows = df.withColumn(BATCH, F.lit(batch or "none")).write.partitionBy(*partitions, BATCH)
    if batch is None:
        rows.mode("append").parquet(path)
    else:
        rows.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def named_batches(write: Callable[[DataFrame, str], object]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` body that calls ``write(rows, name)``. The name holds the
    query's id, which its checkpoint keeps, so a retried batch has its old name and a
    query with a new checkpoint has new ones."""
    def run(rows: DataFrame, batch_id: int) -> None:
        query = rows.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        if query is None:
            raise RuntimeError("named_batches serves running streaming queries only")
        write(rows, f"{query}-{batch_id}")
    return run
