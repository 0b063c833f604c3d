"""Session settings the operators rely on."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"
#: Folders that the current ``short_lived_rows`` has made.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Zone-less times in messages mean UTC, and day, month and year partitions
    are UTC dates, so every job runs with a UTC session.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for checkpoints and lineage cuts, shared by all executors.

    The cluster names it in ``spark.checkpoint.dir``. A session without that
    setting keeps them in its warehouse folder, which executors share as well.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return (configured or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints").rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the checkpoint folder and read it back, so an
    expensive parse feeding several branches of a plan runs once and a lost
    executor recomputes from the checkpoint, not from the source."""
    folder = scratch_dir(df.sparkSession, "rows")
    if (made := _made.get()) is not None:
        made.append(folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def short_lived_rows(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Removes what ``cut_lineage`` writes inside the block when the block ends. The function
    it gives writes a result that stays."""
    made: list[str] = []
    token = _made.set(made)

    def keep(df: DataFrame) -> DataFrame:
        inner = _made.set(None)
        try:
            return cut_lineage(df)
        finally:
            _made.reset(inner)

    try:
        yield keep
    finally:
        _made.reset(token)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A path for one run's files under the checkpoint root, not yet there.

    Its folder, made here, is removed when the application ends.
    """
    folder = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return f"{folder}/data"
