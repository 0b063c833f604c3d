"""Token totals kept up to date by signed changes, batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = "source", "lang", "tokenizer"
_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long, batch string"


def signed_totals(changes: DataFrame) -> DataFrame:
    """What changes (action, source, lang, tokenizer, n_tokens, old_tokens) add to each total.

    An "insert" adds a document and its tokens, a "delete" takes both away, and a
    "revise" replaces ``old_tokens`` by ``n_tokens``. Null counts are 0; any other
    action, null included, changes nothing. Null keys form totals of their own.
    """
    new, old = (F.coalesce(c, F.lit(0)) for c in ("n_tokens", "old_tokens"))
    action = F.col("action")
    documents = F.when(action == "insert", 1).when(action == "delete", -1).otherwise(0)
    tokens = F.when(action == "insert", new).when(action == "delete", -new).when(action == "revise", new - old).otherwise(0)
    return changes.groupBy(*KEYS).agg(F.sum(documents).alias("documents"), F.sum(tokens).alias("tokens"))


def commit_changes(changes: DataFrame, table: str, batch: str) -> bool:
    """Adds a batch of changes to the totals at ``table``; False if it was there already.

    A batch is a folder of its own that counts once Spark has marked it as complete.
    So a batch that failed half-way can be sent again, and one that arrives twice
    counts once. Repeated rows inside a batch are changes of their own.
    """
    spark = changes.sparkSession
    path = f"{table.rstrip('/')}/batch={batch}"
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark):
        return False
    signed_totals(changes).write.mode("overwrite").parquet(path)
    return True


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """Current documents and tokens by source, language and tokenizer version.

    Groups without documents or tokens left are gone. The work grows with the number
    of batches and groups, not with the documents behind them.
    """
    rows = spark.read.schema(_SCHEMA).parquet(table)
    return rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter(
        "documents != 0 or tokens != 0")
