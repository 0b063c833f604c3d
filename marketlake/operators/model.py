"""Next-bar direction model over stored features.

Labels come from the preferred candles: a bar is *up* when the next bar of its
series closes higher. Features are the wide feature matrix (missing or
non-finite values become 0). Training uses bars before a time cut-off (the
80th percentile of bar times) and the model scores every bar, so held-out
accuracy is measured on later bars only. Training and scoring are Spark ML
stages, distributed like any other plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake import schemas as S
from marketlake.functions.jsonfields import is_finite


def direction_labels(bars: DataFrame) -> DataFrame:
    """(symbol, interval, timestamp, up): 1.0 when the next bar closes higher, null for the newest bar."""
    nxt = F.lead("close").over(Window.partitionBy("symbol", "interval").orderBy("timestamp"))
    return bars.select("symbol", "interval", "timestamp",
                       F.when(nxt.isNotNull(), (nxt > F.col("close")).cast("double")).alias("up"))


def train_and_score(matrix: DataFrame, labels: DataFrame, names: Sequence[str] = S.ALL_FEATURES,
                    train_share: float = 0.8) -> DataFrame:
    """Scored bars: probability_up, predicted_up, the actual label and the split. Without
    any labelled bar there is nothing to learn from, and no bar gets a prediction."""
    clean = [F.when(F.col(n).isNotNull() & is_finite(F.col(n)), F.col(n)).otherwise(F.lit(0.0)).alias(n)
             for n in names]
    data = matrix.select("symbol", "interval", "timestamp", *clean).join(
        labels, ["symbol", "interval", "timestamp"], "left")
    cut = data.filter(F.col("up").isNotNull()).agg(
        F.percentile_approx(F.unix_micros("timestamp"), train_share)).first()[0]
    if cut is None:
        return data.select("symbol", "interval", "timestamp", F.lit(None).cast("double").alias("probability_up"),
                           F.lit(None).cast("boolean").alias("predicted_up"), (F.col("up") == 1.0).alias("actual_up"),
                           F.lit("test").alias("split"))
    split = F.when(F.unix_micros("timestamp") <= F.lit(cut), F.lit("train")).otherwise(F.lit("test"))
    data = data.withColumn("split", split)
    train = data.filter((F.col("split") == "train") & F.col("up").isNotNull())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(names), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="up", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(data)
    prob = F.element_at(vector_to_array(F.col("probability")), 2)
    return scored.select("symbol", "interval", "timestamp", prob.alias("probability_up"),
                         (F.col("prediction") == 1.0).alias("predicted_up"),
                         (F.col("up") == 1.0).alias("actual_up"), "split")


def holdout_accuracy(scored: DataFrame) -> DataFrame:
    """One row: accuracy and count over labelled test bars."""
    test = scored.filter((F.col("split") == "test") & F.col("actual_up").isNotNull())
    return test.agg(F.avg((F.col("predicted_up") == F.col("actual_up")).cast("double")).alias("accuracy"),
                    F.count(F.lit(1)).alias("bars"))
