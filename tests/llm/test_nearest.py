import math
import random

import pytest
from pyspark.sql import functions as F

from marketlake.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, k):
    """rows: (id, floats) that take part."""
    whole = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in rows]
    out = []
    for i, q in whole:
        if i % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in whole if j != i)
            out += [(i, n, j, -s) for n, (s, j) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [4096, 37])
def test_equals_brute_force(spark, monkeypatch, block):
    """Small blocks make many cells; three tight clusters let most of them be skipped."""
    monkeypatch.setattr(nearest, "BLOCK", block)
    rng = random.Random(5)
    centres = [[rng.uniform(-2, 2) for _ in range(8)] for _ in range(3)]
    eighth = lambda x: round(x * 64) / 64  # exact as float
    rows = [(i, [eighth(c + rng.gauss(0, 0.1)) for c in rng.choice(centres)]) for i in range(600)]
    rows += [(i, rows[7][1]) for i in range(600, 900)]  # a large group of equal vectors
    odd = [(900, None), (950, [1.0, None] * 4), (1000, [math.nan] * 8), (1050, [math.inf] * 8), (None, [1.0] * 8)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], SCHEMA)
    got = nearest.top_inner_products(df, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 5)


def test_few_rows_and_none(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0], ""), (1, [1.0], ""), (2, [], "")], SCHEMA)
    got = nearest.top_inner_products(df, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 65536), (0, 2, 2, 0)]
    assert nearest.top_inner_products(df.limit(0), F.lit(True)).count() == 0


def test_packed_queries_are_never_broadcast(spark):
    """Spark would judge them by the size of the rows they are packed from."""
    df = spark.range(3000).selectExpr("id as vec_id", "array(cast(id % 7 as float), cast(id % 11 as float), cast(id as float)) as embedding")
    got = nearest.top_inner_products(df, F.col("vec_id") % 50 == 0)
    assert got.count() == 300
    got.collect()
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()
