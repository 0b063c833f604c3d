import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketlake.llm.mixing import mix_sources, training_order

SCHEMA = "doc_id long, text string, source string, size string, shard string"


def made_up_docs(spark):
    rng = random.Random(2)
    sources = ["a", "b", "c", "hot", "é", None, "tiny"]
    rows = [(i, " ".join("x" * rng.randint(1, 9) for _ in range(rng.randint(0, 300))), rng.choice(sources[:6] + ["hot"] * 6))
            for i in range(900)]
    rows += [(900, None, "a"), (901, "", "empty"), (902, "one two", "tiny")]
    return rows, spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def shared_out(sizes, weights, most):
    """Targets by handing the excess on until none is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped, target = set(), {}
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        free = [s for s in names if s not in capped]
        target = {s: most * sizes[s] if s in capped else left * weight[s] / sum(weight[x] for x in free) for s in names}
        over = {s for s in free if target[s] > most * sizes[s]}
        if not over:
            return target
        capped |= over


def test_mix_meets_targets(spark):
    rows, docs = made_up_docs(spark)
    words = {i: len((t or "").split()) for i, t, _ in rows}
    source = {i: s for i, _, s in rows}
    sizes = Counter()
    for i in words:
        sizes[source[i]] += words[i]
    want = shared_out(sizes, (5, 2, 1), 3)
    mix = mix_sources(docs)
    got, taken = mix.collect(), defaultdict(int)
    assert len(got) == len(rows)
    for r in got:
        assert (r["size"], r.source_size) == (words[r.doc_id], sizes[source[r.doc_id]])
        assert r.target == pytest.approx(want[source[r.doc_id]])
        assert 0 <= r.taken <= 3 * r["size"] and all(0 <= p.time <= 1 for p in r.passes)
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))
    # sources whose weight falls come early, those whose weight grows come late
    times = defaultdict(list)
    for r in got:
        times[source[r.doc_id]] += [p.time for p in r.passes]
    assert sum(times["a"]) / len(times["a"]) < 0.45 and sum(times["c"]) / len(times["c"]) > 0.55
    ordered = training_order(docs, mix)
    assert ordered.columns == docs.columns and ordered.count() == sum(len(r.passes) for r in got)


def test_every_pass_over_a_source_has_an_order_of_its_own(spark):
    rows = [(i, "one two three", "a") for i in range(60)] + [(100 + i, "word " * 50, "b") for i in range(40)]
    passes = {r.doc_id: r.passes for r in mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    orders = [sorted(range(60), key=lambda i: passes[i][n].time) for n in range(3)]
    assert orders[0] != orders[1] != orders[2] != orders[0]
    # each pass takes every document before the next one begins
    assert all(max(passes[i][n].time for i in range(60)) < min(passes[i][n + 1].time for i in range(60)) for n in range(2))


def test_passes_of_all_sources_form_one_order(spark):
    rows, docs = made_up_docs(spark)
    docs = docs.union(docs.filter("doc_id % 50 = 0")).union(docs.filter("doc_id < 9").withColumn("doc_id", F.lit(None).cast("long")))
    mix = mix_sources(docs).collect()
    found = sorted(p for r in mix for p in r.passes)
    assert len(mix) == docs.count() and [p.time for p in found] == sorted(p.time for p in found)
    ends = [p.position + p.words for p in found]
    assert [p.position for p in found] == [0, *ends[:-1]] and ends[-1] == sum(r.taken for r in mix)
    assert sorted(map(str, mix)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))
