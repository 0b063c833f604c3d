import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from marketlake.llm.jaccard import _sketches, index_entries, most_common, plan_bands, similar_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def grams(text, width):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, width, percent):
    sets = {i: grams(t, width) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                x, y = sorted((group[a], group[b]))
                group = {k: x if v == y else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up_rows(seed):
    """Random texts, copies of them with a few words changed, and a passage many share."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    passage = [word() for _ in range(40)]
    texts = [None, "", " \n", "One", "one", "a b", "A\tb "]
    for _ in range(60):
        base = [word() for _ in range(rng.choice([5, 8, 12, 30, 80, 400]))]
        if rng.random() < 0.5:
            base[3:3] = passage
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(copy) // 25))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_brute_force(spark, width, percent):
    rows = made_up_rows(width)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, width, percent).collect()}
    assert got == brute_force(rows, width, percent)
    assert len({g for _, g in got.values()}) < len(rows) - 50


def test_repeated_rows_nulls_and_empty_table(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, None)], schema)
    assert sorted(map(tuple, similar_documents(docs).collect())) == [(1, 2, 1), (2, 0, 2)]
    assert similar_documents(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("documents", [1000, 10**9, 10**13])
def test_every_linked_pair_shares_an_entry(documents):
    """Pairs that differ as much as the threshold allows, at all sizes and index costs."""
    rng, percent = np.random.default_rng(3), 85
    bands = plan_bands(percent, documents)
    for size in [*range(1, 60), 85, 100, 138, 500, 2000]:
        for _ in range(20 if size < 100 else 3):
            small = rng.integers(0, 1 << 63, size, dtype=np.uint64)
            change = rng.integers(0, size + 1)
            while True:  # drop `change` elements, then add as many as the threshold still allows
                kept = size - change
                union = 100 * kept // percent
                if kept and union >= size:
                    break
                change -= 1
            large = np.concatenate([small[change:], rng.integers(0, 1 << 63, union - size, dtype=np.uint64)])
            keys, owners = index_entries(np.concatenate([small, large]), np.array([0, size, size + len(large)]), bands,
                                         percent)
            assert set(keys[owners == 0].tolist()) & set(keys[owners == 1].tolist()), (size, change)


def test_sketches_never_rule_out_what_two_sets_share():
    class All:
        def has(self, codes):
            return np.ones(len(codes), dtype=bool)

    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.sample(words, n)) for n in (0, 1, 20, 33, 60, 65, 128, 129, 200, 250, 390, 400)]
    found = _sketches(pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"]), 1, All()).to_pylist()
    sets = [set(t.split()) for t in texts]
    assert [r["size"] for r in found] == [len(s) for s in sets]
    most = lambda i, j: most_common(found[i]["sketch"], found[j]["sketch"], len(sets[i]), len(sets[j]))
    assert all(most(i, j) >= len(sets[i] & sets[j]) for i in range(len(texts)) for j in range(len(texts)))
    assert all(most(i, i) == len(sets[i]) for i in range(len(texts)))


def test_only_the_result_stays_on_disk(spark, scratch, monkeypatch):
    monkeypatch.setattr("marketlake.session.checkpoint_root", lambda spark: scratch)
    docs = spark.createDataFrame([(i, " ".join(f"w{i // 2}x{j}" for j in range(40))) for i in range(20)], "doc_id long, text string")
    assert similar_documents(docs).filter("component_id < doc_id").count() == 10
    assert len(list(Path(scratch).glob("rows-*/data"))) == 1
