import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import language_model
from marketlake.llm.language_model import score_texts

SCHEMA = "doc_id long, text string, score string"


def fold():
    return F.crc32(F.col("doc_id").cast("string")) % 7


def made_up_texts(n):
    """Chains in which every word allows only three successors."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(200)]
    after = {w: rng.sample(words, 3) for w in words}
    for i in range(n):
        chain = [rng.choice(words)]
        while len(chain) < 60:
            chain.append(rng.choice(after[chain[-1]]) if rng.random() < 0.95 else f"Rare{rng.randrange(3000)}")
            if chain[-1][0] == "R":
                chain.append(rng.choice(words))
        yield i, " ".join(chain)


@pytest.mark.parametrize("group_bytes", [4 << 20, 20_000])
def test_base_is_exact_and_context_helps_on_held_out_texts(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", group_bytes)
    rows = [*made_up_texts(400), (1000, None), (1001, ""), (1002, "NEW words W1 W1")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = {r.doc_id: r for r in score_texts(docs, fold() != 2, fold() == 3).collect()}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for i, t in rows}
    held = {i for i in tokens if zlib.crc32(str(i).encode()) % 7 == 2}
    count = Counter(w for i in tokens if i not in held for w in tokens[i])
    total = sum(count.values())
    assert len(got) == len(rows)
    for i, r in got.items():
        assert (r.held_out, r.n_tokens, r.train_tokens) == (i in held, len(tokens[i]), total)
        assert r.n_known == sum(count[w] > 0 for w in tokens[i])
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in tokens[i])
        assert r.base_score == pytest.approx(base)
    unseen = [r for i, r in got.items() if i in held and i < 1000]
    assert sum(r.score for r in unseen) > 0.7 * sum(r.base_score for r in unseen)


def test_texts_that_exclude_each_other_stay_below_one(spark):
    """"a b" and its continuations by one word are different texts, so their probabilities add up to less than 1."""
    corpus = [(i, t) for i, t in enumerate(["a b c", "a b d", "b a c d", "a b c", "d d a"] * 12)]
    asked = [(100_000 + i, f"a b {w}") for i, w in enumerate(["", "a", "b", "c", "d", "unseen"])]
    is_corpus = F.col("doc_id") < 100_000
    docs = spark.createDataFrame([(*r, "") for r in corpus + asked], SCHEMA)
    got = {r.doc_id: r.score for r in score_texts(docs, is_corpus, is_corpus & (fold() == 3), order=2).collect()}
    assert 0.01 < sum(10 ** got[i] for i, _ in asked) < 1


def test_rare_ngrams_keep_their_estimates_in_a_large_corpus(spark):
    """A pair of words seen three times among 3.5 million tokens still tells what follows."""
    filler = " ".join(f"f{i % 50}" for i in range(35_000))
    pairs = [(i, f"left{i % 40} right{i % 40}") for i in range(160)]
    docs = spark.createDataFrame([(*r, "") for r in pairs + [(1000 + i, filler) for i in range(100)]], SCHEMA)
    is_pair = F.col("doc_id") < 160
    scored = score_texts(docs, ~is_pair | (F.col("doc_id") >= 40), is_pair & (F.col("doc_id") >= 120))
    held = scored.filter("held_out").collect()
    assert len(held) == 40
    assert all(r.score > r.base_score + 6 for r in held)


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA), fold() != 2, fold() == 3).count() == 0


def test_packed_numbers_come_back():
    numbers = np.concatenate([np.random.default_rng(5).integers(0, 2**64, 1000, dtype=np.uint64),
                              np.array([0, 1, 2**64 - 1], dtype=np.uint64)])
    for some in (numbers, numbers[:1], numbers[:0]):
        assert (language_model._unpack(language_model._pack(some), len(some)) == some).all()
