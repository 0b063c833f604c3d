import random
import re
from collections import Counter

import numpy as np
import pytest

from marketlake.llm.collocations import PhraseTrie, frequent_phrases, mine_collocations
from marketlake.llm.sieve import Filter

SCHEMA = "doc_id long, text string, lang string, n long, phrase string, score long, width int"


def phrase_counts(docs, longest):
    counts = {}
    for text, lang in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\v\f\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            for k in range(1, longest + 1):
                counts.setdefault(lang or "und", Counter()).update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    return counts


def brute_force(docs, longest, least, best, absorb):
    out = []
    for lang, f in phrase_counts(docs, longest).items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        absorbed = {p[i:i + k] for p, c in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                    if 100 * c >= absorb * f[p[i:i + k]]}
        rows = []
        for p, a in candidates.items():
            if p not in absorbed:
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(rows)[:best], 1)]
    return out


def table(spark, docs):
    return spark.createDataFrame([(1, *d, 7, "x", 8, 9) for d in docs], SCHEMA)


def some_docs(seed, n=120):
    rng = random.Random(seed)
    words = "the The of É é a bee ünd x1 - ciónga".split() + [f"rare{i}" for i in range(50)]
    fixed = ["new York city hall", "of the", "É a bee ünd x1 ciónga"]
    docs = []
    for _ in range(n):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(0, 60))]
        docs.append(("".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for p in parts),
                     rng.choice(["en", "en", "en", "de", None])))
    return docs


@pytest.mark.parametrize("longest, least, best, absorb", [(5, 5, 2000, 100), (5, 3, 7, 80), (2, 4, 50, 100), (3, 4, 50, 100)])
def test_equals_brute_force(spark, longest, least, best, absorb):
    docs = some_docs(longest) + [(None, "en"), ("", "en"), ("...", None)]
    found = [tuple(r) for r in mine_collocations(table(spark, docs), longest, least, best, absorb).collect()]
    assert found and sorted(found) == sorted(brute_force(docs, longest, least, best, absorb))


def test_counts_do_not_depend_on_how_often_the_trie_spills(spark):
    docs = some_docs(1)
    wanted = {(lang, " ".join(p), c) for lang, f in phrase_counts(docs, 4).items() for p, c in f.items() if c >= 3 or len(p) == 1}
    for most in (1, 100, 1_000_000):
        rows = frequent_phrases(table(spark, [(t, lang or "und") for t, lang in docs]).select("text", "lang"), 4, 3, most)
        assert {tuple(r) for r in rows.select("lang", "phrase", "n").collect()} == wanted


def test_scores_beyond_64_bits_are_exact(spark):
    docs = [("a b " * 1000, "en")] * 1300
    [row] = mine_collocations(table(spark, docs), longest=2, least=1_300_000).collect()
    assert (row.phrase, row.a, row.n, row.score) == ("a b", 1_300_000, 2_600_000, 2000)


def test_empty_table(spark):
    assert mine_collocations(table(spark, [])).collect() == []


def test_trie_bursts_and_gives_sorted_runs():
    rng, trie, counts = random.Random(3), PhraseTrie(burst=4), Counter()
    for _ in range(3000):
        phrase = bytes(np.array([rng.randrange(5) for _ in range(rng.randint(1, 4))], ">u4").tobytes())
        trie.add(phrase, 2)
        counts[phrase] += 2
    assert trie.size == len(counts)
    some = list(trie.spill(trie.size // 2))
    assert trie.size <= len(counts) // 2
    runs = {}
    for phrase, n in some:
        runs.setdefault(phrase[:4], []).append(phrase)
    assert all(run == sorted(run) for run in runs.values())
    rest = list(trie.spill())
    assert rest == sorted(rest) and trie.size == 0 and dict(some + rest) == dict(counts)


def test_filter_has_what_it_was_given():
    bits = np.zeros(4, dtype=np.uint64)
    code = np.uint64(0xC000000000000000)
    bits[3] = np.uint64(1)
    assert Filter(bits).has(np.array([code, np.uint64(5)])).tolist() == [True, False]
