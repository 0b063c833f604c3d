import random
import re
from hashlib import sha256

import pytest

from marketlake.llm.decontaminate import shared_passages

SCHEMA = "doc_id long, text string, key long, words string, length int, start int, mark int"
ITEMS = "item_id long, text string, length string, of int"


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(docs, items, length):
    out = []
    for doc_id, text in docs:
        has, hit, ids = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            n = min(length, len(w))
            for passage in {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else ():
                for i in range(len(has) - n + 1):
                    if tuple(has[i:i + n]) == passage:
                        hit |= set(range(i, i + n))
                        ids |= {str(item_id)} if item_id is not None else set()
        out.append((doc_id, len(has), len(hit), len(ids), sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)))
    return out


def run(spark, docs, items, **options):
    docs = spark.createDataFrame([(*d, 1, "x", 2, 3, 4) for d in docs], SCHEMA)
    items = spark.createDataFrame([(*i, "x", 1) for i in items], ITEMS)
    return [tuple(r) for r in shared_passages(docs, items, **options).collect()]


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r))


@pytest.mark.parametrize("length, most_sent", [(10, 1_000_000), (10, 0), (4, 1_000_000), (1, 1_000_000)])
def test_equals_brute_force(spark, length, most_sent):
    rng = random.Random(length)
    text = lambda n, vocabulary: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.randint(0, 30), "a b c É é ü9".split())) for i in range(12)] + [(100, "a"), (None, text(20, "ab")), (3, text(15, "bc"))]
    docs = []
    for i in range(40):
        parts = [text(rng.randint(0, 12), "a b c d É".split())]
        for _, item in rng.sample(items, rng.randint(0, 3)):
            w = item.split(" ")
            at = rng.randrange(len(w))
            parts += [rng.choice([" ", ", ", "\n"]).join(w[at:at + rng.randint(5, 20)]).upper().replace("Ü", "ü"), text(2, "xy")]
        docs.append((i, "-".join(parts)))
    assert in_order(run(spark, docs, items, length=length, most_sent=most_sent)) == in_order(brute_force(docs, items, length))


def test_every_passage_of_full_length_is_found_and_no_shorter_one(spark):
    w = [f"w{i}" for i in range(40)]
    items = [(1, " ".join(w))]
    docs = [(i, " ".join(["x", *w[i:i + 10], "y"])) for i in range(31)] + [(99, " ".join(["x", *w[3:12], "y"]))]
    found = dict((r[0], r[2]) for r in run(spark, docs, items))
    assert found.pop(99) == 0 and set(found.values()) == {10}


def test_odd_rows(spark):
    passage = "one two three four five six seven eight nine ten"
    long = "a " * 100_000 + passage
    docs = [(None, passage), (1, None), (1, passage), (1, passage), (2, ""), (3, "?!"), (4, long), (5, "a " * 30)]
    items = [(7, passage + " eleven"), (7, passage), (8, None), (9, " . "), (10, "a " * 12)]
    assert in_order(run(spark, docs, items)) == in_order(brute_force(docs[:6], items, 10) + [
        (4, 100_010, 100_010, 2, sha256(b"10,7").hexdigest(), True), (5, 30, 30, 1, sha256(b"10").hexdigest(), True)])
    assert run(spark, [], items) == []
    assert {r[2] for r in run(spark, docs, [])} == {0}
