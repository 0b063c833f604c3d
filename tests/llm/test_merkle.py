import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from marketlake.llm.merkle import merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, seen long, tree int, digest string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, source, lang, n_chars, text):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def climb(level):
    """Root of a list of nodes, and the siblings of each, level by level; None for a lone node."""
    paths, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for path, i in zip(paths, at):
            path.append((i & 1, level[i ^ 1]) if i ^ 1 < len(level) else None)
        at = [i // 2 for i in at]
        level = [h(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0], paths


def fold(node, path):
    for step in path:
        node = h(node) if step is None else h(step[1], node) if step[0] else h(node, step[1])
    return node


def expected(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append((leaf_of(*r[:5]), r))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in order:
        groups[g].sort(key=lambda x: (x[1][0] is not None, x[1][0] or 0, x[0]))
        trees[g] = climb([leaf for leaf, _ in groups[g]])
    root, above = climb([trees[g][0] for g in order])
    out = []
    for g, upper in zip(order, above):
        for (leaf, r), path in zip(groups[g], trees[g][1]):
            path = path + upper
            folded = fold(leaf_of(*r[:3], r[5], r[4]), path)
            out.append((r[0], leaf, trees[g][0], root, h(*[s[1] for s in path if s]), folded, folded == root))
    return out


def run(spark, rows, **options):
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)  # columns that also name parts of the tree
    return [tuple(r) for r in merkle_manifest(docs, {"n_chars": "seen"}, **options).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified").collect()]


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_equals_a_plain_tree(spark, levels):
    rng = random.Random(levels)
    rows = []
    for i in rng.sample(range(1000), 37):
        n = rng.choice([None, 5, 12])
        rows.append((i, rng.choice([None, "web", ""]), rng.choice(["en", "en", "en", "é", "", None]), n,
                     rng.choice([None, "", "a\nb", "ü" * 5000]), n if n is None or i % 3 else n + 1))
    found = run(spark, rows, block_levels=levels)
    assert sorted(found) == sorted(expected(rows))
    assert {r[-1] for r in found} == {True, False}


def test_repeats_null_ids_and_lone_rows(spark):
    same = (4, "s", "en", 1, "t", 1)
    rows = [same, same, same, (None, "s", "en", 1, "t", 1), (None, "s", "en", 2, "t", 2), (9, "s", "fr", 1, "t", 1)]
    key = lambda r: (r[0] or -1, *r[1:])
    assert sorted(run(spark, rows, block_levels=1), key=key) == sorted(expected(rows), key=key)
    [(_, leaf, subroot, root, proof, folded, verified)] = run(spark, [same])
    assert leaf == subroot == root == folded and proof == h() and verified
    assert run(spark, []) == []


def test_rows_are_checked_as_they_are_without_received_values(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("en").alias("lang"),
                                  F.lit(1).alias("n_chars"), F.lit("t").alias("text"))
    assert merkle_manifest(docs, block_levels=3).filter("verified").count() == 50
