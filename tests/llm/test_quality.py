import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlake.llm.quality import jensen_shannon, judge_quality, measure

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, kept string, words int"


def base_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    n, repeats = len(words), len(repeated)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeats,
            n < 10 or 100 * repeats > 20 * n)


def test_counts_and_verdicts(spark):
    rng = random.Random(4)
    plain = lambda n: " ".join(rng.choice(["the", "of", "and", "to", "river", "Stone", "émile", "walks,"]) for _ in range(n))
    good = [plain(rng.randint(60, 300)) for _ in range(60)]
    junk = ["".join(rng.choice("ab#*$%&<> \n") for _ in range(2000)) for _ in range(3)]
    odd = [None, "", " \n\t ", "one two", "a b c d e f " * 9, "a a a a a a a a a a a a", "x\ny\nx\n\n \nx z", "é " * 12 + "🙂",
           plain(40) + "\n" + plain(12) * 2, " lead  and\x0btrail\r\n" * 3]
    rows = list(enumerate(good + junk + odd))
    docs = spark.createDataFrame([(i, t, "en", "x", 1) for i, t in rows], SCHEMA)
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    for i, t in rows:
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == base_counts(t), t
    assert all(got[i].kept for i in range(60) if not got[i].base_failed)
    assert not any(got[i].kept for i in range(60, 63))
    assert judge_quality(docs.limit(0)).count() == 0


def test_character_classes_are_disjoint(spark):
    text = "Ab é É я Я 中 7 #|\t.,"
    docs = spark.createDataFrame([(1, text, "en", "x", 1)], SCHEMA)
    assert measure(docs).first().classes == [1, 3, 3, 1, 8, 2, 2]


def test_rare_languages_are_not_judged_by_others(spark):
    rng = random.Random(5)
    text = lambda words: " ".join(rng.choice(words.split()) + str(rng.randrange(99)) for _ in range(90))
    english = [(i, text("the of and river stone walks"), "en", "x", 1) for i in range(3000)]
    russian = [(5000 + i, text("и в не река камень идёт"), "ru", "x", 1) for i in range(25)]
    greek = [(6000 + i, text("και το να ποτάμι πέτρα"), "el" if i else None, "x", 1) for i in range(3)]
    docs = spark.createDataFrame(english + russian + greek, SCHEMA)
    assert judge_quality(docs).filter("not kept").count() == 0


def test_another_language_does_not_shelter_junk(spark):
    """Made-up fragment lists without function words stay far from English, whatever other language is there."""
    rng = random.Random(6)
    text = lambda words, n: " ".join(rng.choice(words.split()) if rng.random() < 0.5 else f"{rng.choice('abcdefgh')}ord" * 2 for _ in range(n))
    english = [(i, text("the of and to in is", 300), "en", "x", 1) for i in range(100)]
    polish = [(1000 + i, text("się nie że jest który są", 300).replace("ord", "ść"), "pl", "x", 1) for i in range(100)]
    junk = [(2000 + i, " | ".join(f"{rng.choice('KLMN')}t{rng.randrange(10**6)}" for _ in range(150)), "en", "x", 1) for i in range(5)]
    got = judge_quality(spark.createDataFrame(english + polish + junk, SCHEMA)).filter("not kept and not base_failed")
    assert {r.doc_id for r in got.collect()} == {r[0] for r in junk}


def test_jensen_shannon(spark):
    p, q = [0.5, 0.5, 0.0], [0.25, 0.0, 0.75]
    half = lambda a: sum(x * math.log2(x / ((x + y) / 2)) for x, y in zip(*a, strict=True) if x)
    array = lambda x: F.array(*map(F.lit, x))
    got = spark.range(1).select(jensen_shannon(array(p), array(q)), jensen_shannon(array(p), array(p)),
                                jensen_shannon(array([1.0, 0.0]), array([0.0, 1.0]))).first()
    assert list(got) == pytest.approx([math.sqrt((half((p, q)) + half((q, p))) / 2), 0, 1])


def test_a_language_without_letters_is_no_obstacle(spark):
    from marketlake.llm.quality import judge_quality

    rows = [(i, " ".join(str(7 * i * n % 997) for n in range(60)), "zxx") for i in range(1, 30)]
    assert judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).count() == 29
