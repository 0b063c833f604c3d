import random

from pyspark.sql import functions as F

from marketlake.llm.language import identify_language

SCHEMA = "doc_id long, text string, lang string, score string"
#: Syllables of made-up languages.
SYLLABLES = {"aa": "ba ko ti mu re sol", "bb": "schr ung ein pfe lich ü", "cc": "ción os ña el qu ez"}


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(6)
    word = lambda s: "".join(rng.choice(SYLLABLES[s].split()) for _ in range(rng.randint(1, 4)))
    rows = [(i, " ".join(word(s) for _ in range(rng.randint(2, 60))), s)
            for i in range(600) for s in [rng.choice(list(SYLLABLES))]]
    odd = [(600, None, "aa"), (601, "", "bb"), (602, "12 %% 3.5", None), (603, "日本", None), (604, "BAKOTI " * 9, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA)
    got = {r.doc_id: r for r in identify_language(docs, F.col("doc_id") % 4 != 2).collect()}
    assert len(got) == len(rows + odd)
    held = [(i, s) for i, _, s in rows if got[i].held_out]
    assert 100 < len(held) < 200 and sum(got[i].lang_pred == s for i, s in held) > 0.97 * len(held)
    assert [got[i].lang_pred for i in (600, 601, 602, 604)] == ["und", "und", "und", "aa"]
    assert got[603].lang_pred in SYLLABLES and all(0 <= r.score <= 1 for r in got.values())


def test_all_of_a_text_without_spaces_counts(spark):
    """Texts that open with a quotation in another language keep their own."""
    rng = random.Random(7)
    run = lambda first, n: "".join(chr(first + rng.randrange(60)) for _ in range(n))
    rows = [(i, run((0x3041, 0x4E00)[i % 2], 400), ("aa", "bb")[i % 2], "x") for i in range(40)]
    mixed = [(100 + i, run((0x4E00, 0x3041)[i % 2], 30) + run((0x3041, 0x4E00)[i % 2], 400), ("aa", "bb")[i % 2], "x")
             for i in range(10)]
    got = identify_language(spark.createDataFrame(rows + mixed, SCHEMA), F.col("doc_id") < 100).filter("held_out").collect()
    assert {r.doc_id: r.lang_pred for r in got} == {r[0]: r[2] for r in mixed}


def test_a_rare_language_keeps_its_words_beside_a_common_one(spark):
    """Both languages share nine words of ten; only the tenth tells them apart."""
    rng = random.Random(8)
    text = lambda own: " ".join(rng.choice(["bako", "timu", "sela"]) if rng.random() < 0.9 else own for _ in range(100))
    rows = [(i, text("no"), "bb", "x") if i % 100 == 0 else (i, text("neno"), "aa", "x") for i in range(2000)]
    asked = [(10_000 + i, text(("no", "neno")[i % 2]), ("bb", "aa")[i % 2], "x") for i in range(20)]
    docs = spark.createDataFrame(rows + asked, SCHEMA)
    got = identify_language(docs, F.col("doc_id") < 10_000, least_share=0.01).filter("held_out").collect()
    assert {r.doc_id: r.lang_pred for r in got} == {r[0]: r[2] for r in asked}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None, "x")], SCHEMA)
    assert identify_language(docs, F.lit(True)).first().lang_pred == "und"
    assert identify_language(docs.limit(0), F.lit(True)).count() == 0
