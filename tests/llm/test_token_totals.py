import random
from collections import Counter

from marketlake.llm.token_totals import commit_changes, read_totals

SCHEMA = "action string, source string, lang string, tokenizer string, n_tokens long, old_tokens long, tokens string"


def test_totals_follow_the_documents(spark, scratch):
    rng, live, number = random.Random(8), {}, 0
    for batch in range(4):
        rows = []
        for _ in range(80):
            kind = rng.choice(["insert", "insert", "delete", "revise"])
            if kind == "insert" or not live:
                number += 1
                live[number] = [rng.choice(["a", "b", None]), rng.choice(["en", None]), "v1", rng.choice([0, 5, 70])]
                rows.append(("insert", *live[number], None, "x"))
            elif kind == "delete":
                rows.append(("delete", *live.pop(rng.choice(list(live))), None, "x"))
            else:
                doc = live[rng.choice(list(live))]
                old, doc[3] = doc[3], rng.randint(0, 99)
                rows.append(("revise", *doc, old, "x"))
        rows += [(None, "a", "en", "v1", 1000, None, "x"), ("insert", "gone", "en", "v1", None, None, "x"),
                 ("delete", "gone", "en", "v1", None, None, "x")]
        changes = spark.createDataFrame(rows, SCHEMA)
        assert commit_changes(changes, f"{scratch}/t", str(batch))
        assert not commit_changes(changes, f"{scratch}/t", str(batch))
        documents, tokens = Counter(), Counter()
        for source, lang, version, n in live.values():
            documents[source, lang, version] += 1
            tokens[source, lang, version] += n
        got = {tuple(r)[:3]: tuple(r)[3:] for r in read_totals(spark, f"{scratch}/t").collect()}
        assert got == {k: (documents[k], tokens[k]) for k in documents}


def test_empty_batch(spark, scratch):
    commit_changes(spark.createDataFrame([], SCHEMA), f"{scratch}/t", "none")
    assert read_totals(spark, f"{scratch}/t").count() == 0
