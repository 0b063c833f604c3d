"""Documents that share passages with benchmark items, found by winnowing.

A passage of ``length`` words holds several shorter runs of words. The least of
their hashes marks the passage, on both sides alike, and neighbouring passages
mostly have the same mark. So few marks are compared, and each shared passage is
found through its own. Where marks meet, the whole passage is compared.
"""

from __future__ import annotations

from collections.abc import Collection
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.session import cut_lineage

#: What lies between words once A-Z are lower-cased: ASCII but for digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str) -> Column:
    """Words of a whole text, A-Z lower-cased; none if it is null."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def with_marks(rows: DataFrame, lengths: Collection[int]) -> DataFrame:
    """A row for each run of passages with the same mark in the ``words`` of a row.

    Adds ``length``, ``mark``, ``start`` (the first passage's first word, from 0) and
    ``runs``, the hashes of the runs in these passages; drops ``words``. A run has over
    half of a passage's words, so a passage's first and last run together are all of it.
    """
    kept = [c for c in rows.columns if c != "words"]
    marks = []
    for length in lengths:
        run, runs, least = length // 2 + 1, f"runs_{length}", f"least_{length}"
        inside = length - run  # runs after the first one in a passage
        first = lambda array, less: F.slice(array, F.lit(1), F.greatest(F.size(array) - less, F.lit(0)))
        rows = rows.withColumn(runs, F.transform(first("words", run - 1), lambda word, i: F.xxhash64(
            word, *[F.get("words", i + k) for k in range(1, run)])))
        rows = rows.withColumn(least, F.transform(first(runs, inside), lambda x, i: F.least(
            x, *[F.get(runs, i + k) for k in range(1, inside + 1)]) if inside else x))
        new = F.filter(F.transform(least, lambda x, i: F.when(~x.eqNullSafe(F.get(least, i - 1)), i)),
                       lambda i: i.isNotNull())
        rows = rows.withColumn(f"new_{length}", new)
        marks.append(F.transform(f"new_{length}", lambda i, j: F.struct(
            F.lit(length).alias("length"), F.get(least, i).alias("mark"), i.alias("start"),
            F.slice(runs, i + 1, F.coalesce(F.get(f"new_{length}", j + 1), F.size(least)) - i + inside).alias("runs"))))
    return rows.select(*kept, F.explode(F.concat(*marks)).alias("at")).select(*kept, "at.*")


def passages(marked: DataFrame) -> DataFrame:
    """The passages behind each mark: ``start``, and ``head`` and ``tail`` as hashes."""
    inside = F.col("length") - F.floor(F.col("length") / 2).cast("int") - 1
    each = F.transform(F.slice("runs", F.lit(1), F.size("runs") - inside), lambda head, i: F.struct(
        (F.col("start") + i).alias("start"), head.alias("head"), F.get("runs", i + inside).alias("tail")))
    kept = [c for c in marked.columns if c not in ("start", "runs")]
    return marked.select(*kept, F.explode(each).alias("at")).select(*kept, "at.*")


def covered(spans: Column) -> Column:
    """How many places lie in any of the spans (start, end), which are sorted."""
    state = lambda total, end: F.struct(total.cast("long").alias("total"), end.cast("int").alias("end"))
    return F.aggregate(spans, state(F.lit(0), F.lit(0)), lambda s, x: state(
        s["total"] + F.greatest(x["end"] - F.greatest(x["start"], s["end"]), F.lit(0)), F.greatest(s["end"], x["end"])))["total"]


def shared_passages(docs: DataFrame, items: DataFrame, length: int = 10, most_sent: int = 1_000_000) -> DataFrame:
    """How much of every document (doc_id, text) lies in passages of the items (item_id, text).

    A passage is ``length`` consecutive words of an item; an item with fewer words is
    one passage. Returns a row per row of ``docs``: doc_id, n_words, ``n_hit`` (words
    inside any occurrence of a passage), ``n_items`` (items with such passages),
    ``items_sha256`` (digest of their ids, sorted as text and joined by commas) and
    ``contaminated``. Null texts have no words. Items that repeat an id count as one; a
    null id adds hits but no item. Passages are compared by 128 bits of hashes. Other
    columns are ignored.

    Passages of the items go to every task if there are ``most_sent`` of them at most
    (about 100 MB); more are joined by a shuffle, with the same result.
    """
    worded = items.select(F.col("item_id").cast("string").alias("item_id"), words_of("text").alias("words")).filter(
        F.size("words") > 0)
    worded = cut_lineage(worded.withColumn("of", F.least(F.size("words"), F.lit(length))))
    lengths = sorted(r.of for r in worded.select("of").distinct().collect()) or [length]
    known = cut_lineage(passages(with_marks(worded, lengths).filter("length = of")).select(
        "item_id", "length", "mark", "head", "tail").distinct())
    send = F.broadcast if known.count() <= most_sent else lambda df: df

    # equal texts under one id have equal results, so they need no ids of their own
    key = F.xxhash64("doc_id", "text")
    marked = with_marks(docs.select(key.alias("key"), words_of("text").alias("words")), lengths)
    met = marked.join(send(known.select("length", "mark").distinct()), ["length", "mark"], "left_semi")
    hits = passages(met).join(send(known), ["length", "mark", "head", "tail"])
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    found = hits.groupBy("key").agg(covered(F.sort_array(F.collect_set(span))).alias("n_hit"),
                                    F.sort_array(F.collect_set("item_id")).alias("ids"))
    all_docs = docs.select("doc_id", key.alias("key"), F.size(words_of("text")).cast("long").alias("n_words"))
    n_hit, ids = F.coalesce("n_hit", F.lit(0)), F.coalesce("ids", F.array().cast("array<string>"))
    return all_docs.join(found, "key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
