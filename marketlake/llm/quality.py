"""Quality rules: plain limits on a text, and how far its letters and common words
lie from those of any language in the corpus."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import cut_lineage

#: Character classes; what none of them matches is its own class.
CLASSES = (r"[a-z]", r"\p{Lu}", r"[\p{L}&&[^a-z\p{Lu}]]", r"[0-9]", r"[\x20\x09-\x0D]", r"[.,;:!?'\"()-]")
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
#: How many of its most frequent words tell a language.
N_COMMON = 25


def common_words(docs: DataFrame, least_words: int) -> dict[str, list[str]]:
    """The words, lower-cased, that most texts of each language contain."""
    words = docs.select("lang", F.split(F.lower("text"), r"[\x20\x09-\x0D]+").alias("words")).filter(
        F.col("lang").isNotNull() & (F.size("words") >= least_words))
    counts = words.select("lang", F.explode(F.array_distinct("words")).alias("word")).groupBy("lang", "word").count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    out: dict[str, list[str]] = {}
    for r in counts.filter(F.col("word").rlike(r"\p{L}")).withColumn("rank", rank).filter(F.col("rank") <= N_COMMON).collect():
        out.setdefault(r.lang, []).append(r.word)
    return out


def measure(docs: DataFrame, common: Collection[str] = ()) -> DataFrame:
    """Counts of each text: n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, the histogram ``classes``, and how often it has each of the
    ``common`` words."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "lang", text.alias("text"),
                       F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"))
    windows = F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))),
        lambda word, i: F.xxhash64(word, *[F.get("words", i + k) for k in range(1, WINDOW)]))
    rows = rows.withColumn("windows", windows)
    # places of the windows, those with equal words next to each other; most texts repeat none
    in_order = F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                      F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    rows = rows.withColumn("in_order", in_order).drop("windows")
    near = lambda j: F.get("in_order", j)["h"]
    again = F.filter("in_order", lambda w, j: w["h"].eqNullSafe(near(j - 1)) | w["h"].eqNullSafe(near(j + 1)))
    rows = rows.withColumn("again", F.sort_array(F.transform(again, lambda w: w["i"]))).drop("in_order")
    covered = F.transform("again", lambda at, j: F.least(F.lit(WINDOW), F.get("again", j + 1) - at))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.withColumns({
        "lines": lines, "hits": F.filter(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda w: w.isin(*common)),
        "counts": F.array(*[F.regexp_count("text", F.lit(c)) for c in CLASSES])})
    total = lambda array: F.aggregate(array, F.lit(0), lambda a, x: a + x)
    found = F.array_distinct("hits")
    return rows.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(total(covered), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.concat("counts", F.array(F.length("text") - total("counts"))).alias("classes"),
        F.map_from_arrays(found, F.transform(found, lambda w: F.size("hits") - F.size(F.array_remove("hits", w))))
        .alias("common"))


def shares(counts: Column) -> Column:
    """A histogram as shares of its sum."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.transform(counts, lambda x: x / F.greatest(total, F.lit(1.0)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares: 0 if equal, 1 if disjoint."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def references(good: DataFrame, common: dict[str, list[str]], least_documents: int) -> dict[str, Column]:
    """The mean shares of character classes and of its own common words of each language."""
    means = [F.avg(shares(F.col("classes"))[i]) for i in range(len(CLASSES) + 1)]
    classes = good.groupBy("lang").agg(F.count("*").alias("n"), F.array(*means).alias("classes")).filter(
        F.col("n") >= least_documents).collect()
    if not classes:
        return {}
    own = F.create_map(*[x for r in classes for x in (
        F.lit(r.lang), F.array(*map(F.lit, common.get(r.lang, []))).cast("array<string>"))])
    words = good.select("lang", "n_words", F.explode("common").alias("word", "times")).filter(
        F.array_contains(own[F.col("lang")], F.col("word"))).groupBy("lang", "word").agg(F.sum(F.col("times") / F.col("n_words")))
    total = {(lang, word): x for lang, word, x in words.collect()}
    out = {}
    for r in classes:
        words = common.get(r.lang, [])  # none if its texts have no letters
        each = [total.get((r.lang, w), 0.0) / r.n for w in words]
        out[r.lang] = F.struct(F.lit(r.classes).alias("classes"), F.array(*map(F.lit, words)).cast("array<string>").alias("words"),
                               F.lit([*each, max(0.0, 1 - sum(each))]).alias("common"))
    return out


def distances(known: dict[str, Column]) -> Column:
    """Distances of a measured text from each language: by character classes and by common words."""
    share = lambda w: F.coalesce(F.try_element_at("common", w), F.lit(0)) / F.greatest("n_words", F.lit(1))
    # in two steps, as Spark evaluates an expression again wherever a lambda names it
    found = F.transform(F.array(*known.values()), lambda r: F.struct(
        r.alias("mean"), F.transform(r["words"], share).alias("common")))
    rest = lambda common: F.greatest(F.lit(0.0), 1 - F.aggregate(common, F.lit(0.0), lambda a, x: a + x))
    return F.transform(found, lambda f: F.struct(
        jensen_shannon(shares(F.col("classes")), f["mean"]["classes"]).alias("classes"),
        jensen_shannon(F.concat(f["common"], F.array(rest(f["common"]))), f["mean"]["common"]).alias("words")))


def judge_quality(docs: DataFrame, most_class_distance: float = 0.25, most_word_distance: float = 0.3,
                  least_words: int = 50, least_documents: int = 20) -> DataFrame:
    """Says which documents (doc_id, text, lang) to keep, and why not.

    A text fails the base rules with fewer than ten words, or if over a fifth of them
    lie in five-word windows that it repeats. Otherwise its shares of character
    classes and of common words are held against each language's mean, learned, like
    the common words, from all its documents. A text of ``least_words`` words or more
    is dropped if no language is near by both measures; shorter ones say too little
    and stay. A language with fewer than ``least_documents`` documents of that length
    that pass the base rules gives no reference; the base rules alone decide on its
    documents, and on those whose language is null.

    Returns a row per row of ``docs``: doc_id, the counts of ``measure``, base_failed,
    class_distance, word_distance (to the nearest language, 0 without any) and kept. A
    null text is empty. Other columns are ignored.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    common = common_words(docs, least_words)
    rows = cut_lineage(measure(docs, {w for words in common.values() for w in words}).withColumn("base_failed", failed))
    known = references(rows.filter(~F.col("base_failed") & F.col("lang").isNotNull() & (F.col("n_words") >= least_words)),
                       common, least_documents)
    nearest = F.struct(*[F.lit(0.0).alias(c) for c in ("far", "classes", "words")])
    if known:
        nearest = F.array_min(F.transform(distances(known), lambda d: F.struct(
            F.greatest(d["classes"] / most_class_distance, d["words"] / most_word_distance).alias("far"), d["classes"], d["words"])))
    comparable = F.coalesce(F.col("lang").isin(list(known)), F.lit(False)) & (F.col("n_words") >= least_words)
    return rows.withColumn("nearest", nearest).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.col("nearest.classes").alias("class_distance"), F.col("nearest.words").alias("word_distance"),
        (~F.col("base_failed") & ~(comparable & (F.col("nearest.far") > 1))).alias("kept"))
