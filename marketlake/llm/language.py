"""Language of a text: known words first, character n-grams for the rest."""

from __future__ import annotations

from functools import partial, reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text import IS_SPACE, find_words, map_texts, mix, text_bytes

_U = np.uint64
#: ASCII characters other than letters end a word here.
_BREAK = IS_SPACE.copy()
_BREAK[:128] = True
_BREAK[[*range(65, 91), *range(97, 123)]] = False
_LOWER = np.where(np.isin(np.arange(256), np.arange(65, 91)), np.arange(256) + 32, np.arange(256))
_BYTE = np.where(_BREAK, _U(0), mix(_LOWER.astype(_U) + _U(1)))
#: Longest n-gram of bytes, and the longest run of bytes that can be one word. Longer
#: runs are text written without spaces.
LONGEST, WORD_BYTES = 6, 64
#: So many n-grams of an unseen run weigh as much as a word.
WORD_GRAMS = 8


class Features(NamedTuple):
    """Sorted codes of words and n-grams with a log10 frequency per language."""

    code: np.ndarray
    weight: np.ndarray


def _ngrams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the ``size``-byte runs of each word, and the word of each. A space
    stands before and after a word."""
    lengths = ends - starts + 2
    n = np.maximum(lengths - size + 1, 0)
    of = np.repeat(np.arange(len(n)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    code = np.full(len(of), size, dtype=_U)
    for k in range(size):
        place = at + k - 1
        inside = (place >= 0) & (place < lengths[of] - 2)
        byte = np.where(inside, _LOWER[data[np.where(inside, starts[of] + place, 0)]], 32)
        code = code << _U(8) | byte.astype(_U)
    return mix(code), of


def _learn(batch: pa.RecordBatch, languages: list[str]) -> pa.RecordBatch:
    """Counts of words and n-grams by language."""
    data, bounds = text_bytes(batch.column("text"))
    words = find_words(data, bounds, _BREAK, _BYTE)
    lang = np.array([languages.index(x) for x in batch.column("lang").to_pylist()], dtype=np.int64)
    lang = np.repeat(lang, np.diff(words.bounds))
    pair, first, n = np.unique(words.hashes * _U(len(languages)) + lang.astype(_U), return_index=True, return_counts=True)
    codes, langs, counts, kinds = [words.hashes[first]], [lang[first]], [n], [np.zeros(len(n), dtype=np.int64)]
    for size in range(1, LONGEST + 1):
        code, of = _ngrams(data, words.starts[first], words.ends[first], size)
        both, at = np.unique(code ^ mix(lang[first][of].astype(_U)), return_inverse=True)
        one = np.zeros(len(both), dtype=np.int64)
        one[at] = np.arange(len(at))
        codes.append(code[one])
        langs.append(lang[first][of][one])
        counts.append(np.bincount(at, weights=n[of], minlength=len(both)).astype(np.int64))
        kinds.append(np.full(len(both), size))
    code, lang, n, kind = map(np.concatenate, (codes, langs, counts, kinds))
    return pa.record_batch([pa.array(code.view(np.int64)), pa.array(kind), pa.array(lang), pa.array(n)],
                           ["code", "size", "lang", "n"])


def _look_up(features: Features, code: np.ndarray) -> np.ndarray:
    place = np.minimum(np.searchsorted(features.code, code), len(features.code) - 1)
    return np.where(features.code[place] == code, place, -1)


def _predict(batch: pa.RecordBatch, model: list[Features], languages: list[str]) -> pa.RecordBatch:
    data, bounds = text_bytes(batch.column("text"))
    words = find_words(data, bounds, _BREAK, _BYTE)
    hashes, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
    score = np.zeros((len(hashes), len(languages)))
    left = np.arange(len(hashes))
    if len(model[0].code):
        place = np.where(words.ends[first] - words.starts[first] <= WORD_BYTES, _look_up(model[0], hashes), -1)
        score[place >= 0] = model[0].weight[place[place >= 0]]
        left = np.flatnonzero(place < 0)
    for size in range(LONGEST, 0, -1):  # a word takes the longest n-grams that any of its own matches
        if not len(left) or not len(model[size].code):
            continue
        code, of = _ngrams(data, words.starts[first[left]], words.ends[first[left]], size)
        place = _look_up(model[size], code)
        of, place = of[place >= 0], place[place >= 0]
        hits = np.bincount(of, minlength=len(left))
        for lang in range(len(languages)):
            total = np.bincount(of, weights=model[size].weight[place, lang], minlength=len(left))
            score[left, lang] = total / np.clip(hits, 1, WORD_GRAMS)
        left = left[hits == 0]
    of = np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))
    total = np.stack([np.bincount(of, weights=score[inverse, k], minlength=batch.num_rows)
                      for k in range(len(languages))], axis=1)
    chance = 10.0 ** np.maximum(total - total.max(axis=1, keepdims=True), -300)
    best = total.argmax(axis=1)
    sure = (chance / chance.sum(axis=1, keepdims=True))[np.arange(len(best)), best]
    return pa.record_batch([batch.column("doc_id"), batch.column("held_out"),
                            pa.array([languages[b] for b in best], pa.string()), pa.array(sure)],
                           ["doc_id", "held_out", "lang_pred", "score"])


def identify_language(docs: DataFrame, is_training: Column, least_share: float = 1e-6) -> DataFrame:
    """The language of every whole text, learned from ``docs`` (doc_id, text, lang).

    A word seen in training adds the logarithm of its frequency in each language.
    An unseen one adds the mean over its longest character n-grams that were seen,
    from six bytes down to one, once for every eight of them. So does a run too long
    for a word, as in languages without spaces; all of it counts. Words are runs of
    letters, A-Z lower-cased. Every
    training text is counted; a word or n-gram gets weights of its own if it makes
    up at least ``least_share`` of its kind in one of the languages. So each language adds
    at most 1 / ``least_share`` of each, and a rare one keeps its words however much
    text the others have.

    Returns a row per row of ``docs``: doc_id, held_out (not ``is_training``),
    lang_pred and score, the probability of that language among those learned. A
    text that is null or has no letter is "und" with score 0, as are all texts if
    nothing could be learned. Ties go to the language that sorts first.
    """
    rows = docs.select("doc_id", "text", "lang", (~F.coalesce(is_training, F.lit(False))).alias("held_out"))
    training = rows.filter("not held_out and lang is not null and text is not null").select("text", "lang")
    languages = sorted(r.lang for r in training.select("lang").distinct().collect())
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    none = "doc_id", "held_out", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score")
    if not languages:
        return rows.select(*none)
    counts = map_texts(training, "text", partial(_learn, languages=languages), "code long, size long, lang long, n long")
    by_language = [F.sum(F.when(F.col("lang") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(len(languages))]
    columns = [f"n{k}" for k in range(len(languages))]
    sums = counts.groupBy("size", "code").agg(*by_language).withColumn("n", sum(F.col(c) for c in columns))
    sums = sums.filter("n > 1").persist()
    totals = {r["size"]: [r[f"sum({c})"] or 0 for c in columns] for r in sums.groupBy("size").sum(*columns).collect()}
    model = []
    for size in range(LONGEST + 1):
        total = np.array(totals.get(size, [0] * len(languages)), dtype=float)
        counts_here = reduce(or_, [(F.col(c) > 0) & (F.col(c) >= least_share * float(n)) for c, n in zip(columns, total, strict=True)])
        table = sums.filter((F.col("size") == size) & counts_here).select("code", *columns).toArrow()
        code = table.column("code").to_numpy().view(_U)
        seen = np.stack([table.column(c).to_numpy() for c in columns], axis=1)
        order = np.argsort(code)
        model.append(Features(code[order], np.log10((seen[order] + 0.5) / (total + 1))))
    sums.unpersist()
    known = map_texts(rows.filter(has_letter).select("doc_id", "held_out", "text"), "text",
                      partial(_predict, model=model, languages=languages),
                      "doc_id long, held_out boolean, lang_pred string, score double")
    return known.union(rows.filter(~has_letter).select(*none))
