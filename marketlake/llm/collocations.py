"""Phrases whose words occur together far more often than by chance.

Tasks count phrases in hash containers under a shallow trie of word ids. A trie
that grows too large hands over whole subtrees as sorted runs, and Spark merges
the runs of each prefix. Only phrases in which every pair of words is frequent are
counted, which loses none: no phrase is more frequent than its parts. Pairs are sifted
by short hashes first.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.sieve import Filter, build_filter
from marketlake.llm.text import BYTE_VALUES, chunks, find_words, map_texts, mix, text_bytes
from marketlake.session import cut_lineage

_U = np.uint64
#: What ends a piece of text; words of a piece are parted by spaces and tabs.
_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[[*b".,;:!?\n\v\f\r"]] = True
_PARTS_WORDS = _ENDS_PIECE.copy()
_PARTS_WORDS[[9, 32]] = True
_VALUES = np.where(_PARTS_WORDS, _U(0), BYTE_VALUES)
_COUNTS = "lang string, phrase string, n long"
UNKNOWN = "und"
#: Enough to tell most pairs apart. Pairs that share a hash are only counted in vain.
PAIR_BITS = 40


class Branch(dict):
    """A node of the trie: word id to the branch or container below."""


class PhraseTrie:
    """Counts of phrases, which are the four-byte ids of their words in a row.

    A container counts what follows the words above it. One with over ``burst`` entries
    becomes a branch with a container for each next word.
    """

    def __init__(self, burst: int = 4096):
        self.root, self.burst, self.size = Branch(), burst, 0

    def add(self, phrase: bytes, n: int) -> None:
        branch, at = self.root, 4
        while type(below := branch.get(phrase[at - 4:at])) is Branch:
            branch, at = below, at + 4
        if below is None:
            below = branch[phrase[at - 4:at]] = {}
        rest = phrase[at:]
        if rest in below:
            below[rest] += n
            return
        below[rest] = n
        self.size += 1
        if len(below) > self.burst:
            parted = branch[phrase[at - 4:at]] = Branch()
            for rest, n in below.items():
                parted.setdefault(rest[:4], {})[rest[4:]] = n

    def spill(self, most: int = 0) -> Iterator[tuple[bytes, int]]:
        """Removes whole subtrees, the largest first, until ``most`` phrases are left.
        Gives each as a sorted run of its phrases and counts."""
        for word in sorted(self.root, key=lambda w: -_phrases(self.root[w])) if most else sorted(self.root):
            if self.size <= most:
                break
            run = list(_in_order(self.root.pop(word), word))
            self.size -= len(run)
            yield from run


def _phrases(below: dict) -> int:
    return sum(map(_phrases, below.values())) if type(below) is Branch else len(below)


def _in_order(below: dict, words: bytes) -> Iterator[tuple[bytes, int]]:
    for rest in sorted(below):
        if type(below) is Branch:
            yield from _in_order(below[rest], words + rest)
        else:
            yield words + rest, below[rest]


class Tokens(NamedTuple):
    """Words of some texts: hash with language, first byte and end, text, and whether
    the next word follows in the same piece."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    of: np.ndarray
    linked: np.ndarray


def _tokens(texts: pa.Array, langs: pa.Array) -> Tokens:
    data, bounds = text_bytes(texts)
    words = find_words(data, bounds, _PARTS_WORDS, _VALUES)
    of = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    named = langs.dictionary_encode()
    seeds = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in named.dictionary.to_pylist()], dtype=_U)
    ended = np.cumsum(_ENDS_PIECE[data[bounds[0]:bounds[-1]]], dtype=np.int64)
    linked = np.zeros(len(of), dtype=bool)
    last = words.ends[:-1] - 1 - bounds[0]  # a word's last byte ends no piece
    linked[:-1] = (of[1:] == of[:-1]) & (ended[last] == ended[words.starts[1:] - bounds[0]])
    codes = mix(words.hashes + seeds[named.indices.to_numpy()][of]) if len(of) else words.hashes
    return Tokens(codes, words.starts, words.ends, of, linked)


def longer(codes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word."""
    return mix(codes * _U(3) + following + _U(1))


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    tokens, data = _tokens(batch.column("text"), batch.column("lang")), text_bytes(batch.column("text"))[0]
    _, at, n = np.unique(tokens.codes, return_index=True, return_counts=True)
    spans = zip(tokens.starts[at].tolist(), tokens.ends[at].tolist(), strict=True)
    return pa.record_batch([batch.column("lang").take(pa.array(tokens.of[at])),
                            pa.array([data[a:b].tobytes().lower().decode() for a, b in spans], pa.string()), pa.array(n)],
                           ["lang", "phrase", "n"])


def _code_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The hash of each word, as made from running text."""
    return pa.record_batch([pa.array(_tokens(batch.column("phrase"), batch.column("lang")).codes.view(np.int64))], ["code"])


def _count_pairs(batches: Iterator[pa.RecordBatch], known: Filter, most: int) -> Iterator[pa.RecordBatch]:
    """How often pairs of known words share the upper ``PAIR_BITS`` bits of their hash."""
    held, size = [np.zeros(0, _U)], 0

    def rows() -> pa.RecordBatch:
        codes, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch([pa.array(codes.view(np.int64)), pa.array(n)], ["code", "n"])

    for batch in chunks(batches, "text"):
        tokens = _tokens(batch.column("text"), batch.column("lang"))
        fits = known.has(tokens.codes)
        pairs = longer(tokens.codes[:-1], tokens.codes[1:])[tokens.linked[:-1] & fits[:-1] & fits[1:]]
        held.append(pairs >> _U(64 - PAIR_BITS))
        size += len(pairs)
        if size > most:
            yield rows()
            held, size = [np.zeros(0, _U)], 0
    yield rows()


def _count_phrases(batches: Iterator[pa.RecordBatch], longest: int, known: Filter, most: int) -> Iterator[pa.RecordBatch]:
    """Phrases of two to ``longest`` words in which every pair is known."""
    trie, ids, names = PhraseTrie(), {}, []

    def rows(run: Iterator[tuple[bytes, int]]) -> Iterator[pa.RecordBatch]:
        found = list(run)
        for i in range(0, len(found), 100_000):
            part = [(np.frombuffer(phrase, ">u4").tolist(), n) for phrase, n in found[i:i + 100_000]]
            yield pa.record_batch([pa.array([names[p[0]][0] for p, _ in part], pa.string()),
                                   pa.array([" ".join([names[w][1] for w in p]) for p, _ in part], pa.string()),
                                   pa.array([n for _, n in part], pa.int64())], ["lang", "phrase", "n"])

    for batch in chunks(batches, "text"):
        tokens, data = _tokens(batch.column("text"), batch.column("lang")), text_bytes(batch.column("text"))[0]
        words, at, word = np.unique(tokens.codes, return_index=True, return_inverse=True)
        local = np.full(len(words), -1)
        codes = longer(tokens.codes[:-1], tokens.codes[1:])
        fits = pair_fits = tokens.linked[:-1] & known.has(codes)
        for width in range(2, longest + 1):
            if width > 2:
                codes = longer(codes[:-1], tokens.codes[width - 1:])
                fits = fits[:-1] & pair_fits[width - 2:]
            places = np.flatnonzero(fits)
            _, first, n = np.unique(codes[places], return_index=True, return_counts=True)
            phrases = word[places[first][:, None] + np.arange(width)]
            for w in np.unique(phrases[local[phrases] < 0]).tolist():
                i, code = at[w], int(words[w])
                if code not in ids:
                    ids[code] = len(names)
                    names.append((batch.column("lang")[int(tokens.of[i])].as_py(),
                                  data[tokens.starts[i]:tokens.ends[i]].tobytes().lower().decode()))
                local[w] = ids[code]
            raw, step = local[phrases].astype(">u4").tobytes(), 4 * width
            for i, times in enumerate(n.tolist()):
                trie.add(raw[i * step:(i + 1) * step], times)
        if trie.size > most:
            yield from rows(trie.spill(most // 2))
    yield from rows(trie.spill())


def frequent_phrases(docs: DataFrame, longest: int, least: int, most_in_trie: int = 1_000_000) -> DataFrame:
    """(lang, phrase, n, width) of all phrases of up to ``longest`` words that occur ``least``
    times or more in a language, and all single words. ``docs`` has no null ``lang``."""
    words = cut_lineage(map_texts(docs, "text", _count_words, _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
    frequent = map_texts(words.filter(F.col("n") >= least), "phrase", _code_words, "code long")
    known = build_filter(cut_lineage(frequent))
    pairs = docs.mapInArrow(lambda batches: _count_pairs(batches, known, 8 * most_in_trie), "code long, n long")
    frequent = pairs.groupBy("code").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    known_pairs = build_filter(cut_lineage(frequent.select(F.shiftleft("code", 64 - PAIR_BITS).alias("code"))))

    runs = docs.mapInArrow(lambda batches: _count_phrases(batches, longest, known_pairs, most_in_trie), _COUNTS)
    # one partition merges all runs of a prefix of two words
    merged = cut_lineage(runs.withColumn("prefix", F.substring_index("phrase", " ", 2)).repartition("lang", "prefix").groupBy(
        "lang", "prefix", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))
    return words.select("lang", "phrase", "n", F.lit(1).alias("width")).union(
        merged.select("lang", "phrase", "n", F.size(F.split("phrase", " ")).alias("width")))


def mine_collocations(docs: DataFrame, longest: int = 5, least: int = 100, best: int = 2000, absorb: int = 100) -> DataFrame:
    """The ``best`` phrases of each language by how far their parts attract each other.

    Texts (text, lang) are split into pieces at ``.,;:!?`` and line ends, pieces into
    words at spaces and tabs; A-Z are lower-cased. Phrases of 2 to ``longest`` words that
    occur ``least`` times are candidates. Cut in two, a phrase scores 1000 * a * n / (l * r),
    rounded down: ``a`` counts the phrase, ``l`` and ``r`` its parts and ``n`` all words of
    the language. The cut with the lowest score counts, the first of equal ones. A
    candidate is dropped if a longer one around it has ``absorb`` per cent of its count.

    Returns lang, rank, phrase, a, l, r, n and score, by score, then count, then phrase. A
    null language is "und", a null text empty. Repeated rows count each time; other columns
    are ignored. Words are told apart by 64-bit hashes while they are counted.
    """
    rows = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    phrases = frequent_phrases(rows, longest, least)
    totals = phrases.filter("width = 1").groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = cut_lineage(phrases.filter(F.col("n") >= least))
    candidates = frequent.filter("width > 1")

    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("width") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("width") - size + 1), lambda at: F.array_join(F.slice("words", at, size), " "))))
    around = candidates.filter("width > 2").withColumn("words", words).select(
        "lang", F.col("n").alias("longer"), F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(
            F.max("longer").alias("longer"))
    kept = candidates.join(around, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < absorb * F.col("n")))

    cut = kept.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("width") - 1)).alias("k")).withColumn(
        "left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    part = lambda phrase, n: frequent.select("lang", F.col("phrase").alias(phrase), F.col("n").alias(n))
    scored = cut.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
    exact = lambda c, digits: F.col(c).cast(f"decimal({digits},0)")
    scored = scored.withColumn("above", F.lit(1000).cast("decimal(4,0)") * exact("a", 16) * exact("total", 16)).withColumn(
        "below", exact("l", 16) * exact("r", 16)).withColumn("score", F.expr("above div below"))
    lowest = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", rank.cast("long")).filter(
        F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
