"""Scores of whole texts under an interpolated word n-gram model.

Maximum-likelihood estimates of several orders are mixed with weights that
depend on how often the context was seen. The weights are learned by
expectation-maximisation on texts kept out of the counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text import CHUNK_BYTES, find_words, map_texts, mix, text_bytes
from marketlake.session import cut_lineage

_U = np.uint64
#: Stand-ins for the start and the end of a text among the word hashes.
START, END = mix(np.array([1, 2], dtype=_U) << _U(60))
_CODEC = pa.Codec("zstd")
GRAM_BITS = 36  # tell apart the n-grams of several words within a slice of their hashes
_STEPS = 8  # steps of a decade in the summary of held-out ratios


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """START, the words and END of every text; the text of each."""
    words = find_words(*text_bytes(texts))
    sizes = np.diff(words.bounds) + 2
    ends = np.cumsum(sizes)
    out = np.empty(ends[-1], dtype=_U)
    inner = np.ones(len(out), dtype=bool)
    inner[ends - 1], inner[ends - sizes] = False, False
    out[inner], out[ends - 1], out[ends - sizes] = words.hashes, END, START
    return out, np.repeat(np.arange(len(sizes)), sizes)


def _store(batch: pa.RecordBatch) -> pa.RecordBatch:
    """A group of texts as one compressed value."""
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return pa.record_batch([pa.array([out.getvalue().to_pybytes()], pa.binary()), pa.array([batch.column("text").nbytes])],
                           ["texts", "size"])


def _load(group: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(group.as_buffer()).read_all()


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers with their bytes of equal weight side by side, which compress well."""
    return _CODEC.compress(numbers.astype(_U).view(np.uint8).reshape(-1, 8).T.tobytes(), asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(_CODEC.decompress(packed, 8 * n, asbytes=True), dtype=np.uint8).reshape(8, n).T.copy().view(_U)[:, 0]


class Grams(NamedTuple):
    """The n-grams of a group of texts: sorted words, then sorted n-grams of higher orders.

    ``places`` has for each order the place of the n-gram that ends at each token, -1
    where the text has none.
    """

    tokens: np.ndarray
    of: np.ndarray
    code: np.ndarray
    n_words: int
    places: list[np.ndarray]


def _grams(texts: pa.Table, order: int, slice_bits: int) -> Grams:
    """All n-grams of the texts. Those of several words have codes of ``GRAM_BITS`` bits in a slice."""
    tokens, of = _tokens(texts.column("text").combine_chunks())
    spare = _U(max(0, 64 - GRAM_BITS - slice_bits))
    code, ends = tokens, np.arange(len(tokens))
    codes, tails = [np.zeros(0, _U)], []
    for _ in range(1, order):
        code = np.concatenate([tokens[:1], mix(code[:-1] + _U(1)) * _U(3) + tokens[1:]])
        ends = ends + 1
        ends = ends[ends < len(tokens)]
        ends = ends[tokens[ends] != START]
        codes.append(mix(code[ends]) >> spare << spare)
        tails.append(ends)
    words, at = np.unique(tokens, return_inverse=True)
    places = [at]
    grams, at = np.unique(np.concatenate(codes), return_inverse=True)
    for ends in tails:
        place = np.full(len(tokens), -1)
        place[ends], at = at[:len(ends)] + len(words), at[len(ends):]
        places.append(place)
    return Grams(tokens, of, np.concatenate([words, grams]), len(words), places)


def _count_grams(part: int, texts: pa.Table, order: int, slice_bits: int) -> pa.RecordBatch:
    """Counts of a group's n-grams in its texts to fit and to tune, one row for each slice of the codes."""
    grams = _grams(texts, order, slice_bits)
    training, tuning = (texts.column(c).to_numpy().astype(bool)[grams.of] for c in ("training", "tuning"))
    fit, tune = (sum(np.bincount(place[place >= 0], weights=w[place >= 0], minlength=len(grams.code)) for place in grams.places)
                 for w in (training & ~tuning, training & tuning))
    of = (grams.code >> _U(64 - slice_bits)).astype(np.int64)
    of[:grams.n_words] -= 1 << slice_bits  # slices of words are negative
    starts = np.flatnonzero(np.diff(of, prepend=of[:1] - 1))
    runs = list(zip(starts.tolist(), [*starts[1:].tolist(), len(of)], strict=True))
    packed = [pa.array([_pack(f(a, b)) for a, b in runs], pa.binary()) for f in (
        lambda a, b: np.diff(grams.code[a:b], prepend=_U(0)), lambda a, b: fit[a:b], lambda a, b: tune[a:b])]
    return pa.record_batch([pa.array(np.full(len(starts), part)), pa.array(of[starts]), pa.array(starts),
                            pa.array([b - a for a, b in runs]), *packed],
                           ["part", "slice", "start", "n", "code", "fit", "tune"])


def _add_up(rows: pa.Table) -> pa.Table:
    """Counts in the whole corpus of the n-grams of a slice, in the order in which each
    group has them. The first row has the slice's distinct words and their counts."""
    sizes = rows.column("n").to_pylist()
    code, fit, tune = (np.concatenate([f(_unpack(x, n)) for x, n in zip(rows.column(c).to_pylist(), sizes, strict=True)])
                       for c, f in (("code", lambda x: np.cumsum(x, dtype=_U)), ("fit", np.asarray), ("tune", np.asarray)))
    code, at = np.unique(code, return_inverse=True)
    fit, tune = (np.bincount(at, weights=x).astype(np.int64) for x in (fit, tune))
    of_row = np.split(at, np.cumsum(sizes)[:-1])
    out = {"part": rows.column("part"), "start": rows.column("start"), "n": rows.column("n"),
           "fit": pa.array([_pack(fit[x]) for x in of_row], pa.binary()),
           "total": pa.array([_pack((fit + tune)[x]) for x in of_row], pa.binary())}
    words = (code != START) & (rows.column("slice")[0].as_py() < 0)
    for name, value in (("distinct", words & (fit + tune > 0)), ("fitted", fit * words), ("tuned", tune * words)):
        out[name] = np.concatenate([[value.sum()], np.zeros(len(sizes) - 1)]).astype(np.int64)
    return pa.table(out)


def _counts(grams: Grams, sums: pa.Table) -> np.ndarray:
    """The corpus's count of each n-gram of a group, then a 0 for place -1."""
    out = np.zeros(len(grams.code) + 1, dtype=np.int64)
    for start, n, packed in zip(*(sums.column(c).to_pylist() for c in ("start", "n", "counts")), strict=True):
        out[start:start + n] = _unpack(packed, n)
    return out


def _ratios(places: list[np.ndarray], count: np.ndarray, total: float) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each token its context bucket, and per order above one the estimate over
    the smoothed word frequency. The bucket joins the longest known context's order
    with the power of two of its frequency; bucket 0 has no known context."""
    word = (count[places[0]] + 1) / total
    bucket, ratios = np.zeros(len(word), dtype=np.int64), []
    for order, place in enumerate(places[1:], 1):
        seen = np.where(place >= 0, count[np.concatenate([[-1], places[order - 1][:-1]])], 0)
        bucket = np.where(seen > 0, order * 64 + np.log2(np.maximum(seen, 1)).astype(np.int64), bucket)
        ratios.append(count[place] / np.maximum(seen, 1) / word)
    return bucket, ratios


def _summarise(texts: pa.Table, sums: pa.Table, order: int, slice_bits: int, total: float) -> pa.Table:
    """Tokens of the texts to tune by bucket and rounded ratios, against the others' counts."""
    grams = _grams(texts, order, slice_bits)
    code, ratios = _ratios(grams.places, _counts(grams, sums), total)
    for ratio in ratios:
        step = np.where(ratio > 0, np.round(_STEPS * np.log10(np.maximum(ratio, 1e-12))) + 128, 0)
        code = code * 256 + np.clip(step, 0, 255).astype(np.int64)
    tuned = (texts.column("training").to_numpy() & texts.column("tuning").to_numpy()).astype(bool)[grams.of]
    code, n = np.unique(code[tuned & (grams.tokens != START)], return_counts=True)
    return pa.table({"code": code, "n": n})


def learn_weights(code: np.ndarray, n: np.ndarray, orders: int, rounds: int = 50) -> dict[int, np.ndarray]:
    """Mixture weights of each bucket (word frequency first) by expectation-maximisation."""
    ratios = np.ones((len(code), orders))
    for order in range(orders - 1, 0, -1):
        step, code = code % 256, code // 256
        ratios[:, order] = np.where(step > 0, 10.0 ** ((step - 128) / _STEPS), 0)
    weights = {}
    for bucket in np.unique(code).tolist():
        r, events = ratios[code == bucket], n[code == bucket]
        active = np.arange(orders) <= bucket // 64
        w = active / active.sum()
        for _ in range(rounds):
            share = r * w
            share /= share.sum(axis=1, keepdims=True)
            w = (events[:, None] * share).sum(axis=0) + active * 1e-3
            w /= w.sum()
        weights[bucket] = w
    return weights


def _score(texts: pa.Table, sums: pa.Table, order: int, slice_bits: int, total: float, weights: np.ndarray) -> pa.Table:
    grams = _grams(texts, order, slice_bits)
    count = _counts(grams, sums)
    bucket, ratios = _ratios(grams.places, count, total)
    w, real = weights[bucket], grams.tokens != START
    seen = count[grams.places[0]]
    base = np.log10((seen + 1) / total)
    gain = np.log10(w[:, 0] + sum(w[:, m] * r for m, r in enumerate(ratios, 1)))
    per = lambda x: np.bincount(grams.of, weights=x * real, minlength=texts.num_rows)
    return pa.table({"id": texts.column("id"), "held_out": pa.array(~texts.column("training").to_numpy().astype(bool)),
                     "n_tokens": per(1).astype(np.int64), "n_known": per(seen > 0).astype(np.int64),
                     "base_score": per(base), "score": per(base + gain)})


def score_texts(docs: DataFrame, is_training: Column, is_tuning: Column, order: int = 3,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """log10 probability of every text under a model learned from the training texts.

    Tokens are lower-cased words and an end for each text. The base model gives a
    token (c + 1) / (N + V + 1), c being its count among N training tokens with V
    distinct ones. The score mixes it with maximum-likelihood estimates of orders 2
    to ``order``; weights depend on how often the context was seen and are learned
    on the training texts where ``is_tuning`` holds, against counts of the others.

    Every n-gram of every training text counts, however rare. Texts are stored in
    groups of a few megabytes. These send their counts, packed by slices of the hashes,
    to a task for each slice and get the corpus's counts back in the same order. There
    are as many slices as groups, so no task or driver holds a model. Words are told
    apart by 64 bits; about one in 30,000 longer n-grams shares its count with another.

    Returns a row per id: held_out, n_tokens, n_known (tokens with c > 0),
    train_tokens (N), base_score and score. A null text is empty and has its end as
    only token. Rows that repeat an id are added up; rows without id are left out;
    a null condition counts as false. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                       F.coalesce(is_training, F.lit(False)).alias("training"),
                       F.coalesce(is_tuning, F.lit(False)).alias("tuning")).filter("id is not null")
    groups = cut_lineage(map_texts(rows, "text", _store, "texts binary, size long", CHUNK_BYTES).withColumn(
        "part", F.monotonically_increasing_id()))
    slice_bits = max(1, ((groups.agg(F.sum("size")).first()[0] or 0) // CHUNK_BYTES).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in zip(batch.column("part").to_pylist(), batch.column("texts"), strict=True):
                yield _count_grams(part, _load(texts), order, slice_bits)

    counts = groups.select("part", "texts").mapInArrow(
        count, "part long, slice long, start long, n long, code binary, fit binary, tune binary")
    sums = cut_lineage(counts.groupBy("slice").applyInArrow(
        _add_up, "part long, start long, n long, fit binary, total binary, distinct long, fitted long, tuned long"))
    distinct, fitted, tuned = (x or 0 for x in sums.agg(F.sum("distinct"), F.sum("fitted"), F.sum("tuned")).first())

    def with_counts(column: str, work: Callable[..., pa.Table], schema: str, *args) -> DataFrame:
        own = sums.select("part", "start", "n", F.col(column).alias("counts")).groupBy("part")
        return groups.select("part", "texts").groupBy("part").cogroup(own).applyInArrow(
            lambda group, own: work(_load(group.column("texts")[0]), own, order, slice_bits, *args), schema)

    summary = with_counts("fit", _summarise, "code long, n long", fitted + distinct + 1)
    events = summary.groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    weights = np.zeros((64 * (order + 1), order))
    for bucket in range(len(weights)):  # without held-out texts, the known orders count alike
        weights[bucket, :min(bucket // 64, order - 1) + 1] = 1 / (min(bucket // 64, order - 1) + 1)
    learned = learn_weights(events.column("code").to_numpy(), events.column("n").to_numpy(), order)
    for bucket in range(len(weights)):
        near = [b for b in learned if b // 64 == bucket // 64]
        if near:
            weights[bucket] = learned[min(near, key=lambda b: abs(b - bucket))]

    scored = with_counts("total", _score, "id long, held_out boolean, n_tokens long, n_known long, base_score double, "
                         "score double", fitted + tuned + distinct + 1, weights)
    added = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    return scored.groupBy("id").agg(F.max("held_out").alias("held_out"), *added).select(
        F.col("id").alias(id_column), "held_out", "n_tokens", "n_known",
        F.lit(fitted + tuned).cast("long").alias("train_tokens"), "base_score", "score")
