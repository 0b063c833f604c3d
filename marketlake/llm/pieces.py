"""SentencePiece ids of whole texts by a streaming Viterbi search, and back.

The search needs the scores of the last few positions only, as many as the longest
piece has characters. Ids leave as soon as all paths that are still open run
through one boundary, so memory stays bounded on texts of any length.
"""

from __future__ import annotations

import re
from array import array
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text import list_array, map_texts, spans

SPACE = "▁"
_CACHED_WORDS = 1_000_000
_NEVER = float("-inf")


class Vocabulary:
    """Pieces of a SentencePiece model with their scores.

    A character without a piece becomes its UTF-8 bytes if the model has byte
    pieces, and the unknown id otherwise.
    """

    def __init__(self, model: bytes) -> None:
        self.library = spm = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(spm.get_piece_size())
        plain = [i for i in ids if not (spm.is_control(i) or spm.is_unknown(i) or spm.is_byte(i) or spm.is_unused(i))]
        self.pieces = {spm.id_to_piece(i): (spm.get_score(i), i) for i in plain}
        self.bytes = {int(spm.id_to_piece(i)[3:5], 16): i for i in ids if spm.is_byte(i)}
        self.unknown = spm.unk_id()
        self.penalty = min((s for s, _ in self.pieces.values()), default=0.0) - 10
        self.longest = max(map(len, self.pieces), default=1)
        self.begins = {p[:n]: _NEVER for p in self.pieces for n in range(1, len(p))} | {
            p: score for p, (score, _) in self.pieces.items()}  # pieces, and what pieces begin with
        self.texts = [b""] * len(ids)
        for piece, (_, i) in self.pieces.items():
            self.texts[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.texts[i] = bytes([byte])
        self.parts = re.compile(self._part())
        self.words: dict[str, bytes] = {}

    def _part(self) -> str:
        """Pattern of the parts of a text that no piece crosses: most models keep
        pieces inside a word, and have none with a line end."""
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            return "(?s).+"
        if any("\n" in piece for piece in self.pieces):
            return f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+"
        return f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+"

    def search(self, text: str) -> array:
        """Ids of the segmentation with the highest total score; of equal ones, the
        one whose last piece is longest."""
        find, pieces, longest, penalty = self.begins.get, self.pieces, self.longest, self.penalty
        size, done, begin, out = len(text), 0, 0, array("i")
        best = [0.0] + [_NEVER] * min(size, 5 * longest)  # of the positions from `done` on
        start = [0] * len(best)
        while True:
            known = done + len(best) - 1
            stop = size if known == size else known - longest
            for begin in range(begin, stop):
                score = best[begin - done]
                if score == _NEVER:
                    continue
                for end in range(begin + 1, min(begin + longest, size) + 1):
                    found = find(text[begin:end])
                    if found is None:
                        break
                    if score + found > best[end - done]:
                        best[end - done], start[end - done] = score + found, begin
                if score + penalty > best[begin + 1 - done] and text[begin] not in pieces:
                    best[begin + 1 - done], start[begin + 1 - done] = score + penalty, begin
            begin = stop
            boundary = size if stop == size else self._meeting(best, start, done, stop)
            self._commit(text, start, done, boundary, out)
            if boundary == size:
                return out
            best, start = best[boundary - done:], start[boundary - done:]
            done = boundary
            more = min(size - done, max(5, len(best) // longest + 2) * longest) + 1 - len(best)
            best += [_NEVER] * more
            start += [0] * more

    @staticmethod
    def _meeting(best: list[float], start: list[int], done: int, stop: int) -> int:
        """The last boundary that all paths have in common that end at ``stop`` or later."""
        heads = {done + i for i in range(stop - done, len(best)) if best[i] > _NEVER}
        while len(heads) > 1:
            last = max(heads)
            heads.remove(last)
            heads.add(start[last - done])
        return heads.pop()

    def _commit(self, text: str, start: list[int], done: int, end: int, out: array) -> None:
        path = []
        while end > done:
            path.append(text[start[end - done]:end])
            end = start[end - done]
        for piece in reversed(path):
            found = self.pieces.get(piece)
            if found:
                out.append(found[1])
            elif self.bytes:
                out.extend([self.bytes[x] for x in piece.encode()])
            else:
                out.append(self.unknown)

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers. Parts that were met before are looked up."""
        if not text:
            return b""
        words, out = self.words, []
        for part in self.parts.findall(SPACE + text.replace(" ", SPACE)):
            ids = words.get(part)
            if ids is None:
                ids = self.search(part).tobytes()
                if len(part) <= 64 and len(words) < _CACHED_WORDS:  # frequent words come early
                    words[part] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids."""
        return b"".join(map(self.texts.__getitem__, ids.tolist()))[1:].decode(errors="replace")


class OwnRule(Vocabulary):
    """Segments each part by the rule the model was made with, merges or scores, as
    the SentencePiece library does."""

    def search(self, text: str) -> array:
        if text == SPACE:
            return array("i", [self.library.piece_to_id(SPACE)])
        if text[0] == SPACE:  # the library puts a space before a text
            return array("i", self.library.encode(text[1:].replace(SPACE, " ")))
        return array("i", self.library.encode("\n" + text)[len(self.library.encode("\n")):])


_LOADED: dict[tuple[type, int], Vocabulary] = {}


def vocabulary(model: bytes, kind: type[Vocabulary] = Vocabulary) -> Vocabulary:
    """The vocabulary of a model, read once in each Python worker."""
    key = kind, hash(model)
    if key not in _LOADED:
        _LOADED[key] = kind(model)
    return _LOADED[key]


def _encode(batch: pa.RecordBatch, model: bytes, kind: type[Vocabulary]) -> pa.RecordBatch:
    vocab = vocabulary(model, kind)
    texts = batch.column("text").to_pylist()
    ids = [vocab.encode(t or "") for t in texts]
    exact = [vocab.decode(np.frombuffer(i, np.int32)) == (t or "") for i, t in zip(ids, texts, strict=True)]
    bounds = spans(np.array([len(i) // 4 for i in ids], dtype=np.int64))
    found = [list_array(np.frombuffer(b"".join(ids), np.int32), bounds), pa.array(np.diff(bounds)), pa.array(exact)]
    kept = [c for c in batch.schema.names if c not in ("doc_id", "text")]
    return pa.record_batch([batch.column("doc_id"), *found, *[batch.column(c) for c in kept]],
                           ["doc_id", "ids", "n_ids", "exact", *kept])


def encode_texts(docs: DataFrame, model_path: str, own_rule: bool = False, position: Column | None = None) -> DataFrame:
    """SentencePiece ids of every text of ``docs`` (doc_id, text).

    Returns doc_id, ids, n_ids and ``exact``: whether decoding the ids gives the text
    back (it does unless the text holds the mark that stands for a space, or a
    character without a piece in a model without byte pieces). A null or empty text
    has no ids. Rows stay as they are, repeated ones too; other columns are ignored.

    Ids maximise the total score of the pieces. That is how unigram models segment;
    with the scores of a BPE model, a text can get other pieces than by its merges. With
    ``own_rule`` the ids are those that the SentencePiece library gives for the model.
    A ``position`` is passed on as a column of that name.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    kept = [] if position is None else [position.cast("long").alias("position")]
    return map_texts(docs.select("doc_id", "text", *kept), "text",
                     partial(_encode, model=model, kind=OwnRule if own_rule else Vocabulary),
                     "doc_id long, ids array<int>, n_ids long, exact boolean" + ", position long" * len(kept))


def _count(batch: pa.RecordBatch, model: bytes) -> pa.RecordBatch:
    vocab = vocabulary(model, OwnRule)
    n = [len(vocab.encode(t or "")) // 4 for t in batch.column("text").to_pylist()]
    return pa.record_batch([batch.column("doc_id"), batch.column("source"), batch.column("lang"), pa.array(n, pa.int64()),
                            batch.column("digest")], ["doc_id", "source", "lang", "n_tokens", "digest"])


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Number of SentencePiece ids of every text of ``docs`` (doc_id, text, source, lang),
    0 for a null one, with a ``digest`` that equal texts share."""
    with open(model_path, "rb") as file:
        model = file.read()
    rows = docs.select("doc_id", "text", "source", "lang", F.sha2("text", 256).alias("digest"))
    return map_texts(rows, "text", partial(_count, model=model),
                     "doc_id long, source string, lang string, n_tokens long, digest string")


def _decode(batch: pa.RecordBatch, model: bytes) -> pa.RecordBatch:
    vocab = vocabulary(model)
    texts = [None if i is None else vocab.decode(np.array(i, dtype=np.int32)) for i in batch.column("ids").to_pylist()]
    return pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """The texts (doc_id, text) of rows of ids (doc_id, ids); null ids give a null text."""
    with open(model_path, "rb") as file:
        model = file.read()
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: (_decode(b, model) for b in batches),
                                                      "doc_id long, text string")
