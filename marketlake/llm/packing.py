"""Packing token ids of documents into rows of one length, for training.

Best fit, longest first: each document goes to the fullest row that has room for it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlake.llm.pieces import OwnRule, vocabulary
from marketlake.llm.text import chunks

#: Tokens that are packed together; more would fill rows hardly better.
GROUP_TOKENS = 8 << 20


class RoomIndex:
    """Rows by free room in a segment tree, to find the least room that suffices."""

    def __init__(self, capacity: int) -> None:
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = self.size + room
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes a row with the least room of at least ``need``; (row, room) or None."""
        node = self.size + need
        while not self.count[node]:
            while node & 1:  # a right child: all smaller rooms are behind, go up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node *= 2
            node += not self.count[node]
        room = node - self.size
        self._add(room, -1)
        return self.rows[room].pop(), room


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of item numbers, longest items first; no length exceeds ``capacity``."""
    index, rows = RoomIndex(capacity), []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = index.take(lengths[item])
        if found is None:
            found = len(rows), capacity
            rows.append([])
        row, room = found
        rows[row].append(item)
        index.put(row, room - lengths[item])
    return rows


def _pack(segments: list[tuple[int | None, int, np.ndarray]], length: int, padding: int) -> pa.RecordBatch:
    """segments: document, offset in it, ids."""
    rows = best_fit([len(s[2]) for s in segments], length)
    out: list[list] = [[], [], [], [], []]
    for row in rows:
        parts = [segments[i] for i in row]
        sizes = [len(p[2]) for p in parts]
        free = length - sum(sizes)
        ids = np.concatenate([*(p[2] for p in parts), np.full(free, padding, np.int32)])
        positions = np.concatenate([np.arange(n, dtype=np.int32) for n in [*sizes, free]])
        for column, value in zip(out, (ids.tobytes(), positions.tobytes(), np.cumsum([0, *sizes]).tolist(),
                                       [p[0] for p in parts], [p[1] for p in parts]), strict=True):
            column.append(value)
    types = pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())
    return pa.record_batch([pa.array(c, t) for c, t in zip(out, types, strict=True)],
                           ["ids", "positions", "cu_seqlens", "doc_ids", "offsets"])


def _pack_partition(batches: Iterable[pa.RecordBatch], model: bytes, length: int, padding: int,
                    end: int) -> Iterator[pa.RecordBatch]:
    vocab, segments, held = vocabulary(model, OwnRule), [], 0
    for batch in chunks(batches, "text"):
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            ids = np.append(np.frombuffer(vocab.encode(text or ""), np.int32), np.int32(end))
            for at in range(0, len(ids), length):
                segments.append((doc, at, ids[at:at + length]))
            held += len(ids)
            if held >= GROUP_TOKENS:
                yield _pack(segments, length, padding)
                segments, held = [], 0
    if segments:
        yield _pack(segments, length, padding)


def pack_documents(docs: DataFrame, model_path: str, length: int = 4096, padding: int = 0, end: int = 2) -> DataFrame:
    """Token ids of ``docs`` (doc_id, text), packed into rows of ``length``.

    Every document is its SentencePiece ids and the id ``end``; a null or empty text
    is that end alone. One longer than a row is cut into full rows and a rest, and no
    id is lost. Each partition packs its own documents. Returns for each row:

    * ``ids``: ``length`` 32-bit integers, filled up with ``padding``
    * ``positions``: as many, starting from 0 again with each segment and the padding
    * ``cu_seqlens``: where segments start, and where the last one ends
    * ``doc_ids`` and ``offsets``: the document of each segment, and the place there of its first id

    The binary columns are little-endian and stack into matrices with numpy's
    ``frombuffer``. Repeated rows are packed each time; other columns are ignored.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_pack_partition, model=model, length=length, padding=padding, end=end),
        "ids binary, positions binary, cu_seqlens array<int>, doc_ids array<long>, offsets array<long>")
