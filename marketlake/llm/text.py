"""Words of whole texts as 64-bit hashes, computed on Arrow buffers.

A word is a run of bytes other than ASCII white space. UTF-8 keeps ASCII bytes
out of longer characters, so words can be found byte by byte. Letters A-Z are
lower-cased; other letters stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WORD = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 4 << 20
_WINDOW = 1 << 20
_U = np.uint64
_BASE = 0x9E3779B97F4A7C13


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=_U)
    out[0] = 1
    return np.multiply.accumulate(out)


IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
BYTE_VALUES = np.where(IS_SPACE, _U(0), mix(_LOWER.astype(_U) + _U(1)))
_POWERS = {"up": _powers(_BASE, _WINDOW), "down": _powers(pow(_BASE, -1, 1 << 64), _WINDOW)}


class Words(NamedTuple):
    """Words of a run of texts: hash, first byte and end of each; words of text
    ``i`` are those from ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each text; null is empty."""
    column = column.cast(pa.binary()) if pa.types.is_string(column.type) else column
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), bounds


def find_words(data: np.ndarray, bounds: np.ndarray, separator: np.ndarray = IS_SPACE,
               byte_value: np.ndarray = BYTE_VALUES) -> Words:
    """Words of the texts that ``bounds`` cuts from ``data``, window by window,
    so that temporary arrays stay small whatever the length of a text. Bytes that
    separate words must have the value 0."""
    hashes, starts, ends = [np.zeros(0, _U)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at, stop = int(bounds[0]), int(bounds[-1])
    while at < stop:
        cut = min(at + _WINDOW, stop)
        while cut < stop and not (found := separator[data[cut:cut + 4096]]).any():
            cut = min(cut + 4096, stop)
        if cut < stop:
            cut += int(found.argmax())
        piece = data[at:cut]
        if len(piece) > len(_POWERS["up"]):
            _POWERS.update(up=_powers(_BASE, 2 * len(piece)), down=_powers(pow(_BASE, -1, 1 << 64), 2 * len(piece)))
        inside = ~separator[piece]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        texts = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, cut)] - at
        first[texts] = inside[texts]
        begin = np.flatnonzero(first)
        if len(begin):
            last = inside.copy()
            last[:-1] &= ~inside[1:]
            before = texts[texts > 0] - 1
            last[before] = inside[before]
            values = byte_value[piece] * _POWERS["up"][:len(piece)]
            hashes.append(mix(np.add.reduceat(values, begin) * _POWERS["down"][begin]))
            starts.append(begin + at)
            ends.append(np.flatnonzero(last) + at + 1)
        at = cut
    first_bytes = np.concatenate(starts)
    return Words(np.concatenate(hashes), first_bytes, np.concatenate(ends), np.searchsorted(first_bytes, bounds))


def chunks(batches: Iterable[pa.RecordBatch], column: str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches that hold about ``most`` bytes of text, or one text."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, side="right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def map_texts(df: DataFrame, column: str, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
              most: int = CHUNK_BYTES) -> DataFrame:
    """Applies ``work`` to slices of bounded text size, in every partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(work, chunks(batches, column, most))

    return df.mapInArrow(run, schema)


def spans(counts: np.ndarray) -> np.ndarray:
    """Offsets of consecutive runs of the given lengths, from 0 to their sum."""
    return np.concatenate([[0], np.cumsum(counts)])


def list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Lists of the values between consecutive bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``width`` words of each text as sorted hashes, with the
    bounds of each text. A shorter text has one run, all its words."""
    lower, upper = words.bounds[:-1], words.bounds[1:]
    end = np.repeat(upper, upper - lower)
    index = np.arange(len(words.hashes))
    total = words.hashes.copy()
    factor = _powers(_BASE, width + 1)
    for step in range(1, width):
        inside = np.flatnonzero(index + step < end)
        total[inside] += words.hashes[inside + step] * factor[step]
    starts_run = index <= np.maximum(np.repeat(lower, upper - lower), end - width)
    runs, total = np.cumsum(np.concatenate([[0], starts_run])), mix(total[starts_run])
    bounds = runs[words.bounds]
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        total[a:b].sort()
    new = np.ones(len(total), dtype=bool)
    new[1:] = total[1:] != total[:-1]
    new[bounds[:-1][bounds[:-1] < len(total)]] = True
    kept = np.cumsum(np.concatenate([[0], new]))
    return total[new], kept[bounds]
