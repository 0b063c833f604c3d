"""Small filters of many hashes, sent to every task to leave out most of what can't match."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_U = np.uint64


class Filter(NamedTuple):
    """Bits at the places of known hashes. Unknown ones rarely pass, known ones always."""

    bits: np.ndarray

    def has(self, codes: np.ndarray) -> np.ndarray:
        place = codes >> _U(65 - len(self.bits).bit_length() - 6)
        return (self.bits[place >> _U(6)] >> (place & _U(63)) & _U(1)).astype(bool)


def build_filter(codes: DataFrame, most_bits: int = 1 << 27) -> Filter:
    """A filter of the hashes in ``code``, with 16 to 32 bits for each and ``most_bits`` (16 MB)
    in all. Beyond that more unknown hashes pass, which costs time but no result."""
    size = min(most_bits, 1 << max(6, (16 * codes.count()).bit_length()))
    place = F.shiftrightunsigned("code", 65 - size.bit_length())
    rows = codes.groupBy(F.shiftright(place, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(code, {65 - size.bit_length()}) & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(size // 64, dtype=_U)
    bits[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().view(_U)
    return Filter(bits)
