"""Words and fingerprints of whole Arrow text columns, computed with numpy.

Texts are handled as UTF-8 bytes.  A column is cut into slices of whole texts
(about ``SLICE_BYTES`` each), so the arrays derived from it stay small however
many rows an Arrow batch holds; only a single text longer than that makes a
larger slice.  Fingerprints are 64-bit polynomial hashes of randomised byte
codes, the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
BASE = 0x9E3779B97F4A7C15
STEP = np.uint64(0xD6E8FEB86659FD93)

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LOWER_CODES = BYTE_CODES[LOWER]

#: Bytes of words cut at ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: Bytes of words made of ASCII letters and digits and of all non-ASCII characters.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[48:58] = WORD_BYTES[65:91] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers, _inverses = np.cumprod(up), np.cumprod(down)
    return _powers[:n], _inverses[:n]


@dataclass
class Slice:
    """Consecutive texts of a column: row ``first + i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column (null: empty) into slices of whole texts."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield Slice(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def prefix_hashes(data: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """``h`` such that ``(h[b] - h[a]) * inverse[a]`` is the hash of ``data[a:b]``."""
    h = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers(len(data))[0], out=h[1:])
    return h


@dataclass
class Words:
    """The words of a slice; those of its row ``i`` are ``rows[i]`` up to ``rows[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def words(part: Slice, kept: np.ndarray, codes: np.ndarray = LOWER_CODES) -> Words:
    """Maximal runs of ``kept`` bytes within each text, with their hashes (A-Z as a-z by default)."""
    data, n = part.data, len(part.data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = kept[data]
    edge = np.zeros(n + 1, bool)
    edge[part.offsets] = True
    now = inside[1:-1]
    starts = np.flatnonzero(now & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(now & (~inside[2:] | edge[1:])) + 1
    h = prefix_hashes(data, codes)
    hashes = mix((h[ends] - h[starts]) * powers(n + 1)[1][starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, part.offsets))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of each row, and the rows' offsets into them.

    A row of fewer words, but not none, gives one hash of its whole sequence.
    """
    w, rows = found.hashes, found.rows
    total = np.zeros(len(w), np.uint64)
    for j in range(min(size, len(w))):
        total[: len(w) - j] += w[j:] * STEP ** np.uint64(j)
    counts = np.diff(rows)
    valid = np.arange(len(w)) + size <= np.repeat(rows[1:], counts)
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        a, b = rows[row], rows[row + 1]
        total[a] = (w[a:b] * STEP ** np.arange(b - a, dtype=np.uint64)).sum() + np.uint64(b - a)
        valid[a] = True
    return mix(total[valid]), np.concatenate([[0], np.cumsum(valid)])[rows]
