"""Words of UTF-8 documents as arrays.

A word is a longest run of bytes other than the six ASCII white-space bytes,
with A-Z lower-cased. Documents come as Arrow columns and are handled a
megabyte at a time: one pass of array operations finds the words and gives
each a 64-bit code (a polynomial hash of its bytes), so later steps compare
and count numbers instead of strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# A fixed odd base (and its inverse modulo 2**64) and a random value per byte.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64, kept for the next call."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        size = 1 << max(CHUNK_BYTES, int(n)).bit_length()
        known = np.full(size, base, dtype=np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        _POWERS[base] = known
    return known[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """h with h[i] the hash of the first i bytes; see span_hashes."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * powers(_BASE, len(data)), out=out[1:])
    return out


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes; one-to-one."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from start to end, equal wherever they stand."""
    return mixed((prefix[end] - prefix[start]) * powers(_INVERSE, len(prefix))[start])


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the n+1 offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(data: np.ndarray, offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``size`` bytes; a longer row is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


@dataclass
class Words:
    """Words of some documents in order. ``data`` holds the lower-cased bytes,
    ``doc`` each word's row."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    codes: np.ndarray
    docs: int

    def text(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()

    def per_doc(self) -> np.ndarray:
        return np.bincount(self.doc, minlength=self.docs)


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the rows that ``offsets`` cuts out of ``data``; none crosses rows."""
    docs = len(offsets) - 1
    data = _LOWER[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none, none.astype(np.uint64), docs)
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    doc = np.searchsorted(offsets, start, "right") - 1
    return Words(data, start, end, doc, span_hashes(prefix_hashes(data), start, end), docs)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each ``size`` words in a row within a document, and their first
    words. A document of fewer words has them all as one shingle."""
    n = words.per_doc()
    first = np.cumsum(n) - n
    at = np.arange(len(words.codes))
    left = (first + n)[words.doc] - at
    keep = (left >= size) | ((at == first[words.doc]) & (n[words.doc] < size))
    codes = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words.codes, np.zeros(size, np.uint64)])
    for k in range(size):
        part = padded[k : k + len(at)]
        codes = codes * np.uint64(0xD1342543DE82EF95) + np.where(left > k, part, np.uint64(k))
    at = np.flatnonzero(keep)
    return mixed(codes[at]), at


def flat(made: list | np.ndarray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of all words one after another, and each word's count."""
    if isinstance(made, np.ndarray):
        return made.reshape(-1), np.full(len(made), made.shape[1])
    sizes = np.fromiter(map(len, made), np.int64, len(made))
    if made and isinstance(made[0], np.ndarray):
        return np.concatenate(made), sizes
    return np.fromiter(chain.from_iterable(made), dtype, int(sizes.sum())), sizes


class WordTable:
    """Values worked out once for each distinct word that a worker meets.

    ``make`` gets a list of distinct words as bytes and returns a sequence of
    values for each word, or a matrix with a row for each. Beyond ``limit``
    words the table starts afresh, which bounds its memory and changes no
    result.
    """

    def __init__(self, make: Callable[[list[bytes]], list | np.ndarray], dtype: type, limit: int = 250_000) -> None:
        self.make, self.dtype, self.limit = make, dtype, limit
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[int, int] = {}
        self.sizes = np.zeros(1024, np.int64)
        self.starts = np.zeros(1024, np.int64)
        self.values = np.zeros(4096, self.dtype)
        self.used = 0

    def _add(self, codes: list[int], words: list[bytes]) -> None:
        made = self.make(words)
        values, sizes = flat(made, self.dtype)
        first, total = len(self.rows), len(values)
        while len(self.sizes) < first + len(made):
            self.sizes, self.starts = (np.concatenate([x, np.zeros_like(x)]) for x in (self.sizes, self.starts))
        while len(self.values) < self.used + total:
            self.values = np.concatenate([self.values, np.zeros_like(self.values)])
        self.sizes[first : first + len(made)] = sizes
        self.starts[first : first + len(made)] = self.used + np.cumsum(sizes) - sizes
        self.values[self.used : self.used + total] = values
        self.used += total
        self.rows.update(zip(codes, range(first, first + len(made)), strict=True))

    def find(self, words: Words) -> np.ndarray:
        """Row of the table for each word."""
        if len(self.rows) > self.limit:
            self._clear()
        distinct, first, back = np.unique(words.codes, return_index=True, return_inverse=True)
        codes = distinct.tolist()
        known = self.rows
        new = [i for i, c in enumerate(codes) if c not in known]
        if new:
            raw, at = words.data.tobytes(), first[new]
            self._add([codes[i] for i in new], [raw[a:b] for a, b in zip(words.start[at].tolist(), words.end[at].tolist(), strict=True)])
        return np.fromiter(map(known.__getitem__, codes), np.int64, len(codes))[back]

    def expand(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All values of the given rows, one after another, and each row's count."""
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[rows] - (ends - sizes), sizes) + np.arange(int(ends[-1]) if len(ends) else 0)
        return self.values[at], sizes
