"""Finding benchmark items in documents.

A window of a document as long as an item, or what is left of the document if
that is a little shorter, gets a 64-bit SimHash of its word shingles. Items are indexed by each quarter of their own SimHash and all values
near it, so a window meets every item within ``RADIUS`` bits. Fingerprints of
similar texts now and then differ in more bits, so a window also meets the
items that have one of its rarest shingles; no similar item lacks them all. For
these, the exact similarity of the weighted shingles decides. Windows that hold
too few shingles of any item to reach it are never fingerprinted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardspend.llm.words import chunks, shingles, utf8, words_of

SHINGLE, PERCENT = 5, 80
#: Fingerprints this near are always found: four blocks of 16 bits, one of
#: which then differs in at most three bits.
RADIUS, BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 15, 4, 16, 3
#: Items that are looked for in one pass over the documents.
ITEM_BLOCK = 4096


def simhashes(codes: np.ndarray, start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Fingerprint of each run of ``n`` codes from ``start`` on: a bit is set
    if it is in most of the codes."""
    edges = np.bincount(start, minlength=len(codes) + 1) - np.bincount(start + n, minlength=len(codes) + 1)
    covered = np.cumsum(edges[:-1]) > 0
    place = np.append(0, np.cumsum(covered))
    codes, start = codes[covered], place[start]
    out = np.zeros(len(start), np.uint64)
    for a in range(0, len(start), 4096):
        s, m = start[a : a + 4096], n[a : a + 4096]
        low, high = int(s.min()), int((s + m).max())
        bits = np.unpackbits(codes[low:high].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total = np.zeros((high - low + 1, 64), np.int32)
        np.cumsum(bits, axis=0, out=total[1:])
        most = 2 * (total[s + m - low] - total[s - low]) > m[:, None]
        out[a : a + 4096] = np.packbits(most, axis=1, bitorder="little").view("<u8").reshape(-1)
    return out


class ItemIndex:
    """Fingerprints and shingles of up to ``ITEM_BLOCK`` items."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.key = uuid.uuid4().hex
        words = words_of(*utf8(pa.array([text for _, text in items], pa.string())))
        codes, at = shingles(words, SHINGLE)
        doc = words.doc[at]
        n = np.bincount(doc, minlength=len(items))
        full = np.flatnonzero(n)
        start = (np.cumsum(n) - n)[full]
        self.ids = [items[i][0] for i in full]
        self.sizes = n[full]
        self.members = [np.sort(codes[a : a + m]) for a, m in zip(start, self.sizes, strict=True)]
        self.prints = simhashes(codes, start, self.sizes) if len(full) else np.zeros(0, np.uint64)
        self.known, code = np.unique(codes, return_inverse=True)
        # The items that have each known shingle, one after another.
        having = np.unique(code * max(1, len(full)) + np.repeat(np.arange(len(full)), self.sizes))
        code, self.having = np.divmod(having, max(1, len(full)))
        self.first_having = np.searchsorted(code, np.arange(len(self.known) + 1))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.known >> np.uint64(44)] = True

    def prepare(self) -> ItemIndex:
        """Add the blocks' tables; each worker makes its own."""
        masks = np.array([sum(1 << b for b in bits) for r in range(BLOCK_RADIUS + 1) for bits in combinations(range(BLOCK_BITS), r)])
        self.tables = []
        for block in range(BLOCKS):
            own = (self.prints >> np.uint64(BLOCK_BITS * block)).astype(np.int64) & 0xFFFF
            near = (own[:, None] ^ masks).reshape(-1)
            order = np.argsort(near, kind="stable")
            self.tables.append((np.searchsorted(near[order], np.arange((1 << BLOCK_BITS) + 1)), (order // len(masks)).astype(np.int32)))
        return self

    def candidates(self, prints: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows and items within ``RADIUS`` bits; ``sizes`` are those of the
        items that each window is for."""
        pairs = []
        for block, (first, items) in enumerate(self.tables):
            own = (prints >> np.uint64(BLOCK_BITS * block)).astype(np.int64) & 0xFFFF
            n = first[own + 1] - first[own]
            window = np.repeat(np.arange(len(own)), n)
            item = items[np.arange(len(window)) - np.repeat(np.cumsum(n) - n, n) + first[own][window]]
            near = (self.sizes[item] == sizes[window]) & (np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS)
            pairs.append(window[near] * len(self.ids) + item[near])
        return np.divmod(np.unique(np.concatenate(pairs)), max(1, len(self.ids)))

    def sharing(self, known: np.ndarray, start: np.ndarray, length: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows and items of ``sizes`` that may share enough shingles.
        ``known`` is each shingle's place among those of the items, or -1.

        A similar item lacks so few of a window's shingles that it has one of
        any that are more than these; the ones that fewest items have are taken.
        """
        n_having = np.append(np.diff(self.first_having), 0)[known]
        spare = length - least_shared(sizes, length) + 1
        pairs, step = [], max(1, (1 << 20) // int(length.max()))
        for a in range(0, len(start), step):
            part = slice(a, a + step)
            inside = np.arange(int(length[part].max()))
            at = np.minimum(start[part, None] + inside, len(known) - 1)
            rare = np.argsort(np.where(inside < length[part, None], n_having[at], len(self.ids) + 1), axis=1, kind="stable")
            window, rank = np.nonzero(inside < spare[part, None])
            at = at[window, rare[window, rank]]
            n = n_having[at]
            window = np.repeat(window + a, n)
            item = self.having[np.arange(len(window)) - np.repeat(np.cumsum(n) - n - self.first_having[known[at]], n)]
            fits = self.sizes[item] == sizes[window]
            pairs.append(np.unique(window[fits] * len(self.ids) + item[fits]))
        return np.divmod(np.concatenate(pairs), len(self.ids))

    def find(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """Best window of each document and item: row, item id, first word,
        number of words, similarity."""
        words = words_of(data, offsets)
        codes, at = shingles(words, SHINGLE)
        if not len(codes) or not len(self.ids):
            return
        doc, n_words = words.doc[at], words.per_doc()
        maybe = np.flatnonzero(self.maybe[codes >> np.uint64(44)])
        at_known = np.minimum(np.searchsorted(self.known, codes[maybe]), len(self.known) - 1)
        there = self.known[at_known] == codes[maybe]
        known = np.full(len(codes), -1)
        known[maybe[there]] = at_known[there]
        total = np.append(0, np.cumsum(known >= 0))
        sizes = np.unique(self.sizes)
        padded = np.append(total, np.full(int(sizes[-1]), total[-1]))
        open_at = np.flatnonzero(padded[int(sizes[-1]) : len(codes) + int(sizes[-1])] - total[:-1] >= least_shared(sizes[0], 0))
        left = np.searchsorted(doc, doc[open_at], "right") - open_at
        starts, lengths, wanted = [], [], []
        for n in sizes.tolist():
            # Near its end, a document's whole rest is the window.
            length = np.minimum(left, n)
            near = total[open_at + length] - total[open_at] >= least_shared(n, length)
            starts.append(open_at[near])
            lengths.append(length[near])
            wanted.append(np.full(len(starts[-1]), n))
        start, length, size = (np.concatenate(x) for x in (starts, lengths, wanted))
        if not len(start):
            return
        order = np.argsort(start, kind="stable")
        start, length, size = start[order], length[order], size[order]
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        near, alike = self.candidates(simhashes(codes, start, length), size), self.sharing(known, start, length, size)
        for window, item in sorted({*zip(*(x.tolist() for x in near), strict=True), *zip(*(x.tolist() for x in alike), strict=True)}):
            a, m = int(start[window]), int(length[window])
            shared = common(np.sort(codes[a : a + m]), self.members[item])
            every = m + int(size[window]) - shared
            if 100 * shared >= PERCENT * every:
                key, found = (int(doc[a]), item), (shared / every, -a, m)
                best[key] = max(best.get(key, found), found)
        first = np.searchsorted(words.doc, np.arange(words.docs))
        for (row, item), (similarity, a, m) in sorted(best.items()):
            yield row, self.ids[item], int(at[-a] - first[row]), min(m + SHINGLE - 1, int(n_words[row])), similarity


def least_shared(size: int, length: np.ndarray | int) -> np.ndarray:
    """How many shingles a window of ``length`` must share with an item of
    ``size`` to be similar enough; never fewer than that part of the item."""
    return np.maximum(-(-PERCENT * (size + length) // (100 + PERCENT)), -(-PERCENT * size // 100))


def common(a: np.ndarray, b: np.ndarray) -> int:
    """Shingles that two sorted lists share, each as often as both have it."""
    codes, n = np.unique(a, return_counts=True)
    there = np.searchsorted(b, codes, "right") - np.searchsorted(b, codes, "left")
    return int(np.minimum(n, there).sum())


_READY: dict[str, ItemIndex] = {}


def find_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, or nearly: a row for each id and
    item_id with the best window's first word, its number of words and its
    similarity (weighted Jaccard of 5-word shingles, 0.8 or more). Upper and
    lower case are the same. Of equally similar windows, the first counts.

    An item of fewer than five words is found only where it is a whole text.
    Null texts and items without words match nothing. Repeated rows each count.
    Items are searched for ``ITEM_BLOCK`` at a time, whatever their number.
    """
    rows = docs.select(F.col(id_column).cast("long"), F.lower(F.col(text_column).cast("string")))
    items = items.select(F.col(item_column).cast("long").alias("item"), F.lower(F.col(item_text).cast("string")).alias("text")).where("text is not null")
    passes = max(1, -(-items.count() // ITEM_BLOCK))
    found = None
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number)
        index = ItemIndex(sorted(map(tuple, part.collect()), key=lambda x: (x[0] is None, x)))

        def run(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            if index.key not in _READY:
                _READY.clear()
                _READY[index.key] = index.prepare()
            for batch in batches:
                data, offsets = utf8(batch.column(1))
                ids = batch.column(0).to_pylist()
                hits = [(ids[a + row], *hit) for a, b in chunks(data, offsets) for row, *hit in _READY[index.key].find(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])]
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*hits, strict=True) if hits else [[]] * 5, kinds, strict=True)], [id_column, "item_id", "first_word", "n_words", "similarity"])

        hits = rows.mapInArrow(run, f"{id_column} long, item_id long, first_word long, n_words long, similarity double")
        found = hits if found is None else found.unionAll(hits)
    return found
