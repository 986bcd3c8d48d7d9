"""Ranked search of documents for many texts at once.

A document's score for a term depends on the term's weight, on how often the
document has it (tf) and on the document's length, expressed by a whole number
m. Documents with the same m form a stratum: within it, a term's impact is one
number per tf, worked out once. What the highest tf of each term would give
bounds the scores of the whole stratum, so strata are visited from the highest
bound on, and those that can't reach the best results so far are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardspend.llm.words import Words, chunks, utf8, words_of
from cardspend.session import materialize

# Terms consist of ASCII digits and letters and all characters beyond ASCII.
_TERM_BYTES = np.full(256, 32, np.uint8)
for _a, _b in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    _TERM_BYTES[_a:_b] = np.arange(_a, _b)

#: Texts searched for in one pass over the index, and documents in a part of it.
ITEMS, PART_DOCS = 10_000, 20_000
#: Bytes of the index that a task looks at together, and scores added up at once.
HELD_BYTES, SUMMANDS = 32 << 20, 1 << 22
COUNTED = "doc_id long, n long, terms binary, tfs binary"


def terms_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    return words_of(_TERM_BYTES[data], offsets)


@dataclass
class Wanted:
    """The terms of all items: their sorted codes and, term by term, the items
    that have them (``item``, from ``start`` on) and how often (``times``)."""

    codes: np.ndarray
    start: np.ndarray
    item: np.ndarray
    times: np.ndarray
    items: int

    @staticmethod
    def of(texts: list[str | None]) -> Wanted:
        words = terms_of(*utf8(pa.array(texts, pa.string())))
        codes, term = np.unique(words.codes, return_inverse=True)
        pairs, times = np.unique(term * max(1, len(texts)) + words.doc, return_counts=True)
        term, item = np.divmod(pairs, max(1, len(texts)))
        return Wanted(codes, np.searchsorted(term, np.arange(len(codes) + 1)), item, times, len(texts))

    def expand(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For a list of terms, the place in the list and the place in ``item``
        of each item that has the term."""
        sizes = np.diff(self.start)[terms]
        row = np.repeat(np.arange(len(terms)), sizes)
        return row, np.arange(len(row)) + np.repeat(self.start[terms] - (np.cumsum(sizes) - sizes), sizes)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each item, as item_id, rank,
    doc_id and score; equal scores by doc_id.

    ``docs`` has doc_id and text, ``items`` item_id and text. A text that is
    null or has no term finds nothing and isn't found. Items are a stated set
    of queries: they are handed to all tasks, ``ITEMS`` at a time. An item
    that occurs twice gets its results once for each.
    """
    numbered = materialize(items.select("item_id", "text"), "items")
    found = []
    for rows in _blocks(numbered.toLocalIterator(), ITEMS):
        best = _search(docs.select("doc_id", "text"), Wanted.of([r.text for r in rows]), k)
        names = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _blocks(rows: Iterator, size: int) -> Iterator[list]:
    block = []
    for row in rows:
        block.append(row)
        if len(block) == size:
            yield block
            block = []
    if block:
        yield block


def _search(docs: DataFrame, wanted: Wanted, k: int) -> DataFrame:
    counted = materialize(docs.mapInArrow(lambda batches: _count(batches, wanted), COUNTED), "counted_terms")
    totals = counted.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    df = np.zeros(len(wanted.codes), np.int64)
    # A row per term of the items, however many documents there are.
    for term, number in counted.select("terms").mapInArrow(lambda batches: _frequencies(batches, len(df)), "term int, df long").groupBy("term").agg(F.sum("df")).collect():
        df[term] = number
    weights = np.array([math.floor(1000 * math.log((2 * totals.docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    strata = counted.where("n > 0 and length(terms) > 0")
    strata = strata.withColumn("m", F.expr(f"25 + (75 * n * {totals.docs}L) div {max(1, totals.terms)}L")).drop("n")
    # Large strata are split by document, small ones share a part.
    parts = max(1, -(-totals.docs // PART_DOCS))
    parted = strata.repartitionByRange(parts, "m", "doc_id").sortWithinPartitions("m")
    best = parted.mapInArrow(lambda batches: _best_of_part(batches, wanted, weights, k), "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _count(batches: Iterator[pa.RecordBatch], wanted: Wanted) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and the items' terms that it has with
    their numbers."""
    known = np.append(wanted.codes, np.uint64(0))
    for batch in batches:
        data, offsets = utf8(batch["text"])
        for a, b in chunks(data, offsets):
            words = terms_of(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            at = np.searchsorted(wanted.codes, words.codes)
            hit = (known[at] == words.codes) & (at < len(wanted.codes))
            pairs, tf = np.unique(words.doc[hit] * len(known) + at[hit], return_counts=True)
            doc, term = np.divmod(pairs, len(known))
            edges = np.searchsorted(doc, np.arange(b - a + 1)).tolist()
            term, tf = term.astype(np.int32), tf.astype(np.int32)
            packed = [pa.array([x[i:j].tobytes() for i, j in zip(edges, edges[1:])], pa.binary()) for x in (term, tf)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(a, b - a).cast(pa.int64()), pa.array(words.per_doc()), *packed], ["doc_id", "n", "terms", "tfs"])


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit numbers of all rows, and how many each row has."""
    data, offsets = utf8(column)
    return data.view(np.int32) if data.ctypes.data % 4 == 0 else np.frombuffer(data.tobytes(), np.int32), np.diff(offsets) // 4


def _frequencies(batches: Iterator[pa.RecordBatch], terms: int) -> Iterator[pa.RecordBatch]:
    df = np.zeros(terms, np.int64)
    for batch in batches:
        df += np.bincount(_joined(batch["terms"])[0], minlength=terms)
    at = np.flatnonzero(df)
    yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(df[at])], ["term", "df"])


def _best_of_part(batches: Iterator[pa.RecordBatch], wanted: Wanted, weights: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The best documents for each item in one part of the index."""
    search = Search(wanted, weights, k)
    held = []
    for batch in batches:
        held.append(batch)
        if sum(x.nbytes for x in held) >= HELD_BYTES:
            search.visit(pa.Table.from_batches(held))
            held = []
    if held:
        search.visit(pa.Table.from_batches(held))
    item, doc, score = search.best.T
    yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), pa.array(doc), pa.array(score)], ["item", "doc_id", "score"])


class Search:
    """The best documents so far: rows of item, doc_id and score."""

    def __init__(self, wanted: Wanted, weights: np.ndarray, k: int) -> None:
        self.wanted, self.k = wanted, k
        # What one unit of impact adds to the score of each item with a term.
        self.worth = weights[np.repeat(np.arange(len(weights)), np.diff(wanted.start))] * wanted.times
        self.best = np.zeros((0, 3), np.int64)
        # The score of an item's k-th document, zero while there are fewer.
        self.least = np.zeros(wanted.items, np.int64)

    def visit(self, table: pa.Table) -> None:
        """Search documents, which come sorted by m, stratum by stratum."""
        m, ids = table["m"].to_numpy(), table["doc_id"].to_numpy()
        (terms, sizes), (tfs, _) = _joined(table["terms"]), _joined(table["tfs"])
        posting = np.append(0, np.cumsum(sizes))
        edges = np.flatnonzero(np.concatenate([[True], np.diff(m) != 0, [True]])) if len(m) else np.zeros(1, int)
        strata = []
        for a, b in zip(edges, edges[1:]):
            span = slice(posting[a], posting[b])
            strata.append((self.bounds(terms[span], tfs[span], m[a]), a, b))
        for bounds, first, last in sorted(strata, key=lambda x: -x[0].max()):
            # An equal score may still win by its document's id.
            active = np.flatnonzero((bounds >= self.least) & (bounds > 0))
            step = max(1, SUMMANDS // max(1, len(self.wanted.item)))
            for a in range(first, last if len(active) else first, step):
                b = min(a + step, last)
                span = slice(posting[a], posting[b])
                self.add(active, ids[a:b], sizes[a:b], terms[span], tfs[span], m[a])

    def bounds(self, terms: np.ndarray, tfs: np.ndarray, m: int) -> np.ndarray:
        """The most that a document of the stratum can score for each item."""
        order = np.lexsort((tfs, terms))
        top = order[np.append(np.diff(terms[order]) != 0, True)]
        row, at = self.wanted.expand(terms[top])
        return np.bincount(self.wanted.item[at], self.worth[at] * impacts(tfs[top], m)[row], self.wanted.items)

    def add(self, active: np.ndarray, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, tfs: np.ndarray, m: int) -> None:
        """Score some documents of a stratum for the ``active`` items."""
        place = np.full(self.wanted.items, -1)
        place[active] = np.arange(len(active))
        distinct, of = np.unique(tfs, return_inverse=True)
        impact = impacts(distinct, m)[of]
        row, at = self.wanted.expand(terms)
        item = place[self.wanted.item[at]]
        row, at, item = row[item >= 0], at[item >= 0], item[item >= 0]
        doc = np.repeat(np.arange(len(ids)), sizes)[row]
        # Sums stay far below 2**53, where doubles are exact.
        scores = np.bincount(item * len(ids) + doc, self.worth[at] * impact[row], len(active) * len(ids)).reshape(len(active), len(ids))
        bar = np.maximum(self.least[active], 1)
        if len(ids) > self.k:
            bar = np.maximum(bar, np.partition(scores, -self.k, axis=1)[:, -self.k])
        item, doc = np.nonzero(scores >= bar[:, None])
        rows = np.concatenate([self.best, np.stack([active[item], ids[doc], scores[item, doc].astype(np.int64)], axis=1)])
        rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
        rank = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.best = rows[rank < self.k]
        kth = rows[rank == self.k - 1]
        self.least[kth[:, 0]] = kth[:, 2]


def impacts(tf: np.ndarray, m: int) -> np.ndarray:
    tf = tf.astype(np.int64)
    return 1_000_000_000 * tf // (1000 * tf + 8 * int(m))

