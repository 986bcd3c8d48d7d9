"""Removal of passages that repeat across documents, to the byte.

A byte goes if a string of ``LENGTH`` bytes over it also starts in a document
with a smaller id. All suffixes of a corpus would be too many to sort. But two
equal strings have the same smallest ``GRAM``-byte hash at the same place, so
it is enough to sort the suffixes that start at such places, and of these only
those whose first ``GRAM`` bytes occur in several documents.

Each block of documents sends its sorted suffixes, each without the bytes it
shares with the one before, and gets back from which smaller document a
string is known.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import compress, decompress

from cardspend.llm.blocks import PART, bucket_edges, each_block, in_blocks, joined_sums, parts, sums, unpacked
from cardspend.llm.merging import merge_prefix_coded
from cardspend.llm.words import chunks, mixed, prefix_hashes, span_hashes, utf8
from cardspend.session import materialize

LENGTH, GRAM = 50, 30
REACH = LENGTH - GRAM
#: Buckets of suffixes per block: a suffix takes some 700 bytes while it is merged.
BUCKETS = 5
#: Suffixes that start with bytes of so many documents go to several tasks.
MANY = 255
#: These split by how far before the suffix the strings start. In each range, the
#: bytes that all its strings have decide the task. What comes before or after a
#: passage varies, so either that spreads the suffixes or few different ones remain.
RANGES = ((0, 1), (2, 4), (5, 9), (10, 15), (16, 18), (19, 20))
NO_DOC = np.iinfo(np.int64).max


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places where suffixes start: place, document, hash of the first ``GRAM``
    bytes, and hash of all bytes around it that a string over it can have."""
    found = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2]
    for first, last in chunks(data, offsets):
        low, high = offsets[first], offsets[last]
        n = int(high - low)
        if n < LENGTH:
            continue
        prefix = prefix_hashes(data[low:high])
        at = np.arange(n - GRAM + 1)
        codes = span_hashes(prefix, at, at + GRAM)
        bits = np.uint64(n.bit_length())
        least = (codes >> bits << bits) | at.astype(np.uint64)
        for step in (1, 2, 4, 8, REACH - 15):  # the least of REACH + 1 places
            least = np.minimum(least[:-step], least[step:])
        size = np.diff(offsets[first : last + 1])
        end = np.repeat(np.cumsum(size), size)[: len(least)]
        place = (least[np.arange(len(least)) + LENGTH <= end] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        place = place[np.append(True, np.diff(place) != 0)[: len(place)]]
        doc = np.searchsorted(offsets, place + low, "right") - 1
        start, stop = np.maximum(place - REACH, offsets[doc] - low), np.minimum(place + LENGTH, offsets[doc + 1] - low)
        around = mixed(span_hashes(prefix, start, stop) + (place - start).astype(np.uint64))
        # The least hashes are all small; mixed again, they fill all buckets alike.
        found.append((place + low, doc, mixed(codes[place]), around))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def counted(codes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes, and the number of documents with each. ``doc`` ascends."""
    if not len(codes):
        return codes, np.zeros(0, np.int64)
    order = np.argsort(codes, kind="stable")
    codes, doc = codes[order], doc[order]
    new = np.append(True, codes[1:] != codes[:-1])
    start = np.flatnonzero(new)
    return codes[start], np.add.reduceat((new | np.append(True, doc[1:] != doc[:-1])).astype(np.int64), start)


def give_back_memory() -> None:
    """Return freed memory to the system. A worker that waits for its next task
    would keep it, at the cost of those at work beside it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def row_codes(rows: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each row."""
    codes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        codes = codes * np.uint64(0x9E3779B97F4A7C15) + column + np.uint64(1)
    return mixed(codes)


class Suffixes:
    """The suffixes of a block that may repeat elsewhere, those with equal
    surroundings once, in the order of their bucket and their bytes."""

    def __init__(self, texts: pa.Table, often: pa.Table, buckets: int) -> None:
        self.ids = texts["id"].to_numpy()
        self.data, self.offsets = utf8(texts["text"])
        place, doc, codes, around = anchors(self.data, self.offsets)
        distinct, _ = counted(codes, doc)
        times = joined_sums(often, np.uint8)
        times = times[np.searchsorted(distinct, codes)] if len(distinct) else np.zeros(0, np.uint8)
        places, docs, suffixes, texts, lefts, rights, keys = found = [[] for _ in range(7)]
        before = 0
        for near, far, chosen in [(0, REACH, (times > 1) & (times < MANY)), *((*r, times == MANY) for r in RANGES)]:
            # Strings of this range start ``near`` to ``far`` bytes before the place.
            at, of = place[chosen], doc[chosen]
            left, right = np.minimum(at - self.offsets[of], far), np.minimum(self.offsets[of + 1] - at, LENGTH - near)
            fits = np.maximum(near, LENGTH - right) <= left
            at, of, left, right = at[fits], of[fits], left[fits].astype(np.uint8), right[fits].astype(np.uint8)
            if far - near == REACH:
                _, first, suffix = np.unique(around[chosen][fits], return_index=True, return_inverse=True)
                text, key = self.bytes_around(at[first], left[first], right[first]), codes[chosen][fits][first]
            else:
                text = self.bytes_around(at, left, right)
                same = row_codes(text) + mixed(left.astype(np.uint64) << np.uint64(8) | right)
                _, first, suffix = np.unique(same, return_index=True, return_inverse=True)
                text = text[first]
                key = row_codes(text[:, REACH - near : REACH + LENGTH - far])
            for kept, x in zip(found, (at, of, suffix + before, text, left[first], right[first], key), strict=True):
                kept.append(x)
            before += len(first)
        self.place, self.doc, self.suffix, self.left, self.right, keys = map(np.concatenate, (places, docs, suffixes, lefts, rights, keys))
        # These are the largest arrays of a block, so no second copy stays.
        around, text = np.concatenate(texts), None
        texts.clear()
        self.bucket = np.searchsorted(bucket_edges(buckets), keys, "right") - 1
        order = np.argsort(np.ascontiguousarray(around[:, REACH:]).view(f"S{LENGTH}").reshape(-1), kind="stable")
        order = order[np.argsort(self.bucket[order], kind="stable")]
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        self.suffix = back[self.suffix]
        self.around, self.left, self.right, self.bucket = around[order], self.left[order], self.right[order], self.bucket[order]

    def bytes_around(self, at: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rows of the ``left`` bytes before each place and the ``right`` bytes
        from there on, with zeros around them."""
        out = np.zeros((len(at), REACH + LENGTH), np.uint8)
        column = np.arange(-REACH, LENGTH)
        for i in range(0, len(at), 1 << 14):
            rows = slice(i, i + (1 << 14))
            inside = (column >= -left[rows, None].astype(int)) & (column < right[rows, None])
            out[rows][inside] = self.data[(at[rows, None] + column)[inside]]
        return out

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """Smallest and largest id with each suffix."""
        order = np.argsort(self.suffix, kind="stable")
        start = np.searchsorted(self.suffix[order], np.arange(len(self.left)))
        ids = self.ids[self.doc[order]]
        return (np.minimum.reduceat(ids, start), np.maximum.reduceat(ids, start)) if len(ids) else (ids, ids)


def front_coded(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes that each row shares with the one before, and the others."""
    differ = np.ones((len(strings), strings.shape[1] + 1), bool)
    differ[1:, :-1] = strings[1:] != strings[:-1]
    shared = differ.argmax(axis=1)
    shared[:1] = 0
    return shared.astype(np.uint8), strings[np.arange(strings.shape[1]) >= shared[:, None]]


def decoded(shared: np.ndarray, rest: np.ndarray, length: int) -> np.ndarray:
    own = np.arange(length) >= shared[:, None]
    out = np.zeros(own.shape, np.uint8)
    out[own] = rest
    source = np.maximum.accumulate(np.where(own, np.arange(len(own))[:, None], 0), axis=0)
    return np.take_along_axis(out, source, axis=0)


RUN = "bucket int, block long, shared binary, rest binary, before binary, left binary, right binary, low binary, high binary"
KNOWN = "bucket int, block long, suffix binary, from_reach binary, to_reach binary, known binary"


def _table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [x.split() for x in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.table([pa.array(x, {"int": pa.int32(), "long": pa.int64()}.get(kind, pa.binary())) for x, (_, kind) in zip(columns, fields, strict=True)], names=[name for name, _ in fields])


def merge_suffixes(runs: pa.Table) -> pa.Table:
    """Merge the runs of one bucket and find, for each suffix and each reach
    (how far before it a string of ``LENGTH`` bytes starts), the smallest
    document with that string. Reaches with a smaller document than the
    suffix's largest go back as ranges."""
    runs = runs.sort_by("block")
    kinds = {"low": np.int64, "high": np.int64}
    arrays = {name: [np.frombuffer(decompress(x.as_py()), kinds.get(name, np.uint8)) for x in runs[name]] for name in runs.column_names[2:]}
    strings = [decoded(s, r, LENGTH) for s, r in zip(arrays["shared"], arrays["rest"], strict=True)]
    texts = [[raw[i : i + LENGTH] for i in range(0, len(raw), LENGTH)] for raw in (s.tobytes() for s in strings)]
    run, shared = merge_prefix_coded(texts, [s.tolist() for s in arrays["shared"]], LENGTH)
    order = np.argsort(np.argsort(run, kind="stable"), kind="stable")
    shared = np.array(shared)
    left, right, low, high = (np.concatenate(arrays[x])[order] for x in ("left", "right", "low", "high"))
    before = np.concatenate(arrays["before"]).reshape(-1, REACH)[order]
    least = np.full((len(order), REACH + 1), NO_DOC)
    codes = np.zeros(len(order), np.uint64)
    for reach in range(REACH + 1):
        if reach:
            codes = mixed(codes + before[:, REACH - reach] + np.uint64(1))
        fits = np.flatnonzero((left >= reach) & (right >= LENGTH - reach))
        if not len(fits):
            continue
        same = mixed(codes + np.cumsum(shared < LENGTH - reach).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[fits]
        by = np.argsort(same)
        new = np.append(True, np.diff(same[by]) != 0)
        least[fits[by], reach] = np.minimum.reduceat(low[fits[by]], np.flatnonzero(new))[np.cumsum(new) - 1]
    least[least >= high[:, None]] = NO_DOC
    edge = np.append(np.ones((len(order), 1), bool), least[:, 1:] != least[:, :-1], axis=1)
    row, start = np.nonzero(edge)
    stop = np.where(np.append(row[1:], -1) == row, np.append(start[1:], 0), REACH + 1) - 1
    keep = least[row, start] != NO_DOC
    row, start, stop = row[keep], start[keep], stop[keep]
    known, at = least[row, start], order[row]
    first = np.cumsum([0, *map(len, strings)])
    of = np.searchsorted(first, at, "right") - 1
    out = []
    for i in np.unique(of).tolist():
        own = of == i
        out.append((runs["bucket"][0].as_py(), runs["block"][i].as_py(), (at[own] - first[i]).astype(np.int32).tobytes(), start[own].astype(np.uint8).tobytes(), stop[own].astype(np.uint8).tobytes(), known[own].tobytes()))
    return _table(out, KNOWN)


def removed_bytes(suffixes: Suffixes, known: pa.Table) -> np.ndarray:
    """True for each byte of the block that goes."""
    edges = np.zeros(len(suffixes.data) + 1, np.int32)
    by = np.argsort(suffixes.suffix, kind="stable")
    start = np.searchsorted(suffixes.suffix[by], np.arange(len(suffixes.left) + 1))
    for row in known.to_pylist():
        first = np.searchsorted(suffixes.bucket, row["bucket"])
        suffix = first + np.frombuffer(row["suffix"], np.int32)
        n = start[suffix + 1] - start[suffix]
        part = np.repeat(np.arange(len(n)), n)
        at = by[np.arange(len(part)) - np.repeat(np.cumsum(n) - n, n) + start[suffix][part]]
        near, far = (np.frombuffer(row[x], np.uint8).astype(np.int64)[part] for x in ("from_reach", "to_reach"))
        later = suffixes.ids[suffixes.doc[at]] > np.frombuffer(row["known"], np.int64)[part]
        np.add.at(edges, suffixes.place[at][later] - far[later], 1)
        np.add.at(edges, suffixes.place[at][later] - near[later] + LENGTH, -1)
    return np.cumsum(edges[:-1], out=edges[:-1]) > 0


def per_document(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each document are marked."""
    out, full = np.zeros(len(offsets) - 1, np.int64), np.diff(offsets) > 0
    if full.any():
        out[full] = np.add.reduceat(flags, offsets[:-1][full], dtype=np.int64)
    return out


def whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Keep a character if any of its bytes stays."""
    if not len(data):
        return gone
    start = np.flatnonzero((data & 0xC0) != 0x80)
    return np.repeat(np.logical_and.reduceat(gone, start), np.diff(np.append(start, len(data))))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", characters: bool = False) -> DataFrame:
    """Remove every byte that lies in a string of ``LENGTH`` bytes which also
    starts in a document with a smaller id. Strings are judged on the input.

    Returns the id, n_bytes, n_removed, n_spans (removed runs) and kept, the
    other bytes. With ``characters``, characters of which a byte stays are
    kept whole, so that kept is valid UTF-8. Null text is empty; ids are
    unique; further columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    dealt, blocks = in_blocks(docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text")))
    buckets = BUCKETS * blocks

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in each_block(batches):
            _, doc, codes, _ = anchors(*utf8(texts["text"]))
            codes, counts = counted(codes, doc)
            give_back_memory()
            yield parts(block, codes, counts, blocks)

    often = materialize(sums(dealt.mapInArrow(count, PART), most=MANY).select("block", "bucket", "sums"), "sums")

    def send(block: pa.Table, sent: pa.Table) -> pa.Table:
        own = Suffixes(unpacked(block["docs"][0]), sent, buckets)
        low, high = own.documents()
        give_back_memory()
        edges = np.searchsorted(own.bucket, np.arange(buckets + 1))
        rows = []
        for bucket in np.unique(own.bucket).tolist():
            part = slice(edges[bucket], edges[bucket + 1])
            arrays = (own.around[part, :REACH], own.left[part], own.right[part], low[part], high[part])
            shared, rest = front_coded(own.around[part, REACH:])
            rows.append((bucket, block["block"][0].as_py(), *(compress(x.tobytes(), 1) for x in (shared, rest, *arrays))))
        return _table(rows, RUN)

    runs = dealt.groupBy("block").cogroup(often.groupBy("block")).applyInArrow(send, RUN)
    known = materialize(runs.groupBy("bucket").applyInArrow(merge_suffixes, KNOWN), "known")

    def cut(block: pa.Table, sent: pa.Table) -> pa.Table:
        texts = unpacked(block["docs"][0])
        own = Suffixes(texts, sent.filter(sent["sums"].is_valid()), buckets)
        own.around = None  # large, and of no more use once the suffixes are in order
        gone = removed_bytes(own, sent.filter(sent["suffix"].is_valid()))
        give_back_memory()
        if characters:
            gone = whole_characters(own.data, gone)
        offsets = own.offsets
        begins = gone & ~np.append(False, gone[:-1])[: len(gone)]
        begins[offsets[:-1][offsets[:-1] < len(gone)]] |= gone[offsets[:-1][offsets[:-1] < len(gone)]]
        removed, spans = per_document(gone, offsets), per_document(begins, offsets)
        kept = offsets - np.append(0, np.cumsum(removed))
        left = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(own.ids), [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(own.data[~gone])])
        columns = [texts["id"], pa.array(np.diff(offsets)), pa.array(removed), pa.array(spans), left.cast(pa.binary())]
        return pa.table(columns, names=[id_column, "n_bytes", "n_removed", "n_spans", "kept"])

    both = often.unionByName(known, allowMissingColumns=True)
    return dealt.groupBy("block").cogroup(both.groupBy("block")).applyInArrow(cut, f"{id_column} long, n_bytes long, n_removed long, n_spans long, kept binary")
