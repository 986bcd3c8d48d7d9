"""Packing of documents into training sequences of a fixed number of tokens.

Lengths are whole numbers up to the capacity, so how often each length occurs
says all that packing needs, however many documents there are. The plan is
made on these counts: first small sets that provably lead to no more
sequences than any other choice are fixed (Martello and Toth's dominance),
then the rest goes best-fit, longest first. Spark numbers the pieces of each
length and looks up in the plan where each number goes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardspend.llm.positions import with_position
from cardspend.llm.tokens import token_ids, word_table
from cardspend.llm.words import chunks, utf8, words_of
from cardspend.session import materialize

CAPACITY = 2048
#: Closes every document.
END_ID = 0


def fixed_sets(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Take dominating sets out of ``counts`` (by length) and return them with
    how often each is used.

    For a piece of length a, let b be the longest other piece that fits beside
    it. {a} dominates if nothing fits. {a, b} dominates if it fills the
    sequence, or if no two other pieces fit beside a: whatever else would
    stand there could change places with b.
    """
    capacity, fixed = len(counts) - 1, []
    for a in range(capacity, 0, -1):
        while counts[a]:
            counts[a] -= 1
            fits = np.flatnonzero(counts[: capacity - a + 1])
            counts[a] += 1
            if not len(fits):
                fixed.append(((a,), 1 if 2 * a <= capacity else int(counts[a])))
                counts[a] -= fixed[-1][1]
                continue
            b, least = int(fits[-1]), int(fits[0])
            two = 2 * least if counts[least] - (least == a) > 1 else least + int(fits[1]) if len(fits) > 1 else capacity
            if a + b < capacity and two <= capacity - a:
                break
            times = int(counts[a]) // 2 if a == b else int(min(counts[a], counts[b]))
            if a + b < capacity and b == least:
                times = min(times, max(1, int(counts[b]) - 1))
            fixed.append(((a, b), times))
            counts[a] -= times
            counts[b] -= times
    return fixed


def best_fit(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing on counts: sequences with equal contents are
    handled together."""
    capacity = len(counts) - 1
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {capacity: []}
    for size in range(capacity, 0, -1):
        left = int(counts[size])
        while left:
            free = min((r for r, sets in room.items() if r >= size and sets), default=capacity)
            contents, times = room[free].pop() if room[free] else ((), left)
            each = min(free // size, left)
            used = min(times, left // each)
            if used < times and contents:
                room[free].append((contents, times - used))
            room.setdefault(free - each * size, []).append((contents + (size,) * each, used))
            left -= each * used
    return [x for sets in room.values() for x in sets]


def plan(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, as rows sorted by length and first
    number: numbers from ``first`` on go to sequences from ``sequence`` on, at
    ``offset``."""
    counts = counts.astype(np.int64).copy()
    taken, rows, sequence = np.zeros_like(counts), [], 0
    for contents, times in fixed_sets(counts) + best_fit(counts):
        offset = 0
        for size in contents:
            rows.append((size, taken[size], sequence, offset))
            taken[size] += times
            offset += size
        sequence += times
    size, first, start, offset = np.array(sorted(rows), np.int64).reshape(-1, 4).T
    return {"size": size, "first": first, "sequence": start, "offset": offset}


def token_pieces(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Pieces of each document's ids (an end id after them): piece, start,
    length and a CRC-32 of the ids as little-endian 32-bit numbers. Only
    documents of more than ``capacity`` ids have several. Null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(vocabulary)
        for batch in batches:
            names = batch.column(0).to_pylist()
            data, offsets = utf8(batch.column(1))
            for a, b in chunks(data, offsets):
                words = words_of(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                ids, sizes = token_ids(table, words)
                ids, at, rows = ids.astype("<u4"), 0, []
                for name, size in zip(names[a:b], sizes.tolist(), strict=True):
                    own = np.append(ids[at : at + size], np.uint32(END_ID)).astype("<u4")
                    at += size
                    for k, start in enumerate(range(0, size + 1, capacity)):
                        part = own[start : start + capacity]
                        rows.append((name, k, start, len(part), zlib.crc32(part.tobytes())))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)], fields)

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    fields = [id_column, "piece", "start", "length", "ids_crc32"]
    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(run, f"{id_column} long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    Returns a row per piece (see ``token_pieces``) with sequence_id and its
    offset there; offsets of a sequence have no gaps. Rows with equal ids and
    rows with null text are packed like others, an empty table gives no rows,
    further columns are ignored.
    """
    pieces = token_pieces(docs, vocabulary, id_column, text_column, capacity)
    pieces = materialize(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = n
    where = plan(counts)
    key = (where["size"] << 44) + where["first"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, number = (batch.column(x).to_numpy() for x in ("length", "_number"))
            row = np.searchsorted(key, (size << 44) + number, "right") - 1
            out = [batch.column(x) for x in (id_column, "piece", "start", "length", "ids_crc32")]
            out += [pa.array(where["sequence"][row] + number - where["first"][row]), pa.array(where["offset"][row])]
            yield pa.RecordBatch.from_arrays(out, [id_column, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    numbered = with_position(pieces, ["length"], "_row", "_number", cells=32)
    return numbered.mapInArrow(place, f"{id_column} long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
