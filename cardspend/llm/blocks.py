"""Documents in blocks, and sums over all blocks of what each one counts.

Some operators must know how often an item (a word, a phrase) occurs anywhere
before they look at a document again. Items of all documents are too many to
be rows. A block of documents sends one sorted array of item codes per
bucket of codes instead, and gets back an array of sums in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cardspend.llm.words import chunks, utf8
from cardspend.session import materialize

#: UTF-8 bytes of text in a block, about. Blocks and buckets meet in pairs:
#: for inputs of many terabytes, take larger blocks.
BLOCK_BYTES = 8 << 20
PART = "bucket int, block long, codes binary, counts binary"


def in_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """Store documents as blocks, in the order in which they are read, and
    return these and their number.

    ``docs`` has the columns id and text and any others. A block is a row of
    block (its number) and docs, a packed Arrow table; see ``unpacked``.
    """

    def pack(rows: list[pa.RecordBatch], number: int) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(pa.Table.from_batches(rows).combine_chunks())
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for a, b in chunks(data, offsets):
                waiting.append(batch.slice(a, b - a))
                size += int(offsets[b] - offsets[a])
                if size >= BLOCK_BYTES:
                    yield pack(waiting, number)
                    number, waiting, size = number + 1, [], 0
        if waiting:
            yield pack(waiting, number)

    blocks = materialize(docs.mapInArrow(run, "block long, docs binary"), "blocks")
    return blocks, max(1, blocks.count())


def unpacked(block: pa.Scalar) -> pa.Table:
    """The documents of a block."""
    return pa.ipc.open_stream(block.as_buffer()).read_all()


def each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    for batch in batches:
        for number, docs in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            yield number, unpacked(docs)


def parts(block: int, codes: np.ndarray, counts: np.ndarray, buckets: int) -> pa.RecordBatch:
    """A row of ``PART`` for each bucket with codes. ``codes`` are 64-bit,
    sorted and all different."""
    edges = np.searchsorted(codes, bucket_edges(buckets))
    rows = [(i, a, b) for i, (a, b) in enumerate(zip(edges, [*edges[1:], len(codes)], strict=True)) if a < b]
    columns = [
        pa.array([i for i, _, _ in rows], pa.int32()),
        pa.array([block] * len(rows), pa.int64()),
        pa.array([codes[a:b].tobytes() for _, a, b in rows], pa.binary()),
        pa.array([counts[a:b].astype(np.uint32).tobytes() for _, a, b in rows], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "block", "codes", "counts"])


def bucket_edges(buckets: int) -> np.ndarray:
    return np.array([i * (1 << 64) // buckets for i in range(buckets)], np.uint64)


def sums(sent: DataFrame, most: int | None = None) -> DataFrame:
    """For each row of ``PART``: bucket, block and the sums over all blocks of
    its codes, in their order, as unsigned 32-bit numbers; with ``most`` (up
    to 255), no more than that, as bytes. ``distinct`` and ``total`` are the
    number of codes with a count and their sum; a bucket has them once."""

    def run(table: pa.Table) -> pa.Table:
        codes = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["codes"]]
        counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table["counts"]])
        order = np.argsort(every := np.concatenate(codes))
        new = np.append(True, np.diff(every[order]) > 0)
        of = np.add.reduceat(counts[order].astype(np.int64), np.flatnonzero(new))
        found = np.empty(len(order), np.int64)
        found[order] = of[np.cumsum(new) - 1]
        found = found.astype(np.uint32) if most is None else np.minimum(found, most).astype(np.uint8)
        pieces = np.split(found, np.cumsum([len(x) for x in codes])[:-1])
        once = np.zeros((2, len(codes)), np.int64)
        once[:, 0] = (of > 0).sum(), of.sum()
        return pa.table([table["bucket"], table["block"], pa.array([x.tobytes() for x in pieces]), pa.array(once[0]), pa.array(once[1])], names=["bucket", "block", "sums", "distinct", "total"])

    return sent.groupBy("bucket").applyInArrow(run, "bucket int, block long, sums binary, distinct long, total long")


def joined_sums(table: pa.Table, kind: type) -> np.ndarray:
    """The sums of one block in the order of all its codes."""
    order = np.argsort(table["bucket"].to_numpy())
    found = [np.frombuffer(table["sums"][int(i)].as_buffer(), kind) for i in order]
    return np.concatenate([np.zeros(0, kind), *found])
