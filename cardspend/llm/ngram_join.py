"""Near-duplicate documents by an exact Jaccard join on word n-grams.

Equal sets are one set from the start. Sets are then ordered from rare to
frequent n-grams: two sets that are similar enough share one among the first
few, so only sets that meet there (directly or through others) are compared.
They are stored in a prefix tree; a set walks down it, beginnings that several
sets share are compared once, and a branch is left as soon as what remains of
its sets cannot make up the overlap that is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardspend.llm.blocks import PART, each_block, in_blocks, joined_sums, parts, sums, unpacked
from cardspend.llm.words import chunks, mixed, shingles, utf8, words_of
from cardspend.operators.components import connected_components
from cardspend.session import materialize

#: Sets whose n-grams one task compares with each other, by their n-grams in all.
TASK_NGRAMS = 400_000


def ngram_sets(column: pa.ChunkedArray, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For ranges of rows: first and last row, distinct n-gram codes in the
    order of the rows, and each code's row within the range."""
    data, offsets = utf8(column)
    for a, b in chunks(data, offsets):
        words = words_of(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        codes, at = shingles(words, size)
        doc = words.doc[at]
        order = np.lexsort((codes, doc)) if b - a > 1 else np.argsort(codes)
        codes, doc = codes[order], doc[order]
        new = np.append(True, (codes[1:] != codes[:-1]) | (doc[1:] != doc[:-1]))[: len(codes)]
        yield a, b, codes[new], doc[new]


def set_digests(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """From blocks: each document's id, n_shingles and two digests of its
    n-gram set."""
    for block, texts in each_block(batches):
        for a, b, codes, doc in ngram_sets(texts["text"], size):
            edges = np.searchsorted(doc, np.arange(b - a + 1))
            total = [np.append(np.uint64(0), np.cumsum(mixed(codes + np.uint64(k)))) for k in (1, 2)]
            one, two = ((t[edges[1:]] - t[edges[:-1]]).view(np.int64) for t in total)
            ids = texts["id"].slice(a, b - a).combine_chunks()
            yield pa.RecordBatch.from_arrays([pa.array(np.full(b - a, block)), ids, pa.array(np.diff(edges)), pa.array(one), pa.array(two)], ["block", "id", "n_shingles", "one", "two"])


class PrefixTree:
    """Sets of numbers as paths of ascending numbers.

    A node is [numbers, branches, smallest size, largest number of members
    that others can share, sets that end here]. Paths are cut into short nodes,
    so that a walk can stop early.
    """

    CUT = 32

    def __init__(self) -> None:
        self.root: list = [[], {}, 1 << 60, 0, []]

    def add(self, name: int, size: int, members: list[int]) -> None:
        node, at = self.root, 0
        while True:
            node[2], node[3] = min(node[2], size), max(node[3], len(members))
            if at == len(members):
                node[4].append((name, size))
                return
            below = node[1].get(members[at])
            if below is None:
                below = node[1][members[at]] = [members[at : at + self.CUT], {}, size, len(members), []]
                at += len(below[0])
                node = below
                continue
            own, same = below[0], 1
            while same < len(own) and at + same < len(members) and own[same] == members[at + same]:
                same += 1
            if same < len(own):
                rest = [own[same:], below[1], below[2], below[3], below[4]]
                below[0], below[1], below[4] = own[:same], {own[same]: rest}, []
            at += same
            node = below

    def similar(self, size: int, members: list[int], percent: int, known: Callable[[int], bool]) -> Iterator[int]:
        """Names of stored sets whose similarity to the given one is at least
        ``percent``, without those that are ``known``."""
        wanted, whole = frozenset(members), 100 + percent
        ahead = [(self.root, 0, 0)]
        while ahead:
            node, depth, shared = ahead.pop()
            if node[0]:
                depth += len(node[0])
                shared += len(wanted.intersection(node[0]))
            # What others can share, less what has already been missed.
            if whole * min(len(members), node[3] - depth + shared) < percent * (size + node[2]):
                continue
            for name, other in node[4]:
                if whole * shared >= percent * (size + other) and not known(name):
                    yield name
            for below in node[1].values():
                if below[1] or not below[4] or not all(known(name) for name, _ in below[4]):
                    ahead.append((below, depth, shared))


def links_of(left: list[tuple[int, int, list[int]]], right: list[tuple[int, int, list[int]]] | None, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of ``left`` (and ``right``, if
    given, between the two): links between sets that others connect already
    are left out."""
    up: dict[int, int] = {}

    def top(x: int) -> int:
        while (y := up.get(x, x)) != x:
            up[x] = x = up.get(y, y)
        return x

    tree, found = PrefixTree(), []
    for name, size, members in left if right is not None else ():
        tree.add(name, size, members)
    for name, size, members in left if right is None else right:
        for other in tree.similar(size, members, percent, lambda x: top(x) == top(name)):
            up[top(other)] = top(name)
            found.append((other, name))
        if right is None:
            tree.add(name, size, members)
    return found


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents linked by similar sets of ``size``-word n-grams.

    Two documents are linked if 100 * intersection is at least ``percent`` *
    union. Returns the id, n_shingles and component_id, the smallest id that
    links lead to. A text of fewer words is one n-gram; null texts and texts
    without words are linked to nothing. Ids are unique; further columns are
    ignored; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    dealt, blocks = in_blocks(rows)
    digests = materialize(dealt.mapInArrow(lambda batches: set_digests(batches, size), "block long, id long, n_shingles long, one long, two long"), "digests")
    same = ["one", "two", "n_shingles"]
    firsts = digests.where("n_shingles > 0").groupBy(*same).agg(F.min(F.struct("id", "block")).alias("first"))
    firsts = materialize(firsts.select(*same, F.col("first.id").alias("first"), "first.block"), "sets")
    own = firsts.select("block", "first", F.lit(None).cast("int").alias("bucket"), F.lit(None).cast("binary").alias("sums"))

    def block_sets(table: pa.Table, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keep = np.isin(table["id"].to_numpy(), wanted)
        table = table.filter(pa.array(keep))
        found = [(codes, doc + a) for a, _, codes, doc in ngram_sets(table["text"], size)]
        none = np.zeros(0, np.int64)
        codes, doc = (np.concatenate(x) for x in zip((none.astype(np.uint64), none), *found, strict=True))
        return codes, doc, table["id"].to_numpy()

    def count(block: pa.Table, others: pa.Table) -> pa.Table:
        codes, _, _ = block_sets(unpacked(block["docs"][0]), others["first"].to_numpy())
        return pa.Table.from_batches([parts(block["block"][0].as_py(), *np.unique(codes, return_counts=True), blocks)])

    often = materialize(sums(dealt.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(count, PART), most=255), "sums")

    def order(block: pa.Table, others: pa.Table) -> pa.Table:
        mine = others["bucket"].is_null().to_numpy() if len(others) else np.zeros(0, bool)
        codes, doc, ids = block_sets(unpacked(block["docs"][0]), others.filter(pa.array(mine))["first"].to_numpy())
        distinct, back = np.unique(codes, return_inverse=True)
        times = joined_sums(others.filter(pa.array(~mine)), np.uint8)[back] if len(distinct) else np.zeros(0, np.uint8)
        n = np.bincount(doc, minlength=len(ids))
        shared = np.bincount(doc[times > 1], minlength=len(ids))
        # Others can hold only n-grams that occur twice; without enough of them, a set has no partner.
        able = (n > 0) & (100 * shared >= percent * n)
        keep = (times > 1) & able[doc]
        members, doc = (times[keep].astype(np.uint64) << np.uint64(56)) | (codes[keep] >> np.uint64(8)), doc[keep]
        by = np.lexsort((members, doc))
        edges = np.searchsorted(doc, np.arange(len(ids) + 1))
        out = []
        for i in np.flatnonzero(able).tolist():
            own_members = members[by[edges[i] : edges[i + 1]]]
            head = int(n[i] - -(-percent * n[i] // 100) + 1 - (n[i] - shared[i]))
            out.append((int(ids[i]), int(n[i]), own_members.tobytes(), own_members[:head].view(np.int64).tolist()))
        return pa.table([pa.array(x, t) for x, t in zip(zip(*out, strict=True) if out else [[]] * 4, (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())), strict=True)], names=["id", "size", "members", "head"])

    both = own.unionByName(often.select("block", "bucket", "sums"), allowMissingColumns=True)
    sets = materialize(dealt.groupBy("block").cogroup(both.groupBy("block")).applyInArrow(order, "id long, size long, members binary, head array<long>"), "ordered_sets")

    heads = materialize(sets.select("id", F.explode("head").alias("ngram")), "heads")
    hubs = heads.groupBy("ngram").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    meeting = connected_components(heads.join(hubs, "ngram").select("id", "hub"))
    links = similar_sets(sets.join(meeting.withColumnRenamed("node", "id"), "id"), percent)
    linked = connected_components(links).withColumnRenamed("node", "first")

    groups = firsts.join(linked, "first", "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    found = digests.join(groups, same, "left")
    return found.select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links between similar sets of a component: id, other.

    A component's sets are dealt, by size, into pages of ``TASK_NGRAMS``
    n-grams; every two pages whose sizes come near enough meet in a task of
    their own, so no component is too large for one.
    """
    cells = sets.select("component", "id", "size", (F.octet_length("members") / 8 + 8).alias("ngrams"))
    running = Window.partitionBy("component").orderBy("size", "id").rowsBetween(Window.unboundedPreceding, 0)
    paged = materialize(cells.withColumn("page", F.floor(F.sum("ngrams").over(running) / TASK_NGRAMS).cast("int")), "pages")
    pages = paged.groupBy("component", "page").agg(F.min("size").alias("low"), F.max("size").alias("high"))
    later = pages.select("component", F.col("page").alias("other"), F.col("low").alias("other_low"))
    pairs = pages.join(later, "component").where(f"page <= other and 100 * high >= {percent} * other_low")
    small = pages.groupBy("component").agg(F.max("page").alias("last"))
    # Components of one page share tasks; a pair of pages has one of its own.
    tasks = pairs.join(small, "component").withColumn("task", F.when(F.col("last") == 0, F.pmod(F.xxhash64("component"), F.lit(256))).otherwise(F.xxhash64("component", "page", "other")))
    sides = tasks.select("component", "task", "other", F.explode(F.array_distinct(F.array("page", "other"))).alias("page"))
    sent = sets.join(paged.select("id", "page"), "id").join(sides, ["component", "page"]).select("task", "component", "id", "size", "members", (F.col("page") == F.col("other")).alias("right"))

    def run(table: pa.Table) -> pa.Table:
        found: list[tuple[int, int]] = []
        table = table.sort_by([("component", "ascending"), ("size", "ascending"), ("id", "ascending")])
        component = table["component"].to_numpy()
        edges = np.flatnonzero(np.append(True, np.diff(component) != 0))
        for a, b in zip(edges, [*edges[1:], len(component)], strict=True):
            part = table.slice(a, b - a)
            rows = [(i, n, np.frombuffer(m.as_buffer(), np.uint64).tolist()) for i, n, m in zip(part["id"].to_pylist(), part["size"].to_pylist(), part["members"], strict=True)]
            right = part["right"].to_pylist()
            if all(right):
                found += links_of(rows, None, percent)
            else:
                found += links_of([r for r, x in zip(rows, right, strict=True) if not x], [r for r, x in zip(rows, right, strict=True) if x], percent)
        return pa.table([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["id", "other"])

    return sent.groupBy("task").applyInArrow(run, "id long, other long")
