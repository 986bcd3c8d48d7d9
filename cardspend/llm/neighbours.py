"""Approximate nearest neighbours by navigable small-world graphs.

Vectors are dealt over shards. Each shard gets a graph of several layers
(every layer a sparser choice of the one below) whose links are flat arrays of
row numbers. A search walks down the layers towards the query, shard by shard,
and the shards' results are merged; distances of what it returns are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardspend.session import materialize

SHARD_ROWS = 4000
LINKS, BUILD_WIDTH, SEARCH_WIDTH = 12, 60, 100
#: Queries that are searched for in one pass over the shards.
QUERY_BLOCK = 8192


class SmallWorld:
    """Layers of links over the rows of ``vectors``, which are all different.

    ``links[0]`` holds up to twice ``LINKS`` row numbers for every row, a
    higher layer up to ``LINKS`` for those rows that reach it; -1 fills up.
    """

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray] | None = None, entry: int = 0) -> None:
        self.vectors = vectors.astype(np.float32)
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.entry, self.seen, self.round = entry, np.zeros(len(vectors), np.int32), 0
        if links is not None:
            self.links = links
            return
        draw = np.random.default_rng(len(vectors)).random(len(vectors))
        level = (-np.log(1 - draw) / np.log(LINKS)).astype(int)
        self.links = [np.full((len(vectors), 2 * LINKS if k == 0 else LINKS), -1, np.int32) for k in range(level.max(initial=0) + 1)]
        top = level[0] if len(level) else 0
        for row in range(1, len(vectors)):
            self._insert(row, level[row], top)
            if level[row] > top:
                self.entry, top = row, level[row]

    def distances(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.squares[rows] - 2 * (self.vectors[rows] @ query) + query @ query

    def walk(self, query: np.ndarray, starts: list[tuple[float, int]], width: int, layer: int) -> list[tuple[float, int]]:
        """The ``width`` nearest rows that links lead to, nearest first."""
        self.round += 1
        seen, links, mark = self.seen, self.links[layer], self.round
        seen[[row for _, row in starts]] = mark
        ahead, best = list(starts), [(-d, row) for d, row in starts]
        heapq.heapify(ahead)
        heapq.heapify(best)
        while ahead:
            d, row = heapq.heappop(ahead)
            if d > -best[0][0] and len(best) >= width:
                break
            near = links[row]
            near = near[(near >= 0) & (seen[near] != mark)]
            if not len(near):
                continue
            seen[near] = mark
            apart = self.distances(query, near)
            if len(best) >= width:
                closer = apart < -best[0][0]
                apart, near = apart[closer], near[closer]
            for d, other in zip(apart.tolist(), near.tolist(), strict=True):
                if len(best) < width:
                    heapq.heappush(best, (-d, other))
                elif d < -best[0][0]:
                    heapq.heapreplace(best, (-d, other))
                else:
                    continue
                heapq.heappush(ahead, (d, other))
        return sorted((-d, row) for d, row in best)

    def descend(self, query: np.ndarray, low: int) -> list[tuple[float, int]]:
        """The nearest row found on the layers above ``low``."""
        at = [(float(self.distances(query, np.array([self.entry]))[0]), self.entry)]
        for layer in range(len(self.links) - 1, low, -1):
            at = self.walk(query, at, 1, layer)
        return at

    def _choose(self, near: list[tuple[float, int]], most: int) -> list[int]:
        """Rows to link to: each nearer to the new row than to those chosen
        before, so that links lead in all directions; then the nearest others."""
        rows = np.array([row for _, row in near])
        points, square = self.vectors[rows], self.squares[rows]
        between = square[:, None] + square - 2 * points @ points.T
        free = np.ones(len(rows), bool)
        chosen: list[int] = []
        distance = np.array([d for d, _ in near])
        for i in range(len(rows)):
            if free[i]:
                chosen.append(i)
                free &= between[i] >= distance
                if len(chosen) == most:
                    break
        if len(chosen) < most:
            chosen += [i for i in range(len(rows)) if i not in chosen][: most - len(chosen)]
        return rows[chosen].tolist()

    def _insert(self, row: int, level: int, top: int) -> None:
        query = self.vectors[row]
        at = [(float(self.distances(query, np.array([self.entry]))[0]), self.entry)]
        for layer in range(top, -1, -1):
            if layer > level:
                at = self.walk(query, at, 1, layer)
                continue
            at = self.walk(query, at, BUILD_WIDTH, layer)
            links = self.links[layer]
            chosen = self._choose(at, LINKS)
            links[row, : len(chosen)] = chosen
            for other in chosen:
                free = np.flatnonzero(links[other] < 0)
                if len(free):
                    links[other, free[0]] = row
                    continue
                both = np.append(links[other], row)
                apart = self.distances(self.vectors[other], both)
                order = np.argsort(apart)
                kept = self._choose(list(zip(apart[order].tolist(), both[order].tolist(), strict=True)), links.shape[1])
                links[other, : len(kept)] = kept

    def search(self, query: np.ndarray, width: int) -> list[int]:
        if not len(self.vectors):
            return []
        query = query.astype(np.float32)
        return [row for _, row in self.walk(query, self.descend(query, 0), width, 0)]


def usable_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Ids and vectors as doubles, without vectors that are null or zero or
    hold null or non-finite components."""
    v = F.col(vector_column).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_column).cast("long").alias("vec_id"), v.alias("vector")).where(v.isNotNull() & finite & F.exists(v, lambda x: x != 0))


def build_index(vectors: DataFrame, keep: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """A row per shard with its graph, from the result of ``usable_vectors``.

    Vectors of different length go to different shards. Of equal vectors in a
    shard, which share one place in the graph, the ``keep`` smallest ids stay:
    no list of that many neighbours can hold more.
    """
    shards = max(1, -(-vectors.count() // shard_rows))

    def run(table: pa.Table) -> pa.Table:
        dims = table["dims"][0].as_py()
        ids = table["vec_id"].to_numpy()
        points = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dims)
        order = np.argsort(ids, kind="stable")
        ids, points = ids[order], points[order]
        distinct, same = np.unique(points, axis=0, return_inverse=True)
        same = same.reshape(-1)
        order = np.argsort(same, kind="stable")
        start = np.searchsorted(same[order], np.arange(len(distinct)))
        order = order[np.arange(len(order)) - start[same[order]] < keep]
        mixed = np.random.default_rng(1).permutation(len(distinct))
        place = np.argsort(mixed)
        graph = SmallWorld(distinct[mixed])
        columns = {"dims": [dims], "entry": [graph.entry], "ids": [ids[order].tobytes()], "rows": [place[same[order]].tobytes()], "vectors": [distinct[mixed].tobytes()], "links": [[x.tobytes() for x in graph.links]]}
        return pa.table(columns, schema=pa.schema([("dims", pa.int32()), ("entry", pa.int64()), *((x, pa.binary()) for x in ("ids", "rows", "vectors")), ("links", pa.list_(pa.binary()))]))

    dealt = vectors.withColumn("dims", F.size("vector")).withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    schema = "dims int, entry long, ids binary, rows binary, vectors binary, links array<binary>"
    return materialize(dealt.groupBy("dims", "shard").applyInArrow(run, schema), "graphs")


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest vectors other than its own row for each query:
    query_id, rank, vec_id, score. Ties go to the smaller id.

    All queries are searched for in all shards, ``QUERY_BLOCK`` at a time.
    """
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    found = None
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        wanted = list(zip(part["vec_id"].to_pylist(), map(np.array, part["vector"].to_pylist()), strict=True))

        def run(batches: Iterator[pa.RecordBatch], wanted: list = wanted) -> Iterator[pa.RecordBatch]:
            for shard in (row for batch in batches for row in batch.to_pylist()):
                ids, rows = np.frombuffer(shard["ids"], np.int64), np.frombuffer(shard["rows"], np.int64)
                points = np.frombuffer(shard["vectors"], np.float64).reshape(-1, shard["dims"])
                links = [np.frombuffer(x, np.int32).reshape(len(points), -1) for x in shard["links"]]
                graph = SmallWorld(points, links, shard["entry"])
                order = np.argsort(rows, kind="stable")
                ids, start = ids[order], np.searchsorted(rows[order], np.arange(len(points) + 1))
                out: list[tuple[int, int, float]] = []
                for query, vector in wanted:
                    if len(vector) != shard["dims"]:
                        continue
                    near = graph.search(vector, max(SEARCH_WIDTH, 2 * k))
                    exact = np.sqrt(((points[near] - vector) ** 2).sum(axis=1)).tolist()
                    hits = [(d, i) for d, row in zip(exact, near, strict=True) for i in ids[start[row] : start[row + 1]].tolist() if i != query]
                    out += [(query, i, d) for d, i in heapq.nsmallest(k, hits)]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])

        hits = index.repartition(max(1, index.count())).mapInArrow(run, "query_id long, vec_id long, score double")
        found = hits if found is None else found.unionAll(hits)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
