"""Merging of sorted runs by a tree of losers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any


def merge_runs(runs: Sequence[Iterator[Any]]) -> Iterator[tuple[Any, int]]:
    """Items of sorted runs in order, each with its run's number; equal items
    come in the order of the runs.

    Inner node i of the tree keeps the loser of its match; the winner goes up.
    After an item is given out, only the matches on its run's way up are
    played again.
    """
    k = len(runs)
    heads = [next(run, None) for run in runs]

    def beats(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None and (heads[a] is not None or a < b)
        return heads[a] < heads[b] or (heads[a] == heads[b] and a < b)

    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    while k and heads[best] is not None:
        yield heads[best], best
        heads[best] = next(runs[best], None)
        node = (best + k) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def merge_prefix_coded(runs: Sequence[Sequence[bytes]], shared: Sequence[Sequence[int]], length: int) -> tuple[list[int], list[int]]:
    """Merge sorted runs of strings of ``length`` bytes without comparing a
    known common prefix again.

    ``shared`` holds how many bytes each string has in common with the one
    before it in its run. Returns, for each place of the merged order, the run
    it comes from and the bytes it shares with the string before it there.

    All strings in the tree know how much they share with the last string given
    out. The one that shares more comes first; only between equal ones do
    comparisons go on, from the first unknown byte.
    """
    k = len(runs)
    place, ends = [0] * k, [len(run) for run in runs]
    heads, known = [run[0] for run in runs], [0] * k
    losers = [0] * k

    def match(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs; the loser learns what it shares with the winner."""
        if place[a] == ends[a] or place[b] == ends[b]:
            return (a, b) if place[b] == ends[b] else (b, a)
        i = known[a]
        if i != known[b]:
            return (a, b) if i > known[b] else (b, a)
        x, y = heads[a], heads[b]
        while i < length and x[i] == y[i]:
            i += 1
        if i == length:
            a, b = min(a, b), max(a, b)
        elif x[i] > y[i]:
            a, b = b, a
        known[b] = i
        return a, b

    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = match(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if k > 1 else 0
    order, common = [], []
    for _ in range(sum(ends)):
        order.append(best)
        common.append(known[best])
        at = place[best] = place[best] + 1
        if at < ends[best]:
            heads[best], known[best] = runs[best][at], shared[best][at]
        node = (best + k) >> 1
        while node:
            best, losers[node] = match(best, losers[node])
            node >>= 1
    return order, common
