"""Groups of words that are spelling variants of each other.

All distinct words stand in two tries, one of the words and one of the words
read backwards. A place in a word is then two numbers: the node of what comes
before it and the node of what follows. Leaving out a letter keeps both, so two
words that differ by one replaced, missing or added letter meet at exactly one
such pair of numbers, and words are never compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardspend.operators.keys import ORDER_ID, range_ordered
from cardspend.session import materialize

# Letters of Western European languages; each is one byte in Latin-1.
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Nodes up to this depth are numbered by their letters, deeper ones by counting.
PACKED = 7
# How words meet at a pair of nodes: with nothing between the two, or with one
# letter. Of a run of equal letters, leaving out any gives the same word; only
# the last counts as a missing letter.
NOTHING, LETTER, LAST_OF_RUN = range(3)


def word_runs(docs: DataFrame) -> DataFrame:
    """Every run of letters in the texts, A-Z in lower case, as doc_id and word."""
    word = F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0)))
    found = docs.select("doc_id", word.alias("word"))
    # Most words have no capitals at all, which lower() tells at once.
    plain = F.when(F.col("word") == F.lower("word"), F.col("word")).otherwise(F.translate("word", UPPER, LOWER))
    return found.select("doc_id", plain.alias("word"))


def spelling_variants(words: DataFrame, least_length: int = PACKED, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """One row per distinct word with the form it is a variant of.

    ``words`` has a row for each occurrence in its column word, made of the
    letters above; nulls don't count. Words are taken from ``least_length``
    letters (7 at least) and ``least_count`` occurrences on. Two are near if
    one replaced, missing or added letter makes one the other. ``form`` is the
    near word with most occurrences (the smaller of equals), if it has
    ``ratio`` times as many; ``root`` follows forms to the last.
    """
    if least_length < PACKED:
        raise ValueError(f"words need {PACKED} letters at least")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts.where((F.length("word") >= least_length) & (F.col("n") >= least_count)), "word_counts")
    # Frequent words come first, so the best of some words is the least id.
    ranked = range_ordered(counts, [F.desc("n"), F.asc("word")]).withColumnRenamed(ORDER_ID, "id")
    near = near_words(ranked)
    of = ranked.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    found = ranked.join(near, "id", "left").join(of, "best", "left")
    variant = F.col("form_n") >= ratio * F.col("n")
    found = materialize(found.select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        *(F.when(variant, F.col(c)).alias(c) for c in ("best", "form", "form_n")),
    ), "variants")
    roots = last_forms(found.where("best is not null").select("id", F.col("best").alias("root_id")))
    names = ranked.select(F.col("id").alias("root_id"), F.col("word").alias("root"))
    found = found.join(roots.join(names, "root_id").select("id", "root"), "id", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow id to root_id until root_id has no form itself. Each form is
    several times as frequent as its variant, so chains are short."""
    while True:
        further = forms.select(F.col("id").alias("root_id"), F.col("root_id").alias("next"))
        forms = materialize(forms.join(further, "root_id", "left"), "forms")
        if forms.where("next is not null").isEmpty():
            return forms.select("id", "root_id")
        forms = forms.select("id", F.coalesce("next", "root_id").alias("root_id"))


def near_words(ranked: DataFrame) -> DataFrame:
    """For each id with near words: their number n_near and least id, best."""
    word = F.col("word")
    before = _by_end(ranked.select("id", "word"), F.substring(word, 1, PACKED), word, _with_prefixes, "id long, word string, before binary")
    ends = F.substring(word, -PACKED, PACKED)
    places = _by_end(before, ends, F.reverse(word), _places, "before long, after long, id long, kind byte")
    met = places.repartition("before", "after").sortWithinPartitions("before", "after")
    return met.mapInArrow(_meet, "id long, n_near long, best long").groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _by_end(rows: DataFrame, shared: Column, order: Column, run: Callable, schema: str) -> DataFrame:
    """Run ``run`` over rows in order; words that share a deeper node than
    PACKED share that many letters and so a task."""
    keyed = rows.withColumn("_shared", shared).withColumn("_order", order)
    return keyed.repartition("_shared").sortWithinPartitions("_order").drop("_shared", "_order").mapInArrow(run, schema)


class Trie:
    """Numbers the nodes of sorted words; the parts of a trie that different
    tasks number never overlap."""

    def __init__(self) -> None:
        self.next = 1 << 62 | TaskContext.get().partitionId() << 40
        self.last, self.deep = b"", []

    def path(self, word: bytes) -> list[int]:
        """The nodes from the root to the whole word."""
        last, deep, same = self.last, self.deep, PACKED
        if word[:PACKED] == last[:PACKED]:
            most = min(len(word), len(last))
            while same < most and word[same] == last[same]:
                same += 1
        del deep[same - PACKED :]
        new = len(word) - same
        deep.extend(range(self.next, self.next + new))
        self.next, self.last = self.next + new, word
        return [int.from_bytes(word[:i]) for i in range(PACKED + 1)] + deep


def _with_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = Trie()
    for batch in batches:
        nodes = [np.array(trie.path(w.encode("latin-1"))).tobytes() for w in batch["word"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["word"], pa.array(nodes, pa.binary())], ["id", "word", "before"])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every place of every word with the nodes before and after it."""
    trie = Trie()
    for batch in batches:
        before, after, kinds = [], [], []
        words = [w.encode("latin-1") for w in batch["word"].to_pylist()]
        for word, nodes in zip(words, batch["before"].to_pylist(), strict=True):
            prefixes, suffixes = np.frombuffer(nodes, np.int64), np.array(trie.path(word[::-1]))[::-1]
            letters = np.frombuffer(word + b"\0", np.uint8)
            before += [prefixes, prefixes[:-1]]
            after += [suffixes, suffixes[1:]]
            kinds += [np.full(len(prefixes), NOTHING), np.where(letters[:-1] != letters[1:], LAST_OF_RUN, LETTER)]
        if words:
            ids = np.repeat(batch["id"].to_numpy(), [2 * len(w) + 1 for w in words])
            columns = [np.concatenate(before), np.concatenate(after), ids, np.concatenate(kinds).astype(np.int8)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["before", "after", "id", "kind"])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words among those at the same pair of nodes, which differ in no
    more than the letter between: as many as there are letters, at most."""
    rest = np.zeros((4, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([rest, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], axis=1)
        new = np.append(True, (np.diff(rows[:2]) != 0).any(axis=0)) if rows.shape[1] else np.zeros(0, bool)
        # The last pair may go on in the next batch.
        end = int(np.flatnonzero(new)[-1]) if len(new) else 0
        yield _near(rows[:, :end], new[:end])
        rest = rows[:, end:]
    if rest.shape[1]:
        yield _near(rest, np.arange(rest.shape[1]) == 0)


def _near(rows: np.ndarray, new: np.ndarray) -> pa.RecordBatch:
    names, none = ["id", "n_near", "best"], np.iinfo(np.int64).max
    group = np.cumsum(new) - 1
    alone = np.bincount(group, minlength=1)[group] == 1 if len(group) else new
    rows, group = rows[:, ~alone], group[~alone]
    if not rows.shape[1]:
        return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 3, names)
    start = np.flatnonzero(np.append(True, np.diff(group) != 0))
    of = np.cumsum(np.append(False, np.diff(group) != 0))
    ids, kind = rows[2], rows[3]

    def least(chosen: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(np.where(chosen, ids, none), start)[of]

    def number(chosen: np.ndarray) -> np.ndarray:
        return np.add.reduceat(chosen.astype(np.int64), start)[of]

    whole, longer, last = kind == NOTHING, kind != NOTHING, kind == LAST_OF_RUN
    # Words with one letter there are near each other, and those that lose it
    # are near the word without.
    first = least(longer)
    other = np.where(ids == first, least(longer & (ids != first)), first)
    best = np.where(whole, least(last), np.where(last, np.minimum(other, least(whole)), other))
    n = np.where(whole, number(last), number(longer) - 1 + np.where(last, number(whole), 0))
    found = n > 0
    return pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (ids, n, best)], names)
