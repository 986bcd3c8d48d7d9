"""A byte-level convolutional network that rates texts.

A text is cut into chunks that overlap by a filter's width, the last one
ending with the text, so every byte counts. Filters learned on labelled texts
slide over the bytes; of each, a chunk keeps the strongest response. The
largest and the smallest of these over all chunks (a pattern that occurs
somewhere, one that is missing somewhere) are combined into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardspend.llm.words import chunks, utf8

CHUNK, WIDTH, EMBED, FILTERS, HIDDEN = 256, 8, 6, 16, 12
STEP = CHUNK - WIDTH + 1
#: Labelled texts of each label that the network is fitted on, at most about.
FIT_DOCS = 1200
EPOCHS = 6


def cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chunks of all texts as rows of a matrix, and each text's first row.
    Short texts are filled up with zero bytes."""
    size = np.diff(offsets)
    n = np.maximum(1, -(-(size - WIDTH + 1) // STEP))
    first = np.cumsum(n) - n
    doc = np.repeat(np.arange(len(size)), n)
    start = np.minimum((np.arange(len(doc)) - first[doc]) * STEP, np.maximum(size - CHUNK, 0)[doc])
    at = start[:, None] + np.arange(CHUNK)
    inside = at < size[doc][:, None]
    padded = np.append(data, np.uint8(0))
    return padded[np.where(inside, at + offsets[:-1][doc][:, None], len(data))], first


@dataclass
class ByteNetwork:
    """Weights by name; see ``fit`` for their shapes."""

    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, seed: int = 7) -> ByteNetwork:
        draw = np.random.default_rng(seed).normal
        return cls({
            "embed": draw(0, 0.5, (256, EMBED)),
            "filters": draw(0, (2 / (WIDTH * EMBED)) ** 0.5, (WIDTH * EMBED, FILTERS)),
            "bias": np.zeros(FILTERS),
            "hidden": draw(0, (1 / FILTERS) ** 0.5, (2 * FILTERS, HIDDEN)),
            "hidden_bias": np.zeros(HIDDEN),
            "out": draw(0, 0.3, HIDDEN),
            "out_bias": np.zeros(1),
        }).as_float()

    def as_float(self) -> ByteNetwork:
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        return self

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """Response of each filter at each place of each chunk."""
        w = self.weights
        seen = np.lib.stride_tricks.sliding_window_view(w["embed"][rows].reshape(len(rows), -1), WIDTH * EMBED, axis=1)[:, ::EMBED]
        return (seen.reshape(-1, WIDTH * EMBED) @ w["filters"] + w["bias"]).reshape(len(rows), STEP, FILTERS)

    def combine(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w = self.weights
        hidden = np.maximum(pooled @ w["hidden"] + w["hidden_bias"], 0)
        return hidden, 1 / (1 + np.exp(-np.clip(hidden @ w["out"] + w["out_bias"], -30, 30)))

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        rows, first = cut(data, offsets)
        most = np.concatenate([self.responses(rows[i : i + 64]).max(axis=1) for i in range(0, len(rows), 64)])
        pooled = np.concatenate([np.maximum.reduceat(most, first), np.minimum.reduceat(most, first)], axis=1)
        return self.combine(np.maximum(pooled, 0))[1].astype(np.float64)

    def gradients(self, data: np.ndarray, offsets: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted log loss over some texts. Only the places
        whose response was kept pass any back."""
        w, docs = self.weights, len(label)
        rows, first = cut(data, offsets)
        places, most = [], []
        for i in range(0, len(rows), 64):
            found = self.responses(rows[i : i + 64])
            places.append(found.argmax(axis=1))
            most.append(np.take_along_axis(found, places[-1][:, None], axis=1)[:, 0])
        place, most, ends = np.concatenate(places), np.concatenate(most), np.append(first[1:], len(rows))
        kept = np.array([np.r_[most[a:b].argmax(axis=0), most[a:b].argmin(axis=0)] + a for a, b in zip(first, ends, strict=True)])
        column = np.tile(np.arange(FILTERS), 2)
        pooled = np.maximum(most[kept, column], 0)
        hidden, chance = self.combine(pooled)
        error = ((chance - label) * weight / docs).astype(np.float32)
        back = np.outer(error, w["out"]) * (hidden > 0)
        down = (back @ w["hidden"].T) * (pooled > 0)
        spots = place[kept, column][..., None] + np.arange(WIDTH)
        seen = rows[kept[..., None], spots]
        inputs = w["embed"][seen].reshape(docs, 2 * FILTERS, -1)
        filters = np.zeros_like(w["filters"])
        np.add.at(filters.T, column, np.einsum("df,dfi->fi", down, inputs))
        embed = np.zeros_like(w["embed"])
        np.add.at(embed, seen.reshape(-1), (down[..., None] * w["filters"].T[column]).reshape(-1, EMBED))
        bias = down.sum(axis=0).reshape(2, -1).sum(axis=0)
        return {"embed": embed, "filters": filters, "bias": bias, "hidden": pooled.T @ back, "hidden_bias": back.sum(axis=0), "out": hidden.T @ error, "out_bias": error.sum(keepdims=True)}

    def fit(self, texts: list[str], label: np.ndarray, weight: np.ndarray, epochs: int = EPOCHS, batch: int = 24, rate: float = 4e-3) -> ByteNetwork:
        """Fit on labelled texts by Adam; the rate falls to a tenth."""
        order, steps = np.random.default_rng(11), 0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        total = epochs * -(-len(texts) // batch)
        for _ in range(epochs):
            shuffled = order.permutation(len(texts))
            for i in range(0, len(texts), batch):
                part, steps = shuffled[i : i + batch], steps + 1
                data, offsets = utf8(pa.array([texts[j] for j in part], pa.string()))
                for k, g in self.gradients(data, offsets, label[part], weight[part]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    step = first[k] / (1 - 0.9**steps) / (np.sqrt(second[k] / (1 - 0.99**steps)) + 1e-8)
                    self.weights[k] -= (rate * 0.1 ** (steps / total) * step).astype(np.float32)
        return self


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> ByteNetwork | float:
    """Fit the network on the documents that ``labels`` marks 0 or 1.

    Of each label, at most about ``FIT_DOCS`` documents are drawn by a hash of
    the id and weighted to the label's share of all. With one label only, or
    none, the result is the constant share of ones (without any: 0.5).
    """
    labels = labels.where(F.col(label_column).isin(0, 1)).select(F.col(id_column), F.col(label_column).cast("int").alias("_label"))
    sizes = {r[0]: r[1] for r in labels.groupBy("_label").count().collect()}
    if len(sizes) < 2:
        return float(next(iter(sizes), 0.5))
    draw = F.pmod(F.xxhash64(F.lit("draw"), id_column), F.lit(1 << 30))
    drawn = labels.where(draw < F.when(F.col("_label") == 1, int(min(1, FIT_DOCS / sizes[1]) * (1 << 30))).otherwise(int(min(1, FIT_DOCS / sizes[0]) * (1 << 30))))
    # The draw bounds this side to about twice FIT_DOCS rows of two numbers.
    sample = docs.select(id_column, F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("_text")).join(F.broadcast(drawn), id_column).toPandas().sort_values(id_column, kind="stable")
    label = sample["_label"].to_numpy()
    if len(set(label)) < 2:
        return sizes[1] / sum(sizes.values())
    share = np.array([sizes[0], sizes[1]]) / sum(sizes.values())
    weight = share[label] / (np.bincount(label, minlength=2) / len(label))[label]
    return ByteNetwork.start().fit(sample["_text"].tolist(), label, weight)


def score_quality(docs: DataFrame, network: ByteNetwork | float, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score of each whole text: id and score, from 0 to 1. Null text is
    rated like an empty one; rows with equal ids each get a row; further
    columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for a, b in chunks(data, offsets):
                if isinstance(network, float):
                    score = np.full(b - a, network)
                else:
                    score = network.score(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(score)], [id_column, "score"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(run, f"{id_column} long, score double")
