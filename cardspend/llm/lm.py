"""Scoring of texts by a causal self-attention language model.

The model reads words as the subword ids they are made of. What a word's ids
tell about its kind (say, its language) is its embedding. Attention over the
words before it weighs which kind comes next, and how likely a word just seen
comes again. How frequent a word is among all training texts does the rest; words that
none of them has are one unknown token to the model.

Counts cover all training texts, those of ids in each kind too, and so do the
kinds themselves: they come from how often words stand together in a text,
summed over all training texts. The attention weights are fitted block by block,
on all windows of training texts, and averaged.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardspend.llm.blocks import PART, each_block, in_blocks, joined_sums, parts, sums, unpacked
from cardspend.llm.tokens import byte_table
from cardspend.llm.words import Words, WordTable, chunks, flat, utf8, words_of
from cardspend.session import materialize

KINDS, WIDTH = 8, 8
#: Tokens that a window scores; it also sees as many before them.
STRIDE = 16
BATCH = 64
#: Groups of words, by their codes, whose shares in a text tell its kind.
GROUPS = 256
#: The code and the embedding row of a text's end.
END = np.uint64(0x5851F42D4C957F2D)
_AHEAD = np.arange(2 * STRIDE) >= np.arange(STRIDE)[:, None] + STRIDE
#: Distance of each earlier place from the one that is scored.
_APART = np.clip(np.arange(STRIDE)[:, None] + STRIDE - 1 - np.arange(2 * STRIDE), 0, 2 * STRIDE - 1)


@dataclass
class Kinds:
    """What subword ids tell about a word: each id's log chance in each kind
    and the kinds' log shares."""

    vocabulary: str
    kinds: np.ndarray
    shares: np.ndarray
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    @classmethod
    def of(cls, counts: np.ndarray, vocabulary: str) -> Kinds:
        """From how often each kind of text has each id."""
        # An id that a kind lacks gets a part of its share in all kinds.
        everywhere = (counts.sum(axis=0) + 1e-3) / (counts.sum() + 1)
        kinds = np.log((counts + 20 * everywhere) / (counts.sum(axis=1, keepdims=True) + 20))
        shares = np.log((counts.sum(axis=1) + 1) / (counts.sum() + KINDS))
        return cls(vocabulary, kinds.T.astype(np.float32), shares)

    def rows(self, words: list[bytes]) -> np.ndarray:
        """For each word the chance of each kind."""
        ids, sizes = flat(byte_table(self.vocabulary).make(words), np.int64)
        odds = np.add.reduceat(self.kinds[ids], np.cumsum(sizes) - sizes, axis=0) + self.shares
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        return (odds / odds.sum(axis=1, keepdims=True)).astype(np.float32)


@dataclass
class TextKinds:
    """Kinds of texts with similar words, each by its share of every group of
    words."""

    vocabulary: str
    size: int
    centres: np.ndarray

    @classmethod
    def fit(cls, words: Words, vocabulary: str, size: int) -> TextKinds:
        return cls.of(together(group_shares(words)), vocabulary, size)

    @classmethod
    def of(cls, met: np.ndarray, vocabulary: str, size: int) -> TextKinds:
        """From how often groups of words meet in a text: the kinds are the
        non-negative factors whose products add up to these figures."""
        met = met.reshape(GROUPS, GROUPS)
        like = met / np.maximum(np.linalg.norm(met, axis=0), 1e-9)
        start = like[:, [met.diagonal().argmax()]]
        for _ in range(KINDS - 1):  # start from groups that are far from each other
            start = np.append(start, like[:, [(like.T @ start).max(axis=1).argmin()]], axis=1)
        factors = start * np.sqrt(np.trace(met) / KINDS)
        for _ in range(300):
            factors = factors * (0.5 + 0.5 * (met @ factors) / np.maximum(factors @ (factors.T @ factors), 1e-12))
        return cls(vocabulary, size, (factors / np.maximum(np.linalg.norm(factors, axis=0), 1e-9)).T)

    def count(self, words: Words, training: np.ndarray) -> np.ndarray:
        """How often the training texts of each kind have each id."""
        ids, doc = text_ids(words, self.vocabulary)
        kind = (group_shares(words) @ self.centres.T).argmax(axis=1)
        own, size = training[doc], self.size
        return np.bincount(kind[doc[own]] * size + ids[own], minlength=KINDS * size)


def group_shares(words: Words) -> np.ndarray:
    """Each text's share of every group of words, as vectors of length 1."""
    group = (words.codes % np.uint64(GROUPS)).astype(np.int64)
    share = np.sqrt(np.bincount(words.doc * GROUPS + group, minlength=words.docs * GROUPS).reshape(-1, GROUPS))
    return share / np.maximum(np.linalg.norm(share, axis=1, keepdims=True), 1e-9)


def together(share: np.ndarray) -> np.ndarray:
    """How often each two groups of words meet in a text."""
    return (share.T @ share).reshape(-1)


def groups_together(blocks: DataFrame) -> np.ndarray:
    """``together`` of the training texts of all blocks."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, block = np.zeros(GROUPS * GROUPS), None
        for block, texts in each_block(batches):
            training = texts["training"].to_numpy()
            for a, b, words in _texts(texts["text"]):
                total += together(group_shares(words)[training[a:b]])
        if block is not None:
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([total.tobytes()])], ["block", "codes"])

    return np.zeros(GROUPS * GROUPS) + added(blocks.mapInArrow(add, "block long, codes binary"))


def text_ids(words: Words, vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of all texts and the text of each."""
    table = byte_table(vocabulary)
    ids, sizes = table.expand(table.find(words))
    return ids, np.repeat(words.doc, sizes)


def id_counts(blocks: DataFrame, kinds: TextKinds) -> np.ndarray:
    """How often each kind has each id in the training texts of all blocks."""
    size = kinds.size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(KINDS * size, np.int64)
        for _, texts in each_block(batches):
            training = texts["training"].to_numpy()
            for a, b, words in _texts(texts["text"]):
                total += kinds.count(words, training[a:b])
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["place", "n"])

    found = blocks.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(KINDS * size)
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    return counts.reshape(KINDS, size)


_TABLES: dict[str, WordTable] = {}


def word_table(kinds_of_ids: Kinds) -> WordTable:
    if kinds_of_ids.key not in _TABLES:
        _TABLES.clear()
        _TABLES[kinds_of_ids.key] = WordTable(kinds_of_ids.rows, np.float32)
    return _TABLES[kinds_of_ids.key]


@dataclass
class Tokens:
    """Tokens of some texts in order, ends included: codes, text of each and
    chance of each kind."""

    codes: np.ndarray
    doc: np.ndarray
    kinds: np.ndarray
    docs: int

    @classmethod
    def of(cls, words: Words, kinds_of_ids: Kinds) -> Tokens:
        table = word_table(kinds_of_ids)
        rows = table.find(words)
        values = table.values[: len(table.rows) * KINDS].reshape(-1, KINDS)[rows]
        ends = np.cumsum(words.per_doc())
        values = np.insert(values, ends, np.exp(kinds_of_ids.shares), axis=0)
        return cls(np.insert(words.codes, ends, END), np.insert(words.doc, ends, np.arange(words.docs)), values, words.docs)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Overlapping windows of 2 * STRIDE tokens, the last STRIDE of which
        are scored, each token in one window; and which places are in the
        text. Places outside hold -1."""
        sizes = np.bincount(self.doc, minlength=self.docs)
        n = -(-sizes // STRIDE)
        doc = np.repeat(np.arange(self.docs), n)
        start = (np.arange(len(doc)) - (np.cumsum(n) - n)[doc]) * STRIDE
        at = start[:, None] + np.arange(-STRIDE, STRIDE)
        inside = (at >= 0) & (at < sizes[doc][:, None])
        return np.where(inside, at + (np.cumsum(sizes) - sizes)[doc][:, None], -1), inside


def last_max(x: np.ndarray) -> np.ndarray:
    """Maximum over a short last axis, which is kept. Whole columns are compared
    at once, since numpy takes long to go from row to row."""
    return np.ascontiguousarray(x.reshape(-1, x.shape[-1]).T).max(axis=0).reshape(*x.shape[:-1], 1)


@dataclass
class AttentionModel:
    """One attention layer. A place's kinds give its key, the kinds just
    before a token its query; what is heeded gives the odds of each kind and
    of a word seen again."""

    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls) -> AttentionModel:
        draw = np.random.default_rng(3).normal
        value = np.zeros((KINDS, KINDS + 1))
        value[:, 1:] = 4 * np.eye(KINDS)
        weights = {"query": draw(0, 0.3, (KINDS, WIDTH)), "key": draw(0, 0.3, (KINDS, WIDTH)), "near": np.zeros(2 * STRIDE), "value": value, "bias": np.append(-4.0, np.zeros(KINDS))}
        return cls({k: v.astype(np.float32) for k, v in weights.items()})

    def forward(self, tokens: Tokens, rows: np.ndarray, inside: np.ndarray, shares: np.ndarray, chance: np.ndarray) -> dict[str, np.ndarray]:
        """Chance of each scored place of the windows. ``shares`` are the
        kinds' shares of all tokens, ``chance`` is each token's own."""
        w, shares = self.weights, shares.astype(np.float32)
        seen = tokens.kinds.take(rows, axis=0, mode="wrap")
        seen[~inside] = 0
        keys, queries = seen @ w["key"], seen[:, STRIDE - 1 : -1] @ w["query"]
        heed = queries @ keys.transpose(0, 2, 1)
        heed += np.where(_AHEAD, np.float32(-1e9), w["near"][_APART])
        edge = np.flatnonzero(~inside.all(axis=1))
        heed[edge] += np.where(inside[edge], np.float32(0), np.float32(-1e9))[:, None]
        # A text's first token has nothing to heed: all its weights become 0.
        heed -= np.maximum(last_max(heed), -1e4)
        np.exp(heed, out=heed)
        heed /= np.maximum(heed.sum(axis=2, keepdims=True), 1e-9)
        mixed = heed @ seen
        odds = mixed @ w["value"] + w["bias"]
        odds = np.exp(odds - last_max(odds))
        gates = odds / odds.sum(axis=2, keepdims=True)
        codes = tokens.codes[rows]
        same = codes[:, STRIDE:, None] == codes[:, None, :]
        again = np.einsum("wij,wij->wi", heed, same, dtype=np.float32)
        scored = rows[:, STRIDE:]
        ways = np.concatenate([again[..., None], (seen[:, STRIDE:] / shares) * chance[scored][..., None]], axis=2)
        return {"seen": seen, "keys": keys, "queries": queries, "heed": heed, "mixed": mixed, "gates": gates, "same": same, "ways": ways, "chance": np.maximum((gates * ways).sum(axis=2), 1e-30)}

    def gradients(self, tokens: Tokens, rows: np.ndarray, inside: np.ndarray, shares: np.ndarray, chance: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w, f = self.weights, self.forward(tokens, rows, inside, shares, chance)
        part = inside[:, STRIDE:] / max(1, inside[:, STRIDE:].sum()) / f["chance"]
        down = -f["ways"] * part[..., None]
        down = f["gates"] * (down - (down * f["gates"]).sum(axis=2, keepdims=True))
        pull = (down @ w["value"].T) @ f["seen"].transpose(0, 2, 1) - (part * f["gates"][..., 0])[..., None] * f["same"]
        pull = f["heed"] * (pull - (pull * f["heed"]).sum(axis=2, keepdims=True))
        flat = down.reshape(-1, KINDS + 1)
        before = f["seen"][:, STRIDE - 1 : -1].reshape(-1, KINDS)
        return {
            "query": before.T @ (pull @ f["keys"]).reshape(-1, WIDTH),
            "key": f["seen"].reshape(-1, KINDS).T @ (pull.transpose(0, 2, 1) @ f["queries"]).reshape(-1, WIDTH),
            "near": np.bincount(_APART.reshape(-1), weights=pull.sum(axis=0, dtype=float).reshape(-1), minlength=2 * STRIDE),
            "value": f["mixed"].reshape(-1, KINDS).T @ flat,
            "bias": flat.sum(axis=0),
        }

    def fit(self, tokens: Tokens, rows: np.ndarray, inside: np.ndarray, shares: np.ndarray, chance: np.ndarray, rate: float = 0.03) -> AttentionModel:
        """One pass over the windows by Adam with a falling rate."""
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        order, steps = np.random.default_rng(5).permutation(len(rows)), -(-len(rows) // BATCH)
        for step in range(1, steps + 1):
            part = order[(step - 1) * BATCH : step * BATCH]
            for k, g in self.gradients(tokens, rows[part], inside[part], shares, chance).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] = (self.weights[k] - rate * (1 - 0.9 * step / steps) * change).astype(np.float32)
        return self

    def score(self, tokens: Tokens, shares: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """Log10 probability of each text."""
        rows, inside = tokens.windows()
        out = np.zeros(len(tokens.codes) + 1)
        for a in range(0, len(rows), BATCH):
            found = self.forward(tokens, rows[a : a + BATCH], inside[a : a + BATCH], shares, chance)["chance"]
            out[rows[a : a + BATCH, STRIDE:]] = np.log10(found)
        return np.bincount(tokens.doc, weights=out[:-1], minlength=tokens.docs)


def chances(counts: np.ndarray, total: int, distinct: int) -> np.ndarray:
    """Chance of tokens by how often training texts have them; all that they
    lack are one more token."""
    return (counts + 0.5) / (total + 0.5 * (distinct + 1))


def _texts(column: pa.ChunkedArray) -> Iterator[tuple[int, int, Words]]:
    data, offsets = utf8(column)
    for a, b in chunks(data, offsets):
        yield a, b, words_of(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])


def added(vectors: DataFrame) -> np.ndarray:
    """Sum of packed vectors: first within groups of blocks, then over these."""

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(x.as_buffer()) for x in table["codes"]], axis=0)
        return pa.table([table["block"][:1], pa.array([total.tobytes()])], names=["block", "codes"])

    vectors = vectors.select("block", "codes")
    first = vectors.groupBy(F.pmod(F.xxhash64("block"), F.lit(64))).applyInArrow(add, "block long, codes binary")
    return np.sum([np.frombuffer(x.codes) for x in first.collect()], axis=0)  # 64 rows at most


def score_texts(docs: DataFrame, training: Column, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fit a model on the rows where ``training`` holds and score every text.

    ``vocabulary`` is a rank file of a byte-level vocabulary. Returns the id,
    n_tokens (words and an end), n_known (of them in training texts),
    train_tokens, base_score (log10 probability by smoothed word counts) and
    score (by the attention model). White space between words and the case of
    A-Z do not count. Null text is empty; ids are unique; without training
    rows every token is unknown; an empty table gives no rows.
    """
    with open(vocabulary, "rb") as file:
        size = 1 + max(int(line.split()[1]) for line in file)
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    blocks, buckets = in_blocks(rows)
    kinds_of_ids = Kinds.of(id_counts(blocks, TextKinds.of(groups_together(blocks), vocabulary, size)), vocabulary)
    shapes = {k: v.shape for k, v in AttentionModel.start().weights.items()}

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in each_block(batches):
            training = texts["training"].to_numpy()
            found, weight = [], np.zeros(1 + KINDS + 1 + sum(int(np.prod(x)) for x in shapes.values()))
            model = AttentionModel.start()
            for a, b, words in _texts(texts["text"]):
                tokens = Tokens.of(words, kinds_of_ids)
                own = training[a:b][tokens.doc]
                codes, row = np.unique(tokens.codes, return_inverse=True)
                counts = np.bincount(row, weights=own, minlength=len(codes))
                found.append((codes, counts))
                shares = tokens.kinds[own].sum(axis=0)
                weight[: KINDS + 1] += [own.sum(), *shares]
                windows, inside = tokens.windows()
                fitted = np.flatnonzero(own[windows[:, STRIDE]])
                if len(fitted):
                    chance = chances(np.maximum(counts[row] - 1, 0), own.sum(), (counts > 0).sum()).astype(np.float32)
                    model.fit(tokens, windows[fitted], inside[fitted], shares / shares.sum(), chance)
                    weight[KINDS + 1] += len(fitted)
            codes, counts = (np.concatenate(x) for x in zip(*found, strict=True))
            codes, row = np.unique(codes, return_inverse=True)
            yield parts(block, codes, np.bincount(row, weights=counts, minlength=len(codes)), buckets)
            weight[KINDS + 2 :] = weight[KINDS + 1] * np.concatenate([model.weights[k].reshape(-1) for k in shapes])
            yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([block]), pa.array([weight.tobytes()]), pa.array([b""])], ["bucket", "block", "codes", "counts"])

    learned = materialize(blocks.mapInArrow(learn, PART), "learned")
    often = materialize(sums(learned.where("bucket >= 0")), "sums")
    vector = added(learned.where("bucket < 0"))
    model, shares = AttentionModel.start(), np.exp(kinds_of_ids.shares)
    if np.ndim(vector) and vector[KINDS + 1]:
        means = np.split(vector[KINDS + 2 :] / vector[KINDS + 1], np.cumsum([int(np.prod(x)) for x in shapes.values()])[:-1])
        model = AttentionModel({k: x.reshape(shapes[k]).astype(np.float32) for k, x in zip(shapes, means, strict=True)})
        shares = vector[1 : KINDS + 1] / vector[0]
    total, distinct = (int(x or 0) for x in often.agg(F.sum("total"), F.sum("distinct")).first())

    def score(block: pa.Table, sent: pa.Table) -> pa.Table:
        texts = unpacked(block["docs"][0])
        every = [Tokens.of(words, kinds_of_ids) for _, _, words in _texts(texts["text"])]
        known = np.unique(np.concatenate([tokens.codes for tokens in every]))
        times, out = joined_sums(sent, np.uint32), []
        for tokens in every:
            c = times[np.searchsorted(known, tokens.codes)]
            chance = chances(c, total, distinct)
            columns = [np.bincount(tokens.doc, weights=x, minlength=tokens.docs) for x in (np.ones(len(c)), c > 0, np.log10(chance))]
            out.append(np.array([*columns, model.score(tokens, shares, chance.astype(np.float32))]))
        n, some, base, own = np.concatenate(out, axis=1)
        columns = [texts["id"], pa.array(n.astype(np.int64)), pa.array(some.astype(np.int64)), pa.array(np.full(len(base), total)), pa.array(base), pa.array(own)]
        return pa.table(columns, names=[id_column, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = f"{id_column} long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.groupBy("block").cogroup(often.groupBy("block")).applyInArrow(score, schema)
