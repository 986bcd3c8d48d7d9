"""Language identification by interpolated Kneser-Ney character models.

Each language has a model of the characters of its words, a word's start and
end included. A document goes to the language that needs the fewest bits a
character; one that needs clearly more than passages of its length known to be
in that language is rejected. Words are scored once each, so the cost of long texts
is that of finding their words.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import InitVar, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardspend.llm.words import Words, WordTable, chunks, mixed, utf8, words_of

ORDER = 5
#: Documents a language's model is fitted on, and further ones that set the limit for rejection.
FIT_DOCS, CALIBRATION_DOCS = 800, 200
#: Lengths of passages have limits of their own, from 1 to 2**12 characters. A
#: limit is what all but one in a hundred passages stay under, and a quarter more.
LENGTHS, PASSAGES, QUANTILE, MARGIN = 13, 16, 0.99, 1.25
#: Part that a number, key or address counts for beside other words: it is spelled alike in all languages.
FOREIGN_PART, FOREIGN = 0.01, re.compile(rb"[0-9@/_=]")
UNKNOWN = "und"
_EDGE = 32


def characters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of lower-cased words, each between two spaces, and each
    code point's word."""
    texts = [f" {w.decode('utf-8', 'replace').lower()} " for w in words]
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return points, np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)))


def grams(points: np.ndarray, word: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the ``order`` characters that end at each place, and whether
    they all lie in one word."""
    codes = np.zeros(len(points), np.uint64)
    for back in range(order - 1, -1, -1):
        codes[back:] = codes[back:] * np.uint64(0x100000001B3) + points[: len(points) - back] + np.uint64(1)
    whole = np.zeros(len(points), bool)
    whole[order - 1 :] = word[order - 1 :] == word[: len(word) - order + 1]
    return mixed(codes), whole


class HashArray:
    """Sorted hashes with a row of values each, one value per language.

    The leading bits of a hash lead to the first entry that shares them; the
    few entries from there on are compared.
    """

    def __init__(self, parts: list[tuple[np.ndarray, np.ndarray]], default: float) -> None:
        self.keys = np.unique(np.concatenate([np.array([2**64 - 1], np.uint64), *(keys for keys, _ in parts)]))
        self.values = np.full((len(self.keys), len(parts)), default, np.float32)
        for column, (keys, values) in enumerate(parts):
            self.values[np.searchsorted(self.keys, keys), column] = values
        self.missing = np.full(len(parts), default, np.float32)
        self.shift = np.uint64(64 - max(1, len(self.keys).bit_length()))
        lead = (self.keys >> self.shift).astype(np.int64)
        self.first = np.searchsorted(lead, np.arange(1 << (64 - int(self.shift))))
        self.steps = int(np.bincount(lead).max()) - 1

    def get(self, codes: np.ndarray) -> np.ndarray:
        at = np.minimum(self.first[(codes >> self.shift).astype(np.int64)], len(self.keys) - 1)
        for _ in range(self.steps):
            at += self.keys[at] < codes
        found = self.keys[at] == codes
        values = self.values[at]
        values[~found] = self.missing
        return values


@dataclass
class CharacterModel:
    """For each order, sorted n-gram hashes with their discounted shares and
    sorted context hashes with the weight of the next lower order."""

    shares: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    lower: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    alphabet: int = 1

    @classmethod
    def fit(cls, words: list[bytes], counts: np.ndarray, order: int = ORDER) -> CharacterModel:
        points, word = characters(words)
        model = cls(alphabet=len(np.unique(points)) + 1)
        for n in range(1, order + 1):
            codes, whole = grams(points, word, n)
            predicted = whole & np.append(False, word[1:] == word[:-1])[: len(whole)]
            context = grams(points, word, n - 1)[0] if n > 1 else np.zeros(len(points), np.uint64)
            context = np.append(np.uint64(0), context[:-1])
            if n == order:
                keys, first, back = np.unique(codes[predicted], return_index=True, return_inverse=True)
                times = np.bincount(back, weights=counts[word[predicted]], minlength=len(keys))
            else:  # in how many different places it goes on to the left
                longer, full = grams(points, word, n + 1)
                start = predicted & ~full
                pairs = np.where(full, longer, codes ^ np.uint64(_EDGE))[predicted | start]
                _, once = np.unique(pairs, return_index=True)
                keys, first, back = np.unique(codes[predicted][once], return_index=True, return_inverse=True)
                first, times = once[first], np.bincount(back, minlength=len(keys)).astype(float)
            ones, twos = (times == 1).sum(), (times == 2).sum()
            discount = ones / (ones + 2 * twos) if ones and twos else 0.5
            contexts, at = np.unique(context[predicted][first], return_inverse=True)
            total = np.bincount(at, weights=times, minlength=len(contexts))
            model.shares.append((keys, np.maximum(times - discount, 0) / total[at]))
            model.lower.append((contexts, discount * np.bincount(at, minlength=len(contexts)) / total))
        return model


@dataclass
class LanguageModels:
    """Models of all languages. More bits a character than ``limits`` has for
    a document's language and length lead to rejection."""

    languages: list[str]
    models: InitVar[list[CharacterModel]]
    limits: np.ndarray | None = None
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    def __post_init__(self, models: list[CharacterModel]) -> None:
        orders = range(ORDER if models else 0)
        self.shares = [HashArray([m.shares[n] for m in models], 0) for n in orders]
        self.lower = [HashArray([m.lower[n] for m in models], 1) for n in orders]
        self.rare = np.array([1 / m.alphabet for m in models], np.float32)

    def bits(self, points: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Bits that each word takes in each language, its end included."""
        chance = np.tile(self.rare, (len(points), 1))
        context = np.zeros(len(points), np.uint64)
        for n, (shares, lower) in enumerate(zip(self.shares, self.lower, strict=True), 1):
            codes, whole = grams(points, word, n)
            better = shares.get(codes) + lower.get(context) * chance
            chance = np.where(whole[:, None], better, chance)
            context = np.append(np.uint64(0), codes[:-1])
        bits, starts = -np.log2(chance), np.flatnonzero(np.append(True, word[1:] != word[:-1])[: len(word)])
        bits[starts] = 0
        return np.add.reduceat(bits, starts, axis=0)

    def word_rows(self, words: list[bytes]) -> np.ndarray:
        """For each word: characters, 1 if one of them is a letter, then the
        bits by language; characters and bits by the part that the word counts for."""
        points, word = characters(words)
        letter = [float(any(map(str.isalpha, w.decode("utf-8", "replace")))) for w in words]
        part = np.array([FOREIGN_PART if FOREIGN.search(w) else 1.0 for w in words])
        return np.column_stack([part * (np.bincount(word) - 1), letter, part[:, None] * self.bits(points, word)]).astype(np.float32)

    def score(self, table: WordTable, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each document: characters, number of words with letters, bits a character by language."""
        rows, width = table.find(words), 2 + len(self.languages)
        values = table.values[: len(table.rows) * width].reshape(-1, width)
        edges = np.searchsorted(words.doc, np.arange(words.docs + 1))
        full = np.flatnonzero(np.diff(edges))
        sums = np.zeros((words.docs, width))
        if len(full):
            sums[full] = np.add.reduceat(values[rows], edges[full], axis=0, dtype=np.float64)
        return sums[:, 0], sums[:, 1], sums[:, 2:] / np.maximum(sums[:, :1], FOREIGN_PART)

    def rejects(self, n: np.ndarray, best: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Whether texts of ``n`` characters take too many bits a character for language ``best``."""
        if self.limits is None:
            return np.zeros(len(n), bool)
        return bits > self.limits[best, np.minimum(np.log2(np.maximum(n, 1)).astype(int), LENGTHS - 1)]


def length_limits(n: np.ndarray, bits: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Most bits a character for texts of 1, 2, 4 and more characters, from the
    characters and bits of each word of known texts.

    Each text gives up to ``PASSAGES`` passages of each length, so a long one
    counts no more than others; a text that is shorter counts as it is.
    """
    ends, taken = np.cumsum(n), np.append(0, np.cumsum(bits))
    size = np.bincount(doc)
    size = size[size > 0]
    first, out = np.cumsum(size) - size, np.zeros(LENGTHS)
    start = np.unique(first[:, None] + size[:, None] * np.arange(PASSAGES) // PASSAGES)
    text = np.searchsorted(first, start, "right") - 1
    last = (first + size)[text] - 1
    before = ends[start] - n[start]
    for k in range(LENGTHS):
        end = np.searchsorted(ends, before + 2**k)
        whole = (end <= last) | (start == first[text])
        end = np.minimum(end, last)
        out[k] = np.quantile(((taken[end + 1] - taken[start]) / np.maximum(ends[end] - before, FOREIGN_PART))[whole], QUANTILE)
    # A shorter text is never held to less than a longer one.
    return MARGIN * np.maximum.accumulate(out[::-1])[::-1]


def fit_languages(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> LanguageModels:
    """Fit a model for each language of ``labelled``; rows with a null language
    or text are left out.

    A language's model is fitted on at most about ``FIT_DOCS`` documents and
    checked on ``CALIBRATION_DOCS`` others, drawn by a hash of their id.
    """
    labelled = labelled.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang_column).count().collect()}
    wanted, draw = FIT_DOCS + CALIBRATION_DOCS, F.pmod(F.xxhash64(F.lit("draw"), id_column), F.lit(1 << 30))
    drawn = F.lit(False)
    for lang, n in sizes.items():
        drawn = drawn | ((F.col(lang_column) == lang) & (draw < int(min(1, wanted / n) * (1 << 30))))
    sample = labelled.where(drawn).select(lang_column, text_column, draw.alias("draw")).toPandas().sort_values("draw", kind="stable")
    languages, models, checks = sorted(sizes), [], []
    for lang in languages:
        texts = sample.loc[sample[lang_column] == lang, text_column]
        fit = max(1, len(texts) * FIT_DOCS // wanted)
        words = words_of(*utf8(pa.array(texts[:fit], pa.string())))
        codes, first, counts = np.unique(words.codes, return_index=True, return_counts=True)
        models.append(CharacterModel.fit([words.text(i) for i in first], counts.astype(float)))
        checks.append(texts[fit:])
    found, limits = LanguageModels(languages, models), np.full((len(languages), LENGTHS), np.nan)
    table = WordTable(found.word_rows, np.float32)
    for i, texts in enumerate(checks):
        words = words_of(*utf8(pa.array(texts, pa.string())))
        if len(words.codes):
            rows = table.find(words)
            values = table.values[: len(table.rows) * (2 + len(languages))].reshape(-1, 2 + len(languages))[rows]
            limits[i] = length_limits(values[:, 0].astype(float), values[:, 2 + i].astype(float), words.doc)
    if not np.isnan(limits).all():  # a language without further texts gets the widest limits of the others
        found.limits = np.where(np.isnan(limits), np.nanmax(limits, axis=0), limits)
    return found


_TABLES: dict[str, WordTable] = {}


def identify_language(docs: DataFrame, models: LanguageModels, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Language of each whole text, with the id, lang_pred, score (0 to 1: how
    far it leads the others) and rejected.

    Texts that are null or have no letter get ``und`` and score 0 and are
    rejected, as is every text if ``models`` has no language. Rows with equal
    ids each get a row; further columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if models.key not in _TABLES:
            _TABLES.clear()
            _TABLES[models.key] = WordTable(models.word_rows, np.float32, limit=400_000)
        names = np.array([*models.languages, UNKNOWN], object)
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for a, b in chunks(data, offsets):
                words = words_of(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                n, letters, bits = models.score(_TABLES[models.key], words)
                best = np.full(len(n), len(names) - 1)
                score, out = np.zeros(len(n)), np.ones(len(n), bool)
                if models.languages:
                    known, least = letters > 0, bits.min(axis=1)
                    best[known] = bits.argmin(axis=1)[known]
                    # A lead of one bit a character counts like that of ten characters.
                    odds = np.exp2(-10 * (bits - least[:, None])).sum(axis=1)
                    score[known] = 1 / odds[known]
                    out = ~known | models.rejects(n, bits.argmin(axis=1), least)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(names[best], pa.string()), pa.array(score), pa.array(out)], [id_column, "lang_pred", "score", "rejected"])

    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return rows.mapInArrow(run, f"{id_column} long, lang_pred string, score double, rejected boolean")
