"""Subword ids of public vocabularies, worked out once per distinct word."""

from __future__ import annotations

import base64
import os
from functools import cache
from typing import TYPE_CHECKING

import numpy as np
import regex

from cardspend.llm.words import Words, WordTable

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# The word vocabulary splits words into these pieces before it merges them.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Up to here, lower case and composition are the same in every Unicode version.
SIMPLE = regex.compile("[\x21-\x7e\xa1-\xac\xae-İĲ-ňŊ-ž]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordVocabulary:
    """Ids of a BPE vocabulary that lower-cases, drops white space and marks
    the ends of words, as the ``tokenizers`` library gives them.

    The library spends most of its time outside the merges, so words of
    common characters are merged by ``tiktoken`` with the same ranks: a byte
    that UTF-8 never uses stands for the end-of-word mark. All other words go
    through the library itself.
    """

    END = b"\xff"

    def __init__(self, path: str) -> None:
        import json

        import tiktoken
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.whole: Tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        letters = _byte_letters(ByteLevel.alphabet())
        ranks = {}
        for token, rank in vocabulary.items():
            if not token.startswith("<|"):
                end = token.endswith("</w>")
                ranks[bytes(letters[c] for c in (token[:-4] if end else token)) + self.END * end] = rank
        ranks[self.END] = len(vocabulary)
        self.merges = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})

    def ids(self, words: list[bytes]) -> list[list[int]]:
        merge, out, rest = self.merges._core_bpe.encode_single_piece, [], []
        for i, raw in enumerate(words):
            text = raw.decode()
            if not SIMPLE.fullmatch(text) or "<|" in text:
                rest.append(i)
                out.append([])
                continue
            text = text.lower()
            if text.isalpha():
                out.append(merge(text.encode() + self.END))
            else:
                out.append([x for piece in PIECES.findall(text) for x in merge(piece.encode() + self.END)])
        if rest:
            for i, found in zip(rest, self.whole.encode_batch([words[i].decode() for i in rest], add_special_tokens=False), strict=True):
                out[i] = found.ids
        return out


def _byte_letters(alphabet: list[str]) -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies:
    printable Latin-1 stands for itself, the rest follows from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    letters = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}
    assert set(letters) == set(alphabet)
    return letters


@cache
def word_table(path: str) -> WordTable:
    """Table of this worker for the ids of a word vocabulary's file."""
    return WordTable(WordVocabulary(path).ids, np.uint32)


@cache
def byte_table(path: str) -> WordTable:
    """The same for a rank file of a byte-level vocabulary; each word is
    encoded as one piece with a space before it, so ids give back the words."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    merge = tiktoken.Encoding("bytes", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
    return WordTable(lambda words: [merge(b" " + w) for w in words], np.uint32)


def token_ids(table: WordTable, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in order, and the number of ids of each document."""
    ids, sizes = table.expand(table.find(words))
    return ids, np.bincount(words.doc, weights=sizes, minlength=words.docs).astype(np.int64)

