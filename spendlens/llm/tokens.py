"""Token ids of whole Arrow text columns.

The tokenizer splits at white space before anything else, so a text's ids are
its words' ids in a row.  Each distinct word is encoded once per worker and then
looked up by its hash.  Where the tokenizer ignores case, or sets closing
punctuation apart itself, words are looked up without these, which leaves far
fewer distinct ones.
"""

from __future__ import annotations

import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from spendlens.llm.words import Words, fold_case, split_words, word_hashes

_CACHED_WORDS = 400_000
_LETTERS = string.ascii_lowercase
_ALPHANUMERIC = np.isin(np.arange(256), np.frombuffer((string.ascii_letters + string.digits).encode(), np.uint8))


class WordEncoder:
    """Encodes columns with a tokenizer whose ids never depend on what lies beyond white space."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.letters_only = Tokenizer(self.tokenizer.model)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Added tokens are found before any rule applies; the short cuts know them by their "<".
        safe = all("<" in token for token in added)
        self.ignores_case = safe and self._pieces(_LETTERS.upper()) == self._pieces(_LETTERS)
        self.keeps_letters = safe and self._pieces(_LETTERS) == [_LETTERS]
        apart = [c for c in string.punctuation if safe and c not in "".join(added) and all(self._pieces(x + c + c) == [*self._pieces(x), *self._pieces(c + c)] for x in ("a", "Z", "0"))]
        self.closing = np.isin(np.arange(256), [ord(c) for c in apart])
        self._forget()

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer's rules hand to its model."""
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normal.normalize_str(text) if normal else text
        return [piece for piece, _ in split.pre_tokenize_str(text)] if split else [text]

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _units(self, column: pa.Array) -> Words:
        """The column's words, folded and without closing punctuation where that changes no id."""
        words = split_words(column)
        data = fold_case(words.data) if self.ignores_case else words.data
        marked = np.unique(np.searchsorted(words.start, np.flatnonzero(data == ord("<")), side="right") - 1)
        if self.ignores_case:
            for i in marked:  # may be an added token, which has its own case
                data[words.start[i] : words.end[i]] = words.data[words.start[i] : words.end[i]]
        inner = np.arange(1, len(data) + 1, dtype=np.int32)
        inner[self.closing[data]] = 0
        stem = np.maximum.accumulate(inner, out=inner)[words.end - 1].astype(np.int64)
        cut = stem[(stem > words.start) & (stem < words.end) & _ALPHANUMERIC[data[stem - 1]]]
        start, end = (np.sort(np.concatenate([edge, cut])) for edge in (words.start, words.end))
        return Words(data, start, end, np.searchsorted(start, words.bounds), words.bounds)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each word; lower-case letters go straight to the model if no rule changes them."""
        bare = [self.keeps_letters and t.isascii() and t.isalpha() and t.islower() for t in texts]
        out: list[list[int]] = [[] for _ in texts]
        for tokenizer, kind in ((self.letters_only, True), (self.tokenizer, False)):
            which = [i for i, b in enumerate(bare) if b == kind]
            for i, e in zip(which, tokenizer.encode_batch_fast([texts[i] for i in which], add_special_tokens=False)):
                out[i] = e.ids
        return out

    def _learn(self, words: Words, hashes: np.ndarray, which: np.ndarray) -> None:
        if len(self.hashes) + len(hashes) > _CACHED_WORDS:
            self._forget()
        counts, flat = [], [self.pool]
        for at in range(0, len(which), 20_000):
            ids = self._encode([words.text(i) for i in which[at : at + 20_000]])
            counts.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            flat.append(np.fromiter(chain.from_iterable(ids), np.uint32, int(counts[-1].sum())))
        count = np.concatenate(counts)
        first = len(self.pool) + np.cumsum(count) - count
        self.pool = np.concatenate(flat)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.first, self.count = (np.insert(a, at, b) for a, b in ((self.hashes, hashes), (self.first, first), (self.count, count)))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids begin (null: none)."""
        words = self._units(column)
        hashes, which, word = np.unique(word_hashes(words), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        if not known.all():
            full = len(self.hashes) + int((~known).sum()) > _CACHED_WORDS
            new = np.ones(len(hashes), bool) if full else ~known
            self._learn(words, hashes[new], which[new])
            at = np.searchsorted(self.hashes, hashes)
        count = self.count[at][word]
        ends = np.cumsum(count)
        own = np.repeat(self.first[at][word] - (ends - count), count)
        return self.pool[own + np.arange(len(own))], np.concatenate([[0], ends])[words.first]


_encoders: dict[str, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer definition (the JSON text), kept between tasks."""
    if definition not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        _encoders.clear()
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


def with_end(ids: np.ndarray, first: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` with ``end_id`` after each text."""
    return np.insert(ids, first[1:], end_id).astype(np.uint32), first + np.arange(len(first))
