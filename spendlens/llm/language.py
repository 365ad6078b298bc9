"""Language of every word and document with a linear-chain conditional random field.

A word's score for a language is a sum of learned weights of its hashed
features: prefixes and suffixes of one to four bytes, byte n-grams, and the word
itself as a lexicon entry.  Learned transitions say how likely neighbouring
words change language, so code-switched text is labelled word by word
(forward-backward); a document takes the language with the largest mean share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.words import Words, mix, slices, split_words, word_hashes

SLOTS = 1 << 18
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """``weights`` has a row per language and a column per hashed feature; ``change`` is from, to."""

    languages: list[str]
    weights: np.ndarray
    change: np.ndarray


def distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and one position of each distinct word, and each word's index among them."""
    return np.unique(word_hashes(words), return_index=True, return_inverse=True)


def word_features(words: Words, which: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word, slot) pairs of the features of the words at ``which``."""
    start, length = words.start[which], words.end[which] - words.start[which]
    data, index = words.data, np.arange(len(which))
    rows, codes = [index], [hashes]
    for n in (1, 2, 3, 4):
        own = index[length >= n]
        for kind, at in ((n, start[own]), (n + 4, start[own] + length[own] - n)):
            code = np.full(len(own), kind, np.uint64)
            for i in range(n):
                code = code << np.uint64(8) | data[at + i].astype(np.uint64)
            rows.append(own)
            codes.append(mix(code))
    for n in (2, 3):
        count = np.maximum(length - n + 1, 0)
        own = np.repeat(index, count)
        at = start[own] + np.arange(len(own)) - (np.cumsum(count) - count)[own]
        code = np.full(len(own), n + 8, np.uint64)
        for i in range(n):
            code = code << np.uint64(8) | data[at + i].astype(np.uint64)
        rows.append(own)
        codes.append(mix(code))
    return np.concatenate(rows), (np.concatenate(codes) & np.uint64(SLOTS - 1)).astype(np.int64)


def emissions(weights: np.ndarray, rows: np.ndarray, slots: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(rows, w[slots], n) for w in weights], axis=1)


def _potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))


def forward_backward(near: np.ndarray, change: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label for each word, and expected label changes summed over all texts.

    ``near`` holds the words' potentials, ``first`` where each text begins.  All
    texts advance together, word by word, the longest ones longest.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, end = first[:-1][order], first[1:][order] - 1
    running = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), side="left")
    ahead, behind = np.empty_like(near), np.ones_like(near)
    state = np.ones((len(length), near.shape[1]))
    for t, k in enumerate(running):
        at = begin[:k] + t
        state = near[at] * (state[:k] @ change if t else 1.0)
        state /= state.sum(axis=1, keepdims=True)
        ahead[at] = state
    state = np.ones((len(length), near.shape[1]))
    for t, k in enumerate(running):
        at = end[:k] - t
        if t:
            state = (state[:k] * near[at + 1]) @ change.T
            state /= state.sum(axis=1, keepdims=True)
            behind[at] = state
    marginal = ahead * behind
    marginal /= marginal.sum(axis=1, keepdims=True)
    inner = np.ones(len(near), bool)
    inner[first[:-1][length > 0]] = False
    later = np.flatnonzero(inner)
    right = near[later] * behind[later]
    scale = np.einsum("ni,ij,nj->n", ahead[later - 1], change, right)
    return marginal, change * np.einsum("ni,nj->ij", ahead[later - 1] / scale[:, None], right)


def fit(texts: list[str], labels: list[str], steps: int = 40, span: int = 64, seed: int = 7) -> LanguageModel:
    """Learn from texts of one language each.

    Stretches of 4 to 40 words from different texts are strung together, so that
    the chain also sees changes of language; maximum likelihood by Adam.
    """
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    words = split_words(pa.array(texts, pa.large_string()), fold=True)
    hashes, which, word = distinct_words(words)
    label = np.repeat([languages.index(x) for x in labels], np.diff(words.first))
    cuts = np.cumsum(rng.integers(4, 41, len(word) // 4 + 1))
    pieces = np.split(np.arange(len(word)), np.unique(np.concatenate([cuts[cuts < len(word)], words.first[1:-1]])))
    order = np.concatenate([pieces[i] for i in rng.permutation(len(pieces))])
    word, label = word[order], label[order]
    first = np.append(np.arange(0, len(word), span), len(word))
    rows, slots = word_features(words, which, hashes)
    L, n = len(languages), len(word)
    same = np.ones(n, bool)
    same[first[:-1]] = False
    seen = np.zeros((L, L))
    later = np.flatnonzero(same)
    np.add.at(seen, (label[later - 1], label[later]), 1)
    truth = np.stack([np.bincount(word, label == i, len(which)) for i in range(L)], axis=1)
    weights, change = np.zeros((L, SLOTS)), np.zeros((L, L))
    momentum = [np.zeros_like(weights), np.zeros_like(change)]
    square = [np.zeros_like(weights), np.zeros_like(change)]
    for step in range(1, steps + 1):
        near = _potentials(emissions(weights, rows, slots, len(which)))[word]
        marginal, changes = forward_backward(near, np.exp(change), first)
        guess = np.stack([np.bincount(word, marginal[:, i], len(which)) for i in range(L)], axis=1)
        error = (guess - truth) / n
        gradients = [
            np.stack([np.bincount(slots, error[rows, i], SLOTS) for i in range(L)]) + 1e-7 * weights,
            (changes - seen) / n,
        ]
        for i, (value, g) in enumerate(zip((weights, change), gradients)):
            momentum[i] = 0.9 * momentum[i] + 0.1 * g
            square[i] = 0.99 * square[i] + 0.01 * g * g
            value -= 0.1 * (momentum[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)
    return LanguageModel(languages, weights.astype(np.float32), np.exp(change))


def label_words(model: LanguageModel, column: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of each text and each word's probability for every language."""
    words = split_words(column, fold=True)
    hashes, which, word = distinct_words(words)
    scores = emissions(model.weights, *word_features(words, which, hashes), len(which))
    return words, forward_backward(_potentials(scores)[word], model.change, words.first)[0]


def train(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 150) -> LanguageModel:
    """Fit on about ``per_language`` labelled rows of each language, drawn by a hash of the id and the text."""
    labelled = docs.where(learn_from & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[lang_col]: r["count"] for r in labelled.groupBy(lang_col).count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, SLOTS), np.float32), np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64(F.lit("language"), id_col, text_col), F.lit(1_000_003)) / 1_000_003
    rows = labelled.where(draw < share[F.col(lang_col)]).select(text_col, lang_col).limit(2 * per_language * len(counts)).collect()
    if not rows:
        return LanguageModel([], np.zeros((0, SLOTS), np.float32), np.zeros((0, 0)))
    return fit([r[0] for r in rows], [r[1] for r in rows])


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1); columns of these names are replaced.

    A text that is null or has no letter gets ``und`` and score 0, as does every
    text when the model has learned no language.  Very long texts are read whole; an empty
    table stays empty.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    place = kept.index(text_col)
    letters = F.coalesce(F.col(text_col), F.lit("")).rlike(r"\p{L}")
    source = docs.select(F.struct(*kept).alias("row"), letters.alias("letters"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.append_column("text", batch.column("row").field(place)), "text"):
                column = part.column("text")
                names = np.full(len(column), UNDETERMINED, object)
                scores = np.zeros(len(column))
                if model.languages:
                    words, marginal = label_words(model, column)
                    total = np.concatenate([np.zeros((1, marginal.shape[1])), np.cumsum(marginal, axis=0)])
                    n = np.diff(words.first)
                    mean = (total[words.first[1:]] - total[words.first[:-1]]) / np.maximum(n, 1)[:, None]
                    some = (n > 0) & part.column("letters").to_numpy(zero_copy_only=False)
                    names[some] = np.array(model.languages, object)[mean.argmax(axis=1)[some]]
                    scores[some] = np.clip(mean.max(axis=1)[some], 0, 1)
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(names, pa.string()), pa.array(scores)], names=["row", "lang_pred", "lang_score"])

    row = source.schema["row"].dataType.simpleString()
    return source.mapInArrow(predict, f"row {row}, lang_pred string, lang_score double").select("row.*", "lang_pred", "lang_score")
