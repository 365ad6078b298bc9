"""Graded quality with an ordinal cumulative-link regression.

One weight per hashed text feature gives a document a single score; ordered
thresholds turn it into the probability of reaching each grade.  Features are
words, their first six and last three bytes, and repetitions of the word before.
Features of fewer than ``MIN_TEXTS`` sampled texts keep weight zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.words import mix, slices, split_words, word_hashes

SLOTS = 1 << 18
MIN_TEXTS = 5


@dataclass
class GradeModel:
    """``thresholds[k]`` is the score at which ``grades[k + 1]`` or more becomes more likely than not."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: list[int]


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, slot, value) triples; a value grows with the logarithm of the feature's count."""
    words = split_words(column, fold=True)
    text = np.repeat(np.arange(len(column)), np.diff(words.first))
    hashes = word_hashes(words)
    ending, opening = np.full(len(hashes), 1, np.uint64), np.full(len(hashes), 2, np.uint64)
    for i in (3, 2, 1):
        ending = ending << np.uint64(8) | np.where(words.end - i >= words.start, words.data[np.maximum(words.end - i, 0)], 0).astype(np.uint64)
    for i in range(6):
        opening = opening << np.uint64(8) | np.where(words.start + i < words.end, words.data[np.minimum(words.start + i, words.end - 1)], 0).astype(np.uint64)
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]))
    slot = np.concatenate([hashes, mix(ending), mix(opening), np.full(len(again), 0, np.uint64)]) & np.uint64(SLOTS - 1)
    key, count = np.unique(np.concatenate([text, text, text, text[again]]) * SLOTS + slot.astype(np.int64), return_counts=True)
    text, slot = key // SLOTS, key % SLOTS
    value = 1 + np.log(count)
    norm = np.sqrt(np.bincount(text, value * value, len(column)))
    return text, slot, value / norm[text]


def _reach(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -40, 40)))


def fit(texts: list[str], grades: list[int], steps: int = 150) -> GradeModel:
    """Maximum likelihood by Adam.  Only grades that occur have a threshold."""
    known = sorted(set(grades))
    parts = []
    for at in range(0, len(texts), 256):
        text, slot, value = text_features(pa.array(texts[at : at + 256], pa.large_string()))
        parts.append(((text + at).astype(np.int32), slot.astype(np.int32), value.astype(np.float32)))
    common = sum(np.bincount(slot, minlength=SLOTS) for _, slot, _ in parts) >= MIN_TEXTS
    text, slot, value = (np.concatenate(x) for x in zip(*[(t[common[s]], s[common[s]], v[common[s]]) for t, s, v in parts]))
    del parts
    grade = np.searchsorted(known, grades)
    n, top = len(grade), int(grade.max())
    share = np.array([(grade > k).mean() for k in range(top)])
    weights = np.zeros(SLOTS)
    start = np.log((1 - share) / share)
    # Thresholds are the first one and the (positive) steps above it.
    shape = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    m, s = np.zeros(SLOTS + top), np.zeros(SLOTS + top)
    rows = np.arange(n)
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.concatenate([shape[:1], np.exp(shape[1:])]))
        reach = np.column_stack([np.ones(n), _reach(np.bincount(text, weights[slot] * value, n), thresholds), np.zeros(n)])
        slope = reach * (1 - reach)
        chance = np.maximum(reach[rows, grade] - reach[rows, grade + 1], 1e-9)
        by_score = -(slope[rows, grade] - slope[rows, grade + 1]) / chance / n
        by_threshold = np.zeros(top)
        for k in range(top):
            by_threshold[k] = ((grade == k + 1) * slope[:, k + 1] / chance - (grade == k) * slope[:, k + 1] / chance).sum() / n
        tail = np.cumsum(by_threshold[::-1])[::-1]
        g = np.concatenate([np.bincount(slot, by_score[text] * value, SLOTS) + 1e-5 * weights, tail[:1], tail[1:] * np.exp(shape[1:])])
        m, s = 0.9 * m + 0.1 * g, 0.99 * s + 0.01 * g * g
        move = 0.15 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        weights -= move[:SLOTS]
        shape -= move[SLOTS:]
    return GradeModel(weights.astype(np.float32), np.cumsum(np.concatenate([shape[:1], np.exp(shape[1:])])), known)


def train(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade", max_rows: int = 8000) -> GradeModel | None:
    """Fit on at most about ``max_rows`` rated documents, drawn by a hash of the id; None without two grades.

    Ratings with a null grade are left out; of several ratings of an id the lowest counts.
    """
    rated = ratings.where(F.col(grade_col).isNotNull()).groupBy(id_col).agg(F.min(grade_col).alias("grade"))
    n = rated.count()
    draw = F.pmod(F.xxhash64(F.lit("quality"), id_col), F.lit(1_000_003)) / 1_000_003
    sample = rated.where(draw < max_rows / max(n, 1))
    rows = docs.select(id_col, text_col).join(sample, id_col).select(text_col, "grade").limit(2 * max_rows).collect()
    if len({r[1] for r in rows}) < 2:
        return None
    return fit([r[0] for r in rows], [r[1] for r in rows])


def grade(docs: DataFrame, model: GradeModel | None, at_least: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, expected grade, and the probability of grade ``at_least`` or more.

    Null and blank texts get the lowest grade that was learned and probability 0; without a
    model, both are null.  A grade above all learned ones has probability 0.  Very long texts
    are read whole; an empty table stays empty.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if model is None:
        return source.select(F.col("id").alias(id_col), F.lit(None).cast("double").alias("expected_grade"), F.lit(None).cast("double").alias("tail_probability"))

    steps = np.diff(model.grades)
    level = int(np.searchsorted(model.grades, at_least))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n = part.num_rows
                text, slot, value = text_features(part.column("text"))
                reach = _reach(np.bincount(text, model.weights[slot] * value, n), model.thresholds)
                blank = np.bincount(text, minlength=n) == 0
                reach[blank] = 0
                tail = np.column_stack([~blank, reach, np.zeros(n)])[:, level].astype(float)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(model.grades[0] + reach @ steps), pa.array(tail)], names=["id", "e", "t"])

    return source.mapInArrow(score, f"id {dict(source.dtypes)['id']}, e double, t double").toDF(id_col, "expected_grade", "tail_probability")
