"""Benchmark passages in training documents.

A document is read in windows of an item's size, laid so that a run of five words
they share falls on the same place in both.  The SimHash fingerprint of each
window is looked up in a multi-index: eight one-byte tables, of which at least
one agrees to within three bits when the fingerprints differ in at most
``RADIUS`` bits, so no item within the radius is missed.  What is found is then
compared exactly, by the weighted similarity of the word runs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.words import shingles, slices, split_words, word_hashes

RADIUS = 26
_BITS = np.arange(64, dtype=np.uint64)
_NEAR = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)[None, :]) <= RADIUS // 8


def window_fingerprints(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """SimHash of each run ``hashes[start:end]`` (never empty): the majority of each bit."""
    size = end - start
    head = np.cumsum(size) - size
    own = hashes[np.repeat(start - head, size) + np.arange(size.sum())]
    out = np.zeros(len(start), np.uint64)
    for bit in _BITS:
        ones = np.add.reduceat((own >> bit) & np.uint64(1), head) if len(head) else head.astype(np.uint64)
        out |= (2 * ones > size.astype(np.uint64)).astype(np.uint64) << bit
    return out


class BenchmarkIndex:
    """The word runs and fingerprints of a set of benchmark items."""

    def __init__(self, texts: list[str], shingle_words: int):
        words = split_words(pa.array(texts, pa.large_string()), fold=True)
        self.hashes, self.first = shingles(words, word_hashes(words), shingle_words)
        self.size = np.diff(self.first)
        self.item = np.repeat(np.arange(len(texts)), self.size)
        self.order = np.argsort(self.hashes, kind="stable")
        self.sorted = self.hashes[self.order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes >> np.uint64(44)] = True
        self.counts = [Counter(self.hashes[a:b].tolist()) for a, b in zip(self.first[:-1], self.first[1:])]
        self.filled = np.flatnonzero(self.size)
        self.prints = window_fingerprints(self.hashes, self.first[:-1][self.filled], self.first[1:][self.filled])
        bytes_of = self.prints.view(np.uint8).reshape(-1, 8)
        self.tables = [[np.flatnonzero(_NEAR[value][bytes_of[:, block]]) for value in range(256)] for block in range(8)]

    def within_radius(self, print_: np.uint64) -> np.ndarray:
        """Items whose fingerprint differs from ``print_`` in at most ``RADIUS`` bits."""
        value = np.array([print_]).view(np.uint8)
        found = np.unique(np.concatenate([table[v] for table, v in zip(self.tables, value)]))
        return self.filled[found[np.bitwise_count(self.prints[found] ^ print_) <= RADIUS]]

    def windows(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Distinct (text, start, end) windows in which a text shares a word run with an item of that size."""
        hit = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
        low, high = (np.searchsorted(self.sorted, hashes[hit], side=side) for side in ("left", "right"))
        n = high - low
        at = np.repeat(hit, n)
        posting = self.order[np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        item = self.item[posting]
        text = np.searchsorted(first, at, side="right") - 1
        start = np.maximum(at - (posting - self.first[item]), first[text])
        end = np.minimum(at - (posting - self.first[item]) + self.size[item], first[text + 1])
        return np.unique(np.column_stack([text, start, end]), axis=0)

    def similarity(self, window: list[int], item: int) -> float:
        """Shared over all word runs, each weighted by its occurrences, from the first shared run to the last."""
        own = self.counts[item]
        shared = [i for i, h in enumerate(window) if h in own]
        if not shared:
            return 0.0
        found = Counter(window[shared[0] : shared[-1] + 1])
        return (found & own).total() / (found | own).total()


def contaminated(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", block_bytes: int = 16_000_000) -> DataFrame:
    """One row per document and benchmark item in it: both ids, ``similarity`` and ``start_word``.

    Clean documents have no row.  Null and blank texts match nothing, and an empty table
    gives an empty result.  An item of fewer than ``shingle_words`` words is one run, found
    wherever a text has the same words in a row.  Very long texts are read whole.  Items are sent to the executors in blocks of about ``block_bytes``, with
    one pass over the documents for each.  Other columns are not read.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {dict(source.dtypes)['id']}, item {dict(items.dtypes)['item']}, similarity double, start_word int"
    item_type = pa.array([], pa.int64()).type if dict(items.dtypes)["item"] == "bigint" else None

    def search(rows: list) -> DataFrame:
        names, texts = [r[0] for r in rows], [r[1] for r in rows]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count = np.diff(split_words(pa.array(texts, pa.large_string())).first)
            # Items shorter than a run have an index of runs of their own length.
            indexes = [(np.flatnonzero(np.minimum(count, shingle_words) == n), n) for n in range(1, shingle_words + 1)]
            indexes = [(own, n, BenchmarkIndex([texts[i] for i in own], n)) for own, n in indexes if len(own)]
            for batch in batches:
                for part in slices(batch, "text"):
                    words = split_words(part.column("text"), fold=True)
                    word = word_hashes(words)
                    best: dict[tuple[int, int], tuple[float, int]] = {}
                    for own, n, index in indexes:
                        hashes, first = shingles(words, word, n)
                        windows = index.windows(hashes, first)
                        for (text, start, end), print_ in zip(windows.tolist(), window_fingerprints(hashes, windows[:, 1], windows[:, 2])):
                            near = index.within_radius(print_)
                            window = hashes[start:end].tolist() if len(near) else []
                            for item in near.tolist():
                                found = (index.similarity(window, item), int(first[text] - start))
                                if found[0] >= min_similarity:
                                    best[text, own[item]] = max(best.get((text, own[item]), (0.0, 0)), found)
                    texts_found = pa.array([t for t, _ in best], pa.int64())
                    columns = [part.column("id").take(texts_found), pa.array([names[i] for _, i in best], item_type), pa.array([s for s, _ in best.values()], pa.float64()), pa.array([-a for _, a in best.values()], pa.int32())]
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "item", "similarity", "start_word"])

        return source.mapInArrow(run, schema)

    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        found = search(rows) if found is None else found.unionByName(search(rows))
    return found.toDF(id_col, item_col, "similarity", "start_word")
