"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint is the bitwise majority of the XXH64 values of its word
shingles.  Documents link when their fingerprints differ in at most ``radius``
bits, and linked documents form groups.

Links are searched among distinct fingerprints only.  A fingerprint is cut into
``radius + 6`` blocks; two within the radius agree in all but ``radius`` of them,
so each choice of the agreeing blocks is a bucket in which they meet.  The bits
that a bucket leaves open bound its size (65,536 members for the default
radius), whatever the data.  Inside a bucket, members are compared bit-sliced:
64 members side by side in one word per bit, distances in carry-save counters,
and words are dropped as soon as every member in them is too far.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.storage import stored
from spendlens.llm.words import slices, split_words

_ITEMS = 1 << 16
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint_column(column: pa.Array, shingle_words: int) -> np.ndarray:
    """Signed 64-bit fingerprint of each text; texts without words have zero."""
    words = split_words(column, fold=True)
    # One space between words, so that a shingle is a slice of the bytes.
    length = words.end - words.start
    place = np.concatenate([[0], np.cumsum(length + 1)])
    joined = np.full(place[-1], 0x20, np.uint8)
    word = np.repeat(np.arange(len(length)), length)
    within = np.arange(len(word)) - (np.cumsum(length) - length)[word]
    joined[place[word] + within] = words.data[words.start[word] + within]
    data = joined.tobytes()
    n = np.diff(words.first)
    runs = np.where(n >= shingle_words, n - shingle_words + 1, np.minimum(n, 1))
    text = np.repeat(np.arange(len(n)), runs)
    first = np.cumsum(runs) - runs
    start = np.arange(len(text)) - first[text] + words.first[text]
    end = np.minimum(start + shingle_words, words.first[text + 1])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], 42) for a, b in zip(place[start].tolist(), (place[end] - 1).tolist())), np.uint64, len(text))
    out = np.zeros(len(n), np.uint64)
    filled = np.flatnonzero(runs)
    if len(filled):
        for bit in range(64):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), first[filled])
            out[filled] |= (2 * ones > runs[filled].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return out.view(np.int64)


def links(members: np.ndarray, bucket: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the members of one bucket whose values differ in at most ``radius`` bits.

    ``bucket`` ascends.  Members of a bucket lie in vertical words of 64; each
    member is compared with its bucket's words, many (member, word) pairs at a time.
    """
    first = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    size = np.diff(np.append(first, len(bucket)))
    group = np.repeat(np.arange(len(first)), size)
    rank = np.arange(len(bucket)) - first[group]
    n_words = -(-size // 64)
    word0 = np.cumsum(n_words) - n_words
    word, lane = word0[group] + rank // 64, (rank % 64).astype(np.uint64)
    heads = np.flatnonzero(rank % 64 == 0)
    planes = [np.bitwise_or.reduceat(((members >> np.uint64(b)) & np.uint64(1)) << lane, heads) for b in range(64)]
    full = np.bitwise_or.reduceat(np.uint64(1) << lane, heads)
    member_of = heads
    found: list[tuple[np.ndarray, np.ndarray]] = []
    todo = np.concatenate([[0], np.cumsum(n_words[group])])
    at = 0
    while at < len(members):
        to = max(at + 1, int(np.searchsorted(todo, todo[at] + _ITEMS, side="right")) - 1)
        query = np.repeat(np.arange(at, to), n_words[group[at:to]])
        against = word0[group[query]] + np.arange(len(query)) - (todo[query] - todo[at])
        keep = against >= word[query]  # each pair once
        query, against = query[keep], against[keep]
        counters = [np.zeros(len(query), np.uint64) for _ in range(radius + 1)]
        for b, plane in enumerate(planes):
            carry = plane[against] ^ (np.uint64(0) - ((members[query] >> np.uint64(b)) & np.uint64(1)))
            for k in range(radius + 1):  # counter k: more than k differences so far
                carry, counters[k] = carry & counters[k], carry | counters[k]
            if b % 8 == 7:
                near = (counters[radius] & full[against]) != full[against]
                if not near.all():
                    query, against, counters = query[near], against[near], [c[near] for c in counters]
                if not len(query):
                    break
        match = ~counters[radius] & full[against]
        match &= np.where(against == word[query], ~((np.uint64(2) << lane[query]) - np.uint64(1)), _ALL)
        hit = np.flatnonzero(match)
        bits = np.unpackbits(match[hit].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, at_lane = np.nonzero(bits)
        found.append((query[hit][row], member_of[against[hit][row]] + at_lane))
        at = to
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same groups with one link per member, to the group's smallest value."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        while (label != label[label]).any():
            label = label[label]
        if (label == before).all():
            break
    child = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[child], nodes[label[child]]


def _linked(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("members")
            size = np.diff(lists.offsets.to_numpy())
            members = lists.flatten().to_numpy()
            a, b = links(members.view(np.uint64), np.repeat(np.arange(len(size)), size), radius)
            a, b = _forest(members[a], members[b])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return run


def fingerprint_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join exactly the fingerprints within ``radius`` bits, directly or through others."""
    blocks = radius + 6
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = []
    for open_blocks in combinations(range(blocks), radius):
        mask = (1 << 64) - 1
        for i in open_blocks:
            mask ^= (1 << edges[i + 1]) - (1 << edges[i])
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.transform(F.array(*[F.lit(m) for m in masks]), lambda m: F.col("fingerprint").bitwiseAND(m))
    buckets = (
        fingerprints.select("fingerprint", F.posexplode(keys).alias("choice", "key"))
        .groupBy("choice", "key")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )
    return buckets.mapInArrow(_linked(radius), "a long, b long")


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); the root is its group's smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours,
    then its smaller ones, are linked to the smallest neighbour instead.  Only
    minima are aggregated, so a node with very many links is no single task.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        edges = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        near = edges.join(low, "a")
        edges = stored(
            near.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct(),
            "links",
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, fingerprint (signed) and group (the smallest id in it).

    A null or blank text has fingerprint zero and links like any other.  Repeated
    ids stay repeated; a null id is never a group's smallest unless all are null.
    Columns other than the id and the text are not read.
    """

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(fingerprint_column(part.column("text"), shingle_words))], names=["id", "fingerprint"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = stored(source.mapInArrow(fingerprints, f"id {dict(source.dtypes)['id']}, fingerprint long"), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("low"))
    roots = connected(fingerprint_links(distinct.select("fingerprint"), radius))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select("fingerprint", "low", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("low").alias("group"))
    lookup = rooted.join(groups, "root").select("fingerprint", "group")
    return prints.join(lookup, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "group")
