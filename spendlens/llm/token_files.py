"""Token-id files: canonical Huffman codes in independent blocks.

A file set is a Parquet folder whose rows are blocks, one per document, in
ascending order of the document id.  A block is a bit stream with the offset of
every ``EVERY``-th id, so a reader can start there and decode many stretches side
by side.  Codes come from the ids' counts over all documents and are at most
``LIMIT`` bits long: one look-up of the next 16 bits gives an id and its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.storage import stored
from spendlens.llm.tokens import encoder, with_end
from spendlens.llm.words import slices

LIMIT = 16
EVERY = 512


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Lengths of an optimal prefix code of at most ``limit`` bits (package-merge); unused ids have 0."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} different ids need codes of more than {limit} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    level, leaves = weights, [np.ones(len(used), bool)]
    for _ in range(limit - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        level = both[order]
        leaves.append(order < len(weights))
    take = 2 * len(used) - 2
    for leaf in reversed(leaves):
        own = int(leaf[:take].sum())
        lengths[used[:own]] += 1
        take = 2 * (take - own)
    return lengths


@dataclass
class Codebook:
    """Canonical codes: shorter first, then by id, so the lengths alone define them."""

    lengths: np.ndarray

    def __post_init__(self) -> None:
        order = np.lexsort((np.arange(len(self.lengths)), self.lengths))
        order = order[self.lengths[order] > 0]
        span = 1 << (LIMIT - self.lengths[order].astype(np.int64))
        start = np.cumsum(span) - span
        self.codes = np.zeros(len(self.lengths), np.uint64)
        self.codes[order] = start >> (LIMIT - self.lengths[order].astype(np.int64))
        self.ids = np.zeros(1 << LIMIT, np.uint32)
        self.ids[: int(span.sum())] = np.repeat(order, span)

    def encode(self, ids: np.ndarray, first: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Bit stream and offsets of each document, whose ids begin at ``first``."""
        length = self.lengths[ids].astype(np.int64)
        total = np.concatenate([[0], np.cumsum(length)])
        words = -(-np.diff(total[first]) // 64)
        word0 = np.concatenate([[0], np.cumsum(words)])
        shift = np.repeat(word0[:-1] * 64 - total[first[:-1]], np.diff(first))
        bit = total[:-1] + shift
        word, room = bit >> 6, 64 - (bit & 63) - length
        code = self.codes[ids]
        out = np.zeros(word0[-1] + 1, np.uint64)
        if len(ids):
            head = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            here = np.where(room >= 0, code << np.maximum(room, 0).astype(np.uint64), code >> np.maximum(-room, 0).astype(np.uint64))
            out[word[head]] = np.bitwise_or.reduceat(here, head)
            over = np.flatnonzero(room < 0)
            out[word[over] + 1] |= code[over] << (64 + room[over]).astype(np.uint64)
        data = out.astype(">u8").tobytes()
        streams = [data[8 * a : 8 * b] for a, b in zip(word0[:-1].tolist(), word0[1:].tolist())]
        offsets = [(total[a:b:EVERY] - total[a]).astype("<u4").tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
        return streams, offsets

    def decode(self, streams: list[bytes], offsets: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row and where each document's begin; stretches between offsets are decoded side by side."""
        first = np.concatenate([[0], np.cumsum(sizes)])
        data = np.frombuffer(b"".join(streams) + bytes(8), np.uint8).astype(np.uint32)
        base = np.cumsum([0] + [len(s) for s in streams[:-1]]) * 8
        stretches = -(-sizes // EVERY)
        doc = np.repeat(np.arange(len(sizes)), stretches)
        number = np.arange(len(doc)) - (np.cumsum(stretches) - stretches)[doc]
        bit = base[doc] + np.frombuffer(b"".join(offsets), "<u4").astype(np.int64)
        size = np.minimum(sizes[doc] - number * EVERY, EVERY)
        order = np.argsort(-size, kind="stable")
        bit, place = bit[order], (first[doc] + number * EVERY)[order]
        running = np.searchsorted(-size[order], -np.arange(size.max(initial=0)), side="left")
        out = np.empty(first[-1], np.uint32)
        for t, k in enumerate(running):
            now = bit[:k]
            byte = now >> 3
            window = data[byte] << 16 | data[byte + 1] << 8 | data[byte + 2]
            ids = self.ids[(window >> (8 - (now & 7)).astype(np.uint32)) & 0xFFFF]
            out[place[:k] + t] = ids
            now += self.lengths[ids]
        return out, first


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every document, with ``end_id`` after it, into a file set at ``path``.

    ``tokenizer`` is the path of a tokenizer definition on the driver.  A null text
    is empty.  Null ids come first; documents that share an id stay separate.
    """
    definition = Path(tokenizer).read_text()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(source.dtypes)["id"]

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        for batch in batches:
            for part in slices(batch, "text"):
                ids, first = with_end(*encode(part.column("text")), end_id)
                data = ids.astype("<u2" if ids.max(initial=0) < 1 << 16 else "<u4")
                width = data.itemsize
                data = data.tobytes()
                cut = [data[width * a : width * b] for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(first)), pa.array(cut, pa.binary())], names=["id", "n", "ids"])

    tokens = stored(source.mapInArrow(to_ids, f"id {kind}, n long, ids binary"), "token-ids")

    def flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        sizes = batch.column("n").to_numpy()
        parts = [np.frombuffer(b, "<u2" if len(b) == 2 * n else "<u4") for b, n in zip(batch.column("ids").to_pylist(), sizes.tolist())]
        return np.concatenate([np.zeros(0, np.uint32), *parts]).astype(np.uint32), np.concatenate([[0], np.cumsum(sizes)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(batch, "ids"):
                seen = np.bincount(flat(part)[0])
                total, seen = (total, seen) if len(total) >= len(seen) else (seen, total)
                total[: len(seen)] += seen
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["token", "n"])

    rows = tokens.select("n", "ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n")).collect()
    counts = np.zeros(max([r[0] for r in rows], default=0) + 1, np.int64)
    for token, n in rows:
        counts[token] = n
    lengths = code_lengths(counts)

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(lengths)
        file, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, "ids"):
                ids, first = flat(part)
                streams, offsets = book.encode(ids, first)
                columns = [pa.array(np.full(part.num_rows, file, np.int32)), pa.array(before + first[:-1]), part.column("id"), part.column("n"), pa.array(offsets, pa.binary()), pa.array(streams, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["file", "start", "id", "n", "offsets", "bits"])
                before += int(first[-1])

    # Sorted before encoding: finding the ranges reads the rows twice.
    ordered = tokens.withColumn("tie", F.rand(3)).repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").drop("tie")
    blocks = ordered.mapInArrow(to_blocks, f"file int, start long, id {kind}, n long, offsets binary, bits binary")
    blocks.write.option("compression", "none").parquet(f"{path}/blocks")
    docs.sparkSession.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{path}/codes")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Per document of a file set: id, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` and its ids."""
    lengths = np.frombuffer(spark.read.parquet(f"{path}/codes").first()[0], np.uint8)
    blocks = spark.read.parquet(f"{path}/blocks")
    files = blocks.groupBy("file").agg(F.sum("n").alias("n")).orderBy("file").collect()
    before = np.cumsum([0] + [r["n"] for r in files])
    starts = spark.createDataFrame([(r["file"], int(b)) for r, b in zip(files, before)], "file int, before long")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(lengths)
        for batch in batches:
            for part in slices(batch, "bits"):
                sizes = part.column("n").to_numpy()
                ids, first = book.decode(part.column("bits").to_pylist(), part.column("offsets").to_pylist(), sizes)
                data = ids.astype("<u4").tobytes()
                cut = [data[4 * a : 4 * b] for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
                columns = [part.column("id"), part.column("start"), part.column("n"), pa.array(map(zlib.crc32, cut), pa.int64())]
                names = ["id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns, names = [*columns, pa.array(cut, pa.binary())], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    rows = blocks.join(F.broadcast(starts), "file").select("id", (F.col("before") + F.col("start")).alias("start"), "n", "offsets", "bits")
    return rows.mapInArrow(decode, f"id {dict(blocks.dtypes)['id']}, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids)
