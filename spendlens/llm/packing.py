"""Packing documents into training sequences of several context sizes.

A document fills as many of the longest windows as it can; what is left goes to
the tier with the smallest context that holds it.  Tiers are packed from the
longest down: each remainder opens a sequence of its tier, and the gap behind it
is filled from the shortest remainders, cut to fit.  Every sequence is then
exactly as long as its tier; only the last of a task may need padding.

Sequences of one tier are grouped into steps of equal token counts, so each
training step costs the same whatever its context size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.tokens import encoder, with_end
from spendlens.llm.words import slices

TIERS = (256, 512, 1024, 2048)
STEP_TOKENS = 1 << 17


def pack(sizes: list[int], tiers: tuple[int, ...] = TIERS) -> tuple[list[tuple[int, int, int, int, int]], list[int]]:
    """Pieces (document, start, length, sequence, offset) and each sequence's tier."""
    pieces: list[tuple[int, int, int, int, int]] = []
    sequences: list[int] = []
    rest = []
    for doc, size in enumerate(sizes):
        for start in range(0, size - tiers[-1] + 1, tiers[-1]):
            pieces.append((doc, start, tiers[-1], len(sequences), 0))
            sequences.append(tiers[-1])
        if left := size % tiers[-1]:
            rest.append((left, doc, size - left))
    rest.sort(reverse=True)
    long, short = 0, len(rest) - 1
    while long <= short:
        left, doc, start = rest[long]
        long += 1
        tier = next(t for t in tiers if t >= left)
        pieces.append((doc, start, left, len(sequences), 0))
        filled = left
        while filled < tier and long <= short:
            left, doc, start = rest[short]
            take = min(left, tier - filled)
            pieces.append((doc, start, take, len(sequences), filled))
            filled += take
            if take == left:
                short -= 1
            else:
                rest[short] = (left - take, doc, start + take)
        sequences.append(tier)
    return pieces, sequences


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """One row per piece of a document in a sequence.

    ``tokenizer`` is the path of a tokenizer definition on the driver; ``end_id``
    closes each document, so a null or empty text is one id long.  ``offset`` is
    the piece's place in its sequence, ``tier`` the sequence's context size and
    ``step`` its step group.  Repeated ids are separate documents; other columns
    are not read.  The pieces' ids are left out unless ``with_ids``.
    """
    definition = Path(tokenizer).read_text()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        task = TaskContext.get().partitionId() << 36
        sequences = 0
        steps = 0
        filled: dict[int, tuple[int, int]] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                ids, first = with_end(*encode(part.column("text")), end_id)
                pieces, tiers = pack(np.diff(first).tolist())
                step_of = []
                for tier in tiers:
                    step, tokens = filled.get(tier, (0, STEP_TOKENS))
                    if tokens == STEP_TOKENS:
                        step, tokens, steps = steps, 0, steps + 1
                    filled[tier] = (step, tokens + tier)
                    step_of.append(step)
                doc, start, length, sequence, offset = np.array(pieces, np.int64).reshape(-1, 5).T
                at = first[doc] + start
                data = ids.astype("<u4").tobytes()
                spans = [data[4 * a : 4 * (a + n)] for a, n in zip(at.tolist(), length.tolist())]
                columns = {
                    "id": part.column("id").take(pa.array(doc)),
                    "start": pa.array(start),
                    "length": pa.array(length),
                    "ids_crc32": pa.array(map(zlib.crc32, spans), pa.int64()),
                    "doc_tokens": pa.array(np.diff(first)[doc]),
                    "sequence_id": pa.array(task + sequences + sequence),
                    "offset": pa.array(offset),
                    "tier": pa.array(np.array(tiers, np.int32)[sequence]),
                    "step": pa.array(task + np.array(step_of, np.int64)[sequence]),
                }
                if with_ids:
                    columns["ids"] = pa.array(spans, pa.binary())
                sequences += len(tiers)
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"id {dict(source.dtypes)['id']}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, tier int, step long"
    return source.mapInArrow(run, schema + ", ids binary" * with_ids).withColumnRenamed("id", id_col)
