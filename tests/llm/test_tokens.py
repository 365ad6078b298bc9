"""Token ids, token files and packing: exact round trips on small rows built here."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spendlens.llm import packing, token_files
from spendlens.llm.tokens import WordEncoder

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="needs TOKENIZER_DIR")

TEXTS = ["Hello there, it's 2024!", None, "", " \n\t", "naïve ΑΣ Σ ﬁ \x01 a\x01b", "<|endoftext|> <|ENDOFTEXT|> a<|startoftext|>b", "é é ́x  y z", "word " * 3000, "supercalifragilistic" * 400, "a"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 0) for i, t in enumerate(TEXTS * 3)] + [(4, "a used id", 0), (None, "no id", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(3)


def ids_of(text, end):
    return Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids + [end]


def test_token_files_return_every_id_in_order(spark, docs, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "files"), PATH, end_id=2)
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    assert [r.id is not None and r.id for r in got] == sorted((r.doc_id is not None and r.doc_id for r in docs.collect()))
    at = 0
    for r in got:
        assert (r.start, r.n_tokens) == (at, len(r.ids) // 4)
        at += r.n_tokens
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in got) == sorted(ids_of(r.text, 2) for r in docs.collect())
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), PATH, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_codes_are_short_and_complete():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 233, 377, 610, 987, 1597, 2584, 4181, 6765, 10946])
    for limit in (5, 8, 16):
        lengths = token_files.code_lengths(counts, limit)
        assert lengths.max() <= limit and lengths[0] == 0
        assert (2.0 ** -lengths[1:].astype(float)).sum() == 1
    assert token_files.code_lengths(np.array([0, 0, 9])).tolist() == [0, 0, 1]


def test_pieces_put_every_id_in_one_place(docs):
    rows = packing.pack_documents(docs, PATH, end_id=1).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
        pieces[r.doc_id].append(r)
    padding = 0
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0] + [r.length for r in own[:-1]]).tolist()
        assert len({(r.tier, r.step) for r in own}) == 1
        padding += own[0].tier - sum(r.length for r in own)
        assert sum(r.length for r in own) <= own[0].tier
    assert padding < 3 * packing.TIERS[-1]
    for i, text in enumerate(TEXTS):
        if i != 4:
            own = sorted(pieces[i], key=lambda r: r.start)
            assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids_of(text, 1)
            assert {r.doc_tokens for r in own} == {len(ids_of(text, 1))}
    assert packing.pack_documents(docs.limit(0), PATH, end_id=1).count() == 0


def test_word_ids_equal_those_of_whole_texts():
    tokenizer = Tokenizer.from_file(PATH)
    parts = ["a", "B", "'s", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>", "<", "|>", "...", "!", "É", "é", "…", "7", " ", "\n", " ", "\x01", "Σ", "中", "_"]
    rng = random.Random(5)  # texts made up for the test
    texts = ["", "...", " . "] + ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)]
    ids, first = WordEncoder(tokenizer.to_str()).encode(pa.array([None, *texts]))
    whole = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert first[1] == 0
    assert [ids[a:b].tolist() for a, b in zip(first[1:-1], first[2:])] == [e.ids for e in whole]
