"""The registered text queries on a small table with nulls, repeated rows and repeated ids."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest

from support import data_dir
from spendlens.llm import queries


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(data_dir("odd") + "/documents.parquet").collect()


def test_exact_copies(spark, docs):
    normal = lambda text: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
    groups = Counter(normal(r.text) for r in docs)
    first = {}
    for r in docs:
        if r.doc_id is not None:
            first[normal(r.text)] = min(r.doc_id, first.get(normal(r.text), r.doc_id))
    want = Counter((r.doc_id, first.get(normal(r.text)), groups[normal(r.text)], hashlib.sha256(normal(r.text).encode()).hexdigest()) for r in docs)
    got = queries.document_copies(spark, data_dir("odd")).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)


def test_shards(spark, docs):
    got = queries.document_shards(spark, data_dir("odd")).collect()
    sizes = lambda text: (len((text or "").encode()) + 1, zlib.crc32((text or "").encode()))
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == Counter((r.doc_id, *sizes(r.text)) for r in docs)
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(8)}
    assert all(v == list(range(len(v))) for v in slots.values()) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_languages_are_learned_without_the_held_out_quarter(spark, docs):
    got = queries.document_languages(spark, data_dir("odd")).collect()
    held_out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 4 == 2
    assert Counter((r.doc_id, r.held_out) for r in got) == Counter((r.doc_id, held_out(r.doc_id)) for r in docs)
    assert {r.lang_pred for r in got} <= {r.lang for r in docs} | {"und"} and all(0 <= r.score <= 1 for r in got)


def test_near_duplicate_fingerprints(spark, docs):
    got = queries.near_duplicates_of_documents(spark, data_dir("odd")).collect()
    assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in docs)
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in got)


def test_spans_of_personal_data_carry_their_kind(spark, tmp_path):
    # Made-up address, host, card and phone numbers.
    rows = [(1, "é a@b.cd from 10.0.0.1"), (2, "4012 8888 8888 1881, +44 20 7946 0958"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.document_disclosures(spark, str(tmp_path)).collect()}
    want = {1: "email:2:8,ip:14:22", 2: "card:0:19,phone:21:37", 3: ""}
    assert {i: r.spans for i, r in got.items()} == want
    assert {i: r.base_sha256 for i, r in got.items()} == {i: hashlib.sha256(s.encode()).hexdigest() for i, s in want.items()}
