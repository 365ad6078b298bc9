"""The text operators applied to stored tables.

Every function takes the session and the folder that holds ``documents.parquet``
and the other tables, and works on all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import decontamination, disclosure, exact_duplicates, language, near_duplicates, packing, quality, repeated_lines, sharding, token_files, vector_neighbours, whitening
from spendlens.llm.storage import table
from spendlens.operators.slices import new_scratch_path

SHARDS = 8
TOKENIZER = "word_bpe_49k.json"


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a passage of the benchmark: doc_id, item_id, similarity, start_word."""
    return decontamination.contaminated(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def held_out() -> Column:
    """A quarter of the documents, set aside from learning by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score."""
    docs = table(spark, tables, "documents")
    model = language.train(docs, ~held_out())
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_grades(spark: SparkSession, tables: str) -> DataFrame:
    """Expected grade of every document, the probability of the top grade, and whether to keep it.

    Grade 0 is toxic, 1 poor and 2 good text, from the rated documents.
    """
    docs, labels = table(spark, tables, "documents"), table(spark, tables, "labels")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    model = quality.train(docs, labels.select("doc_id", grade.alias("grade")))
    graded = quality.grade(docs, model, at_least=2)
    return graded.withColumn("kept", F.col("tail_probability") >= 0.5)


def near_duplicates_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, fingerprint (hexadecimal), component_id."""
    groups = near_duplicates.near_duplicate_groups(table(spark, tables, "documents"), shingle_words=3, radius=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("group").alias("component_id"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """A uniform shuffle of all documents into eight shards at most one row apart."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law")
    )
    return sharding.shuffle_into_shards(rows, SHARDS).withColumn("grown_shard", F.lit(None).cast("int"))


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """All documents written as token files and read back: doc_id, start, n_tokens, ids_crc32."""
    path = new_scratch_path(spark, "token-files")
    token_files.write_token_files(table(spark, tables, "documents"), path, _tokenizer(), end_id=2)
    return token_files.read_token_files(spark, path, with_ids=False).withColumnRenamed("id", "doc_id")


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Exact duplicates: doc_id, keep_id, group_size, kept, text_sha256."""
    return exact_duplicates.exact_duplicates(table(spark, tables, "documents"), hash_all=True)


def document_disclosures(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts by kind, a checksum of their spans, and all spans."""
    found = disclosure.find_disclosures(table(spark, tables, "documents"))

    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    def spans(*kinds: str) -> Column:
        return F.array_join(F.concat(*map(named, kinds)), ",")

    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in disclosure.KINDS],
        F.sha2(spans(*disclosure.KINDS), 256).alias("base_sha256"), spans(*disclosure.KINDS, "term").alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with later copies of repeated passages cut: doc_id, text, removed_words."""
    return repeated_lines.remove_repeats(table(spark, tables, "documents").select("doc_id", "text"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of up to 2,048 ids, a row per piece."""
    return packing.pack_documents(table(spark, tables, "documents"), _tokenizer(), end_id=1, with_ids=False)


def linked_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate vectors: vec_id, n_links, component_id, kept, recall."""
    return vector_neighbours.near_duplicate_vectors(table(spark, tables, "embeddings"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Whitened components of every embedding; ``deviation`` as a long."""
    return whitening.whitened_components(table(spark, tables, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
