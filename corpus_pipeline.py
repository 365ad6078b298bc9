"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, documents, table folder)
and returns the documents it keeps; the last returns packed sequences.  ``run``
writes every step's result before the next one reads it.

The first step numbers its rows in ``row_key``, and later steps choose rows by that
key: ids may be null or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import decontamination, language, near_duplicates, packing, repeated_lines
from spendlens.llm.queries import TOKENIZER
from spendlens.llm.storage import in_small_batches, small, stored, table


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_key`` that is fixed once the rows are written."""
    return docs.withColumn("row_key", F.monotonically_increasing_id())


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; a missing label is filled in.

    Where no document teaches a language, all that have a letter stay as they are.
    """
    model = language.train(docs, F.lit(True))
    if not model.languages:
        return _numbered(docs.where(F.col("text").rlike(r"\p{L}")))
    found = language.identify(in_small_batches(docs), model).where(F.col("lang_pred") != language.UNDETERMINED)
    return _numbered(found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns))


def first_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Texts without passages that an earlier document holds.

    Documents that lose over seven tenths of their text are copies with small changes: they
    go whole, so that no scraps of them stay.
    """
    cut = repeated_lines.remove_repeats(in_small_batches(docs).withColumn("length_before", F.length("text")))
    left = cut.where((F.col("removed_words") == 0) | (F.length(F.trim("text")) > 0.3 * F.col("length_before")))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One row of every group of near duplicates: the one with the smallest id, null ids last."""
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key")
    groups = near_duplicates.near_duplicate_groups(in_small_batches(docs).withColumn("place", place), shingle_words=3, radius=2, id_col="place")
    copies = stored(groups.where("place <> group").select("place.row_key"), "copies")
    return docs.join(small(copies), "row_key", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.contaminated(in_small_batches(docs), table(spark, tables, "benchmark"), id_col="row_key")
    return docs.join(small(stored(leaks.select("row_key").distinct(), "leaks")), "row_key", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Training sequences, a row per piece of a document."""
    return packing.pack_documents(in_small_batches(docs), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), end_id=1)


STAGES = [
    ("language", known_language),
    ("repeated passages", first_passages),
    ("near duplicates", one_of_each),
    ("benchmark items", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
