"""Exact duplicates by progressive refinement: length, then a prefix hash, then the full hash.

Texts are equal when they are identical after every run of ASCII white space is
replaced by one space.  Only texts that share their length and their prefix with
another one are hashed in full, so texts without a possible twin cost two cheap
aggregations of numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.storage import stored


def normal_text(text: Column) -> Column:
    """The text with single spaces; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix_chars: int = 256, hash_all: bool = False) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the smallest id stays (null ids last; of rows that
    also repeat the id, exactly one).  ``text_sha256`` is null for texts that the
    refinement never had to hash, unless ``hash_all``.  An empty table stays empty.  Other columns are not read.
    """
    text = docs.select(F.col(id_col).alias("id"), normal_text(F.col(text_col)).alias("text"))
    content = F.sha2("text", 256).alias("sha") if hash_all else F.col("text")
    rows = text.select("id", content, F.length("text").alias("length"), F.xxhash64(F.substring("text", 1, prefix_chars)).alias("prefix"), F.monotonically_increasing_id().alias("row"))
    if hash_all:
        rows = stored(rows, "hashes")  # one pass over the texts, which are never shuffled
    shared = lambda df, *key: df.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    lengths = shared(rows.select("length"), "length")
    prefixes = shared(rows.select("length", "prefix").join(lengths, "length", "left_semi"), "length", "prefix")
    marked = rows.join(prefixes.withColumn("twin", F.lit(True)), ["length", "prefix"], "left")
    twin = F.col("twin").isNotNull()
    hashed = stored(marked.select("id", "length", twin.alias("twin"), "sha" if hash_all else F.when(twin, F.sha2("text", 256)).alias("sha"), "row"), "twins")
    order = F.struct(F.col("id").isNull().alias("last"), "id", "row")
    groups = hashed.where("twin").groupBy("length", "sha").agg(F.min(order).alias("first"), F.count("*").alias("n"))
    alone = hashed.where("not twin").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha")
    grouped = hashed.where("twin").join(groups, ["length", "sha"]).select("id", "first.id", F.col("n"), F.col("row") == F.col("first.row"), "sha")
    return alone.union(grouped).toDF(id_col, "keep_id", "group_size", "kept", "text_sha256")
