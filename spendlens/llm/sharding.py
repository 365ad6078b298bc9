"""A uniform shuffle of rows into shards of exact sizes.

Every input partition sends an exactly drawn number of its rows to each shard:
the rows of the communication matrix are hypergeometric draws from the places
still free.  Rows are permuted within their partition, dealt by those counts,
and permuted again within their shard.  Shards are at most one row apart.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.storage import stored

# Spark adds the partition's number to a seed: nearer seeds would repeat one partition's numbers in the next.
_APART = 1 << 40


def hypergeometric(good: int, bad: int, drawn: int, rng: np.random.Generator) -> int:
    """How many of ``drawn`` items are good; populations of any size.

    Inverts the distribution over 14 standard deviations around its mean, which
    holds all but less than 1e-40 of it.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    total = good + bad
    if low == high:
        return low
    mean = drawn * good / total
    reach = 14 * (mean * (bad / total) * (total - drawn) / max(total - 1, 1)) ** 0.5 + 14
    low, high = max(low, int(mean - reach)), min(high, int(mean + reach) + 1)
    x = np.arange(low, high, dtype=float)
    log = np.concatenate([[0.0], np.cumsum(np.log((good - x) * (drawn - x) / ((x + 1) * (bad - drawn + x + 1))))])
    chance = np.cumsum(np.exp(log - log.max()))
    return low + int(np.searchsorted(chance, rng.random() * chance[-1], side="right"))


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard; columns sum to the shard sizes."""
    rng = np.random.default_rng(seed)
    total = sum(partition_rows)
    free = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for rows in partition_rows:
        sent, others = [], sum(free)
        for s in range(shards):
            others -= free[s]
            sent.append(hypergeometric(free[s], others, rows - sum(sent), rng))
        free = [f - n for f, n in zip(free, sent)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 11, block_rows: int = 50_000) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Columns already named so are replaced.  Nulls and repeated rows are dealt like
    any other; an empty table stays empty.  The driver holds one count per input
    partition and shard; a shard's second permutation runs in blocks of about
    ``block_rows`` rows, so no task holds a whole shard.
    """
    spark = rows.sparkSession
    kept = [F.col(c) for c in rows.columns if c not in ("shard", "slot")]
    drawn = stored(
        rows.select(F.struct(*kept).alias("row"), F.spark_partition_id().alias("source"), F.rand(seed).alias("leave"), F.rand(seed + _APART).alias("arrive")), "shuffle"
    )
    counts = drawn.groupBy("source").count().orderBy("source").collect()
    matrix = communication_matrix([r["count"] for r in counts], shards, seed)
    ends = [(r["source"], [int(x) for x in np.cumsum(sent)]) for r, sent in zip(counts, matrix)]
    deal = spark.createDataFrame(ends, "source int, ends array<long>")
    if len(ends) * shards <= 1_000_000:
        deal = F.broadcast(deal)
    leaving = drawn.withColumn("rank", F.row_number().over(Window.partitionBy("source").orderBy("leave", "arrive")))
    blocks = max(1, -(-sum(r["count"] for r in counts) // (shards * block_rows)))
    dealt = leaving.join(deal, "source").select(
        "row", "leave", "arrive", F.size(F.filter("ends", lambda e: e < F.col("rank"))).alias("shard"), F.floor(F.col("arrive") * blocks).alias("block")
    )
    sizes = dealt.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")
    offsets = sizes.select("shard", "block", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("arrive", "leave"))
    arrived = dealt.withColumn("place", place).join(offsets, ["shard", "block"])
    return arrived.select("row.*", "shard", (F.col("before") + F.col("place") - 1).cast("long").alias("slot"))
