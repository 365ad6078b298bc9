"""Ranking operators that stay balanced when one group holds most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def percent_rank_by_value(df: DataFrame, group_cols: list[str], value_col: str,
                          out_col: str = "percent_rank") -> DataFrame:
    """Exact ascending ``percent_rank`` of ``value_col`` within ``group_cols``.

    Equal to ``percent_rank().over(Window.partitionBy(group).orderBy(value))``
    (NULL values first, a group of one ranks 0.0) but never puts a whole group
    into one task:

    1. rows are counted per distinct value (map-side combined, so a value
       shared by millions of rows is one row after the partial aggregate);
    2. values are bucketed by their integer part; per-bucket counts give the
       number of rows in lower buckets (one small row per bucket);
    3. inside a bucket a window over distinct values adds the rows of smaller
       values; a bucket holds at most 100 distinct values at cent precision.

    The rank of each distinct value is joined back to the rows.  Group columns
    must be non-NULL.
    """
    v = F.col(value_col)
    counts = (df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_bucket", F.floor(v)))
    buckets = counts.groupBy(*group_cols, "_bucket").agg(F.sum("_n").alias("_bucket_n"))
    by_group = Window.partitionBy(*group_cols)
    lower = by_group.orderBy(F.col("_bucket").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    buckets = (buckets
               .withColumn("_below_bucket", F.coalesce(F.sum("_bucket_n").over(lower), F.lit(0)))
               .withColumn("_group_n", F.sum("_bucket_n").over(by_group)))
    in_bucket = (Window.partitionBy(*group_cols, "_bucket").orderBy(v.asc_nulls_first())
                 .rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.withColumn("_below_value", F.coalesce(F.sum("_n").over(in_bucket), F.lit(0)))
    keyed = _join_bucket(counts, buckets, group_cols)
    rank0 = F.col("_below_bucket") + F.col("_below_value")
    ranks = keyed.select(
        *group_cols, value_col,
        F.when(F.col("_group_n") > 1, rank0.cast("double") / (F.col("_group_n") - 1).cast("double"))
        .otherwise(F.lit(0.0)).alias(out_col))
    cond = [df[c] == ranks[c] for c in group_cols] + [df[value_col].eqNullSafe(ranks[value_col])]
    return df.join(ranks, cond, "inner").select(df["*"], ranks[out_col])


def _join_bucket(counts: DataFrame, buckets: DataFrame, group_cols: list[str]) -> DataFrame:
    b = buckets.withColumnRenamed("_bucket", "_b2")
    for c in group_cols:
        b = b.withColumnRenamed(c, f"_g_{c}")
    cond = [counts[c] == b[f"_g_{c}"] for c in group_cols] + [counts["_bucket"].eqNullSafe(b["_b2"])]
    return counts.join(b, cond, "inner").drop(*[f"_g_{c}" for c in group_cols], "_b2")


def percent_rank_cutoff(df: DataFrame, group_cols: list[str], value_col: str, share: float, out_col: str,
                        width: int = 1) -> DataFrame:
    """Per group, the smallest value whose ascending ``percent_rank`` is at least ``share`` (above 0).

    Rows with at least this value are those that the rank would select, but none
    has to be shuffled to meet its rank:

    1. rows are counted per range of ``width`` of the value, which tells in which one
       or two of these buckets the rank reaches ``share``;
    2. only the rows of these buckets are ranked by their exact value.

    NULL values rank first and never reach ``share``; a group without a value that does has no row.
    """
    rows = df.select(*group_cols, value_col, F.floor(F.col(value_col) / width).alias("_bucket"))
    by_bucket = Window.partitionBy(*group_cols).orderBy(F.col("_bucket").asc_nulls_first())
    last = F.sum("_bucket_n").over(Window.partitionBy(*group_cols)) - 1
    buckets = (rows.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_bucket_n"))
               .withColumn("_last", last).where("_last > 0")
               .withColumn("_below", F.sum("_bucket_n").over(by_bucket) - F.col("_bucket_n"))
               .withColumn("_before", F.lag("_below").over(by_bucket)))

    def reached(rank) -> F.Column:
        return rank.cast("double") / F.col("_last").cast("double") >= F.lit(share)
    near = buckets.where(reached(F.col("_below") + F.col("_bucket_n") - 1)
                         & ~(reached(F.col("_below")) & F.coalesce(reached(F.col("_before")), F.lit(False))))
    counts = (rows.join(F.broadcast(near), [*group_cols, "_bucket"])
              .groupBy(*group_cols, "_bucket", "_below", "_last", value_col).agg(F.count(F.lit(1)).alias("_n")))
    smaller = Window.partitionBy(*group_cols, "_bucket").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("_rank", F.col("_below") + F.coalesce(F.sum("_n").over(smaller), F.lit(0)))
    return ranked.where(reached(F.col("_rank"))).groupBy(*group_cols).agg(F.min(value_col).alias(out_col))
