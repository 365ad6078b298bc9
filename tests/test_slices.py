"""Slice replacement and compaction keep every row outside the scope and are idempotent."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from support import assert_same_bag
from spendlens.operators.slices import cluster_table, compact_slice, file_bounds, files_to_read, new_scratch_path, replace_slice

SCHEMA = "merchant_user_id string, customer_id string, activity string, par_dt int"


def _old_rows():
    return [("T1", "c1", "frequent", 20240601), ("T1", "c2", "less_frequent", 20240602),
            ("T2", "c1", "frequent", 20240601), (None, "c9", "frequent", 20240602),
            ("T1", "c3", "frequent", 20240603), ("T1", "c1", "frequent", 20240531),
            ("T2", "c2", "frequent", 20240603)]


def test_replace_slice_keeps_rows_outside_scope(spark):
    path = new_scratch_path(spark, "test-slice")
    spark.createDataFrame(_old_rows(), SCHEMA).write.partitionBy("par_dt").parquet(path)
    new = spark.createDataFrame([("T1", "c5", "frequent", 20240601), ("T1", "c5", "frequent", 20240601)], SCHEMA)
    days = [20240601, 20240602, 20240603]
    scope = F.col("par_dt").isin(*days) & (F.col("merchant_user_id") == "T1")
    for _ in range(2):
        replace_slice(new, path, "par_dt", days, scope)
        got = spark.read.parquet(path).select("merchant_user_id", "customer_id", "activity", "par_dt")
        expected = [r for r in _old_rows() if not (r[0] == "T1" and r[3] in days)]
        expected += [("T1", "c5", "frequent", 20240601)] * 2
        assert_same_bag(got.collect(), expected, "after replace")


def test_replace_slice_rejects_rows_outside_scope(spark):
    path = new_scratch_path(spark, "test-slice")
    spark.createDataFrame(_old_rows(), SCHEMA).write.partitionBy("par_dt").parquet(path)
    bad = spark.createDataFrame([("T2", "c5", "frequent", 20240601)], SCHEMA)
    with pytest.raises(ValueError):
        replace_slice(bad, path, "par_dt", [20240601], F.col("merchant_user_id") == "T1")
    got = spark.read.parquet(path).select("merchant_user_id", "customer_id", "activity", "par_dt")
    assert_same_bag(got.collect(), _old_rows(), "unchanged")


def test_compact_slice_keeps_rows(spark):
    path = new_scratch_path(spark, "test-compact")
    rows = [(f"c{i % 17}", f"h{i % 3}", i, 202406 if i % 4 else 202405) for i in range(300)] * 2
    df = spark.createDataFrame(rows, "customer_id string, hyper_category string, v int, par_ym int")
    df.repartition(30).write.partitionBy("par_ym").parquet(path)
    out = compact_slice(spark, path, "par_ym", 202406, ["customer_id", "hyper_category"])
    assert_same_bag(out.select(*df.columns).collect(), rows, "compacted")
    files = spark.read.parquet(path).where("par_ym = 202406").select(F.input_file_name()).distinct().count()
    assert files == 1


def test_a_filter_on_any_cluster_column_skips_most_files(spark):
    path = new_scratch_path(spark, "test-cluster")
    rng = random.Random(5)
    # One store has a third of the rows, and some rows have no customer.
    rows = [(f"s{0 if i % 3 == 0 else rng.randrange(200):03}", None if i % 50 == 0 else f"c{rng.randrange(900):03}", rng.randrange(1000)) for i in range(20_000)]
    cluster_table(spark.createDataFrame(rows, "store string, customer string, day int"), path, ["store", "customer", "day"], 64)
    table = spark.read.parquet(path)
    assert_same_bag(table.collect(), rows, "clustered")
    files = [r for r in table.groupBy(F.input_file_name()).agg(F.min("store"), F.max("store"), F.min("customer"), F.max("customer"), F.min("day"), F.max("day"), F.count("*")).collect()]
    assert len(files) >= 16 and max(r[7] for r in files) < len(rows) / 4
    got = {r.key_column: r for r in files_to_read(table, ["store", "customer", "day"]).collect()}
    for i, name in enumerate(["store", "customer", "day"]):
        values = {r[i] for r in rows} - {None}
        read = sum(f[1 + 2 * i] <= v <= f[2 + 2 * i] for f in files for v in values) / len(values)
        assert got[name].files == len(files) and abs(got[name].files_read - read) < 1e-9
        assert read <= 0.5 * len(files), name


def test_files_of_a_clustered_table_stay_small(spark):
    path = new_scratch_path(spark, "test-clustered")
    df = spark.range(4000).select((F.col("id") % 61).cast("string").alias("a"), F.when(F.col("id") % 7 > 0, F.col("id") % 53).alias("b"))
    cluster_table(df, path, ["a", "b"], files=2, rows_per_file=250)
    table = spark.read.parquet(path)
    per_file = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("rows"), F.min("a"), F.max("a"), F.min("b"), F.max("b")).collect()
    assert len(per_file) >= 12 and max(r["rows"] for r in per_file) < 1000
    got = file_bounds(table, ["a", "b"]).collect()
    assert sorted(tuple(r) for r in got) == sorted((r[0], *r[2:]) for r in per_file)
