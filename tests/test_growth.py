"""Steps whose shuffles and files must not grow faster than their input."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendlens.operators import slices
from spendlens.operators.ranking import percent_rank_by_value, percent_rank_cutoff
from spendlens.plans.activity import prospects
from spendlens.plans.profiles import month_list_frame, sector_segments
from spendlens.streaming.jobs import kept_while_merging


@pytest.fixture
def shuffled_joins(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_micro_batch_is_kept_only_while_it_is_merged(spark):
    batch, seen = spark.range(3), []
    kept_while_merging(lambda b, i: seen.append((i, b.storageLevel.useMemory)))(batch, 7)
    assert seen == [(7, True)] and not batch.storageLevel.useMemory


def test_a_stage_has_a_file_per_task_not_per_task_and_day(spark, tmp_path, monkeypatch):
    files = []

    def count_first(session, path):
        files.append(len(session.read.parquet(path).inputFiles()))
    monkeypatch.setattr(slices, "remove_own_path", count_first)
    rows = spark.range(0, 400, 1, 4).select("id", (F.col("id") % 10).cast("int").alias("day"))
    stored = slices.replace_slice(rows, str(tmp_path / "t"), "day", list(range(10)), F.lit(True), ["id"])
    assert files == [4] and stored.count() == 400


def test_prospects_are_not_shuffled_once_matched(spark, shuffled_joins):
    sectors = spark.createDataFrame([("A", "food"), ("B", "food"), (None, "food"), ("C", "toys")], "merchant_user_id string, sector string")
    interests = spark.createDataFrame([("1", "food"), ("2", "food"), (None, "food"), ("2", "toys"), ("3", "cars")], "customer_id string, shopping_interests string")
    visited = spark.createDataFrame([("A", "1"), (None, "1"), ("C", "2"), ("A", None)], "merchant_user_id string, customer_id string")
    got = prospects(sectors, interests, visited)
    assert "hashpartitioning(merchant_user_id" not in _plan(got)
    want = {("B", "1"), (None, "1"), ("A", "2"), ("B", "2"), (None, "2"), ("A", None), ("B", None), (None, None)}
    rows = [(r.merchant_user_id, r.customer_id) for r in got.collect()]
    assert set(rows) == want and len(rows) == len(want)

def test_a_cutoff_selects_the_rows_that_their_rank_would(spark, shuffled_joins):
    rows = [("a", v) for v in (None, 1.5, 1.5, 2.25, 2.5, 2.5, 2.75, 9.0, 9.0, 9.5)] + [("b", 3.0), ("c", 4.0), ("c", 4.0), ("d", None), ("d", -1.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    ranked = percent_rank_by_value(df, ["g"], "v", "p")
    for share in (0.1, 0.3, 0.5, 0.6, 0.8, 1.0):
        want = sorted((r.g, r.v) for r in ranked.where(F.col("p") >= share).collect())
        cutoffs = percent_rank_cutoff(df, ["g"], "v", share, "low")
        assert sorted((r.g, r.v) for r in df.join(cutoffs, "g").where("v >= low").collect()) == want


def test_segments_shuffle_the_volumes_once(spark, shuffled_joins):
    schema = "customer_id string, hyper_category string, monthly_amount decimal(15,2), frequency int, ecommerce_ind boolean, par_ym int"
    rows = [("1", "Food", Decimal(90), 9, True, 202405), ("1", "Food", Decimal(10), 1, None, 202406), ("2", "Food", Decimal(5), 1, False, 202406),
            (None, "Food", Decimal(200), 1, True, 202306), (None, "Toys", Decimal(1), 3, False, 202401)]
    got = sector_segments(spark.createDataFrame(rows, schema), month_list_frame(spark, [202406]))
    # Grouping by customer and month, or by spend, would shuffle every row again.
    shuffles = re.findall(r"hashpartitioning\(([^)]*)\)", _plan(got))
    assert {re.sub(r"#\d+", "", keys).split(", ")[0] for keys in shuffles if "customer_id" in keys} == {"customer_id"}
    assert {tuple(r) for r in got.collect()} == {(202406, "1", "Food", None, "digital_consumers"), (202406, "2", "Food", None, "in_store_consumers"),
                                                 (202406, None, "Food", "high_spenders", None), (202406, None, "Toys", None, "in_store_consumers")}


def test_a_stored_slice_needs_no_sample_of_its_rows(spark):
    rows = spark.range(100).select("id", (F.col("id") % 3).alias("day"))
    assert "rangepartitioning" not in _plan(slices._clustered(rows, [], ["day"]))
