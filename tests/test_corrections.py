"""Edge cases of rounding, competitor lists, empty slices, deliveries and file patterns, on small built rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from spendlens.corpus.conversations import conversation_reply
from spendlens.functions.columns import percent_of, rounded_ratio
from spendlens.operators.slices import replace_slice
from spendlens.plans.competition import competitor_selection
from spendlens.plans.reports import tenant_interest_mix
from spendlens.sources.delivery import load_days


def test_shares_are_rounded_once(spark):
    rows = [("12344999.70", "100000000.00", "12.34"), ("1.00", "8.00", "12.50"), ("-1.00", "3.00", "-33.33"), ("5.00", "0.00", None), (None, "1.00", None)]
    df = spark.createDataFrame([tuple(x and Decimal(x) for x in r) for r in rows], "part decimal(15,2), total decimal(15,2), expected decimal(15,2)")
    assert df.where(~percent_of(F.col("part"), F.col("total")).eqNullSafe(F.col("expected"))).count() == 0
    mean = spark.createDataFrame([(Decimal("2.01"),), (Decimal("2.02"),), (Decimal("2.01"),)], "x decimal(10,2)").agg(rounded_ratio(F.sum("x"), F.count("x")))
    assert mean.first()[0] == Decimal("2.01")


def test_retailers_with_several_ranking_rows_do_not_crowd_out_others(spark):
    matches = spark.createDataFrame([("t", "1", "A", "top_10", 1, "A")], "merchant_user_id string, mcc string, retailer string, place string, position_rank int, ranked_brand string")
    ranking = spark.createDataFrame([("1", b, 3 * i + j + 1) for i, b in enumerate("ABCDE") for j in range(3)], "mcc string, brand string, top_rank int")
    none = spark.createDataFrame([], "merchant_user_id string, brand string")
    assert {r.comp_retailer for r in competitor_selection(matches, ranking, none).collect()} == set("BCDE")


def test_a_slice_can_be_emptied_and_start_empty(spark, tmp_path):
    rows = spark.createDataFrame([("t", 1, 5), ("t", 2, 6)], "tenant string, n int, day int")
    path, days = str(tmp_path / "table"), [5, 6]
    assert replace_slice(rows.limit(0), path, "day", days, F.col("tenant") == "t").count() == 0
    assert replace_slice(rows, path, "day", days, F.col("tenant") == "t").count() == 2
    assert replace_slice(rows.limit(0), path, "day", days, F.col("tenant") == "t").count() == 0


def test_replies_are_appended_to_the_conversation_table(spark, tmp_path):
    def echo():
        def client(messages):
            if messages[-1]["text"] == "fail":
                raise ValueError("no answer")
            return "re: " + messages[-1]["text"]
        return client

    path = str(tmp_path / "turns")  # chat turns made up for the test
    rows = [(1, 1, "user", "hi"), (2, 1, "user", "a"), (2, 2, "assistant", "b"), (3, 5, "user", "fail")]
    spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").write.parquet(path)
    assert conversation_reply(spark.read.parquet(path), None, echo, table_path=path).count() == 2
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == sorted([*rows, (1, 2, "assistant", "re: hi")])
    assert [r.conv_id for r in conversation_reply(spark.read.parquet(path), None, echo, table_path=path).collect()] == [3]


def test_facts_without_a_tenant_keep_their_interest_shares(spark):
    rows = [(None, "c1", "x"), (None, "c2", "y"), ("t", "c1", "x")]
    mix = tenant_interest_mix(spark.createDataFrame(rows, "merchant_user_id string, customer_id string, shopping_interests string"))
    assert {tuple(r) for r in mix.collect()} == {(None, "x", 1, 0.5), (None, "y", 1, 0.5), ("t", "x", 1, 1.0)}
