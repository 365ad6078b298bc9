"""Operators and column functions against brute-force versions on small built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from support import assert_same_bag
from spendlens.functions.columns import age_band, card_type, strip_fences
from spendlens.functions.periods import DayRange, add_months_date, shift_day_key
from spendlens.operators.ranking import percent_rank_by_value
from spendlens.plans.approx import approx_high_spenders
from spendlens.settings import DEFAULT_SETTINGS


def _spend_rows():
    rows = []
    # Group a: ties, negatives, NULLs and a value shared by many rows (a hot value).
    for i, v in enumerate(["1.00", "1.00", "2.50", "-3.10", None, "0.99", "2.50", "100.00", "1.01", "1.00"]):
        rows.append(("a", f"c{i}", Decimal(v) if v is not None else None))
    rows += [("a", f"h{i}", Decimal("7.77")) for i in range(40)]
    # Group b: a single row ranks 0.
    rows.append(("b", "x", Decimal("5.00")))
    # Group c: wide value range across many integer buckets.
    rows += [("c", f"w{i}", (Decimal(i * 37 % 1000) / Decimal(7)).quantize(Decimal("0.01"))) for i in range(200)]
    return rows


def test_percent_rank_by_value_equals_window(spark):
    df = spark.createDataFrame(_spend_rows(), "g string, id string, v decimal(25,2)")
    ours = percent_rank_by_value(df, ["g"], "v", "p").select("g", "id", "p")
    brute = df.select("g", "id", F.percent_rank().over(Window.partitionBy("g").orderBy("v")).alias("p"))
    assert_same_bag(ours.collect(), brute.collect(), "percent rank")


def test_approx_high_spenders_within_tolerance(spark):
    rows = [(202406, cid, g, v) for g, cid, v in _spend_rows()]
    df = spark.createDataFrame(rows, "par_ym int, customer_id string, hyper_category string, spend decimal(25,2)")
    exact = df.withColumn("p", F.percent_rank().over(Window.partitionBy("hyper_category").orderBy("spend")))
    got = {(r.customer_id, r.hyper_category) for r in approx_high_spenders(df).collect()}
    for r in exact.collect():
        key = (r.customer_id, r.hyper_category)
        if r.p >= 0.81:
            assert key in got, key
        if r.p < 0.79:
            assert key not in got, key


def test_strip_fences_rules(spark):
    fence = "```"
    cases = [
        (f"{fence}md\nA\n{fence}", "A"),
        (f"{fence}md\nA\n{fence}\n", f"A\n{fence}\n"),
        (f"A\nB{fence}", "A"),
        (fence, fence),
        ("plain text", "plain text"),
        (f"AB{fence}", ""),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(strip_fences(F.col("t"))).collect()]
    assert got == [e for _, e in cases]


def test_age_band_edges(spark):
    ages = [None, 10, 18, 24, 25, 40, 41, 56, 57, 75, 76, 96, 97]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r[0] for r in df.select(age_band(F.col("age"))).collect()]
    assert got == [None, "18-24", "18-24", "18-24", "25-40", "25-40", "41-56", "41-56", "57-75", "57-75",
                   "76-96", "76-96", None]


def test_card_type_prefixes(spark):
    cards = ["4571********1", "5411****", "4090", "1234****", None, "45"]
    df = spark.createDataFrame([(c,) for c in cards], "c string")
    got = [r[0] for r in df.select(card_type(F.col("c"), DEFAULT_SETTINGS.card_prefixes)).collect()]
    assert got == ["Debit", "Credit", "Prepaid", None, None, None]


def test_month_shift_clamps_to_month_end():
    assert add_months_date(dt.date(2024, 8, 31), -6) == dt.date(2024, 2, 29)
    assert shift_day_key(20240331, -1) == 20240229
    assert shift_day_key(20240615, -12) == 20230615


def test_day_range_clamps_and_orders():
    assert DayRange.of(None, 20240631) == DayRange(20240630, 20240630)
    assert DayRange.of(20240620, 20240610) == DayRange(20240610, 20240610)
    assert DayRange.of(20240601, 20240630).months() == [202406]
    assert len(DayRange.of(20240130, 20240302).days()) == 33
