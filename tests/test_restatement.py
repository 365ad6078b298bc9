"""Late facts correct exactly the stored days they fall on, and a rerun changes nothing."""

from __future__ import annotations

import datetime as dt
import decimal

from support import assert_same_bag
from spendlens.operators.slices import new_scratch_path
from spendlens.plans.restatement import restate_late_days, tenant_sales

FACTS = ("merchant_id string, customer_id string, number_of_transactions bigint, amount decimal(15,2), country string, "
         "par_dt int, loaded_at timestamp_ntz")
EARLY, LATE = dt.datetime(2024, 5, 10), dt.datetime(2024, 6, 1)


def _fact(store, customer, n, amount, day, loaded, country="GRC"):
    return store, customer, n, None if amount is None else decimal.Decimal(amount), country, day, loaded


ROWS = [_fact("s1", "c1", 1, "5.00", 20240501, EARLY), _fact("s1", "c1", 2, "7.00", 20240501, LATE),
        _fact("s1", "c2", None, None, 20240501, LATE), _fact("s2", "c1", 1, "3.00", 20240501, EARLY),
        _fact("s1", "c1", 4, "1.00", 20240502, EARLY), _fact("s1", "c3", 1, "9.00", 20240503, LATE),
        _fact("s1", None, 1, "-2.00", 20240503, LATE), _fact("s1", "c4", 1, "8.00", 20240502, LATE, "ITA"),
        _fact("s1", "c5", 3, "6.00", 20240504, None), _fact("s9", "c1", 1, "1.00", 20240501, LATE)]


def test_late_facts_correct_the_stored_days(spark):
    facts = spark.createDataFrame(ROWS, FACTS)
    stores = spark.createDataFrame([("s1", "T1"), ("s2", "T2"), ("s9", None)], "merchantid string, merchant_user_id string")
    path = new_scratch_path(spark, "test-sales")
    tenant_sales(facts.where(facts["loaded_at"] < LATE), stores).write.partitionBy("par_dt").parquet(path)
    report = restate_late_days(facts, stores, path, LATE).collect()
    assert_same_bag(report, [("T1", 20240501, 1, 3, decimal.Decimal(5), decimal.Decimal(12), 1, 2),
                             ("T1", 20240503, 0, 2, decimal.Decimal(0), decimal.Decimal(7), 0, 1)])
    columns = ["merchant_user_id", "par_dt", "transactions", "amount", "customers"]
    whole = tenant_sales(facts, stores).select(columns).collect()
    assert_same_bag(spark.read.parquet(path).select(columns).collect(), whole, "stored as if from all rows")
    again = restate_late_days(facts, stores, path, LATE).collect()
    assert all(r.old_transactions == r.new_transactions and r.old_amount == r.new_amount for r in again)
    assert_same_bag(spark.read.parquet(path).select(columns).collect(), whole, "after a rerun")
