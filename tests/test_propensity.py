"""Scores of returning customers are learned from earlier days and rank those who come back first."""

from __future__ import annotations

from support import assert_same_bag
from spendlens.plans.propensity import purchase_propensity

FACTS = "merchant_id string, customer_id string, country string, par_dt int"


def _tables(spark, june):
    # Regulars come every month, others came once in January; one fact has no customer.
    rows = [("s1", f"r{i}", "GRC", 20240000 + m * 100 + 3) for i in range(60) for m in range(1, 6)]
    rows += [("s1", f"o{i}", "GRC", 20240110) for i in range(60)] + [("s1", None, "GRC", 20240503), ("s1", "x", "ITA", 20240503)]
    stores = spark.createDataFrame([("s1", "T1"), ("s2", None)], "merchantid string, merchant_user_id string")
    return spark.createDataFrame(rows + june, FACTS), stores


def test_regular_customers_score_higher_and_later_days_do_not_matter(spark):
    got = purchase_propensity(*_tables(spark, []), 20240601).collect()
    scores = {r.customer_id: r.score for r in got}
    assert len(got) == 120 and all(0 <= v <= 1 for v in scores.values())
    assert min(v for c, v in scores.items() if c[0] == "r") > 0.6
    assert max(v for c, v in scores.items() if c[0] == "o") < 0.3
    later = purchase_propensity(*_tables(spark, [("s1", f"o{i}", "GRC", 20240605) for i in range(60)]), 20240601).collect()
    assert_same_bag(later, got, "June's visits change no score")


def test_scores_exist_without_history(spark):
    facts = spark.createDataFrame([("s1", "c1", "GRC", 20240520)], FACTS)
    stores = spark.createDataFrame([("s1", "T1")], "merchantid string, merchant_user_id string")
    assert [tuple(r) for r in purchase_propensity(facts, stores, 20240601).collect()] == [("T1", "c1", 0.5)]
    assert purchase_propensity(facts.limit(0), stores, 20240601).count() == 0
