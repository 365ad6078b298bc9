"""Approximate reach, quantiles and high-spender labels (sketch-based aggregates)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.periods import month_key

# Relative accuracy settings of the sketches.
STORE_REACH_RSD = 0.01
TENANT_REACH_RSD = 0.005
PERCENTILE_ACCURACY = 10000


def approx_store_reach(facts: DataFrame) -> DataFrame:
    """Approximate distinct buyers (HyperLogLog++) and exact transactions per store and month."""
    return (facts.groupBy("merchant_id", month_key(F.col("par_dt")).alias("par_ym"))
            .agg(F.approx_count_distinct("customer_id", STORE_REACH_RSD).alias("reach"),
                 F.sum("number_of_transactions").alias("transactions")))


def approx_tenant_reach(tenant_facts: DataFrame) -> DataFrame:
    """Approximate distinct domestic buyers and exact spend per tenant and month."""
    return (tenant_facts.groupBy("merchant_user_id", month_key(F.col("par_dt")).alias("par_ym"))
            .agg(F.approx_count_distinct("customer_id", TENANT_REACH_RSD).alias("reach"),
                 F.sum("amount").cast("decimal(25,2)").alias("amount")))


def approx_high_spenders(spend: DataFrame, threshold: float = 0.8) -> DataFrame:
    """High-spender pairs from an approximate percentile of spend per (par_ym, hyper_category).

    ``spend``: one row per (par_ym, customer_id, hyper_category) with ``spend``.
    With v the approximate 80th percentile of the group: values above v are
    labelled; values equal to v are labelled when the exact number of smaller
    values reaches 0.8 (n - 1).  When the sketch is exact this equals the
    percent-rank rule; otherwise the rank error is bounded by the sketch
    accuracy.  Groups of one label nobody.
    """
    keys = ["par_ym", "hyper_category"]
    stats = spend.groupBy(*keys).agg(
        F.percentile_approx("spend", threshold, PERCENTILE_ACCURACY).alias("v"),
        F.count(F.lit(1)).alias("n"))
    with_v = spend.join(stats, keys)
    below = (with_v.groupBy(*keys)
             .agg(F.count(F.when(F.col("spend").isNull() | (F.col("spend") < F.col("v")), 1)).alias("below")))
    rows = with_v.join(below, keys)
    at_v_ok = F.col("below").cast("double") >= F.lit(threshold) * (F.col("n") - 1).cast("double")
    label = (F.col("n") > 1) & ((F.col("spend") > F.col("v")) | ((F.col("spend") == F.col("v")) & at_v_ok))
    return rows.where(label).select("par_ym", "customer_id", "hyper_category")


def approx_spend_quantiles(volumes: DataFrame) -> DataFrame:
    """Median and 90th percentile of monthly customer spend per hyper-category (approximate)."""
    per_customer = (volumes.groupBy("par_ym", "hyper_category", "customer_id")
                    .agg(F.sum("monthly_amount").alias("value")))
    q = F.percentile_approx("value", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (per_customer.groupBy("par_ym", "hyper_category")
            .agg(F.count(F.lit(1)).alias("customers"), q.alias("_q"))
            .select("par_ym", "hyper_category", "customers",
                    F.col("_q")[0].cast("decimal(25,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(25,2)").alias("p90")))
