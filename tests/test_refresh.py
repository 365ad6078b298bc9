"""A one-tenant rerun rewrites only that tenant's rows and matches a full run for it."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from support import data_dir
from spendlens.operators.slices import new_scratch_path
from spendlens import jobs
from spendlens.pipeline import Pipeline
from spendlens.plans.refresh import refresh, store_history
from spendlens.plans.tenants import TENANT_TXN_COLUMNS

TENANT_TABLES = ["customer_activity_insights", "merchant_insights_customer", "merchant_insights_customer_interests",
                 "statistics_raw", "analytics_conversion_rate"]
SHARED_TABLES = ["customer_sector_volumes", "merchant_all_statistics", "mcc_top_competitors"]


def _bag(spark, path, where=None):
    df = spark.read.parquet(path)
    if where is not None:
        df = df.where(where)
    return collections.Counter(tuple(r) for r in df.collect())


def test_tenant_rerun_keeps_everything_else(spark):
    root = data_dir("sf0.001")
    out = new_scratch_path(spark, "test-refresh")
    paths = refresh(spark, root, out, 20240601, 20240630)
    before = {name: _bag(spark, paths[name]) for name in TENANT_TABLES + SHARED_TABLES}
    tenant = F.col("merchant_user_id") == "T00001"
    mine = {name: _bag(spark, paths[name], tenant) for name in TENANT_TABLES}
    refresh(spark, root, out, 20240601, 20240630, tenant="T00001")
    for name in SHARED_TABLES:
        assert _bag(spark, paths[name]) == before[name], name
    others = ~F.coalesce(tenant, F.lit(False))
    for name in TENANT_TABLES:
        assert _bag(spark, paths[name], others) == before[name] - mine[name], name
        assert _bag(spark, paths[name], tenant) == mine[name], name


def test_refresh_needs_only_its_own_months_facts(spark):
    root, out, archived = data_dir("sf0.001"), new_scratch_path(spark, "test-history"), new_scratch_path(spark, "test-archived")
    wanted = collections.Counter(tuple(r) for r in jobs.tenant_transactions(spark, root).collect())
    store_history(spark, root, out, 202406)
    t = Pipeline(spark, root).tables
    for name in ("merchant_stores", "cardholders", "postal_codes", "mcc_categories", "promotions", "promotion_customers", "loyalty_txns"):
        t.read(name).write.parquet(f"{archived}/{name}.parquet")
    # Facts of earlier months are gone but for one made-up row, which must not count.
    june = t.card_txns.where("par_dt between 20240601 and 20240630")
    june.unionByName(june.limit(1).withColumn("par_dt", F.lit(20240501))).write.parquet(f"{archived}/card_txns.parquet")
    only = {"customer_sector_volumes", "tenant_day_counts", "merchant_insights_customer"}
    for _ in range(2):
        written = refresh(spark, archived, out, 20240601, 20240630, insights=False, only=only)
        got = spark.read.parquet(written["merchant_insights_customer"]).select(*TENANT_TXN_COLUMNS)
        assert collections.Counter(tuple(r) for r in got.collect()) == wanted
    assert {r[0] for r in spark.read.parquet(written["tenant_day_counts"]).select("par_ym").distinct().collect()} == {202312, *range(202401, 202407)}
