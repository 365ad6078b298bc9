"""Correcting stored daily sales of tenants when card facts arrive late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.slices import new_scratch_path, read_table, replace_slice
from spendlens.settings import DEFAULT_SETTINGS, Settings

FIGURES = ["transactions", "amount", "customers"]


def _at_tenants(facts: DataFrame, stores: DataFrame, settings: Settings) -> DataFrame:
    domestic = facts.where(F.col("country") == F.lit(settings.domestic_country))
    named = stores.where(F.col("merchant_user_id").isNotNull())
    return domestic.join(named, domestic["merchant_id"] == named["merchantid"])


def tenant_sales(facts: DataFrame, stores: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Transactions, amount and distinct customers per tenant and day.

    ``stores`` holds the distinct (merchantid, merchant_user_id) of tenants'
    domestic stores.  Repeated facts count; NULLs add nothing.
    """
    return (_at_tenants(facts, stores, settings).groupBy("merchant_user_id", "par_dt")
            .agg(F.coalesce(F.sum("number_of_transactions"), F.lit(0)).alias("transactions"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(25,2)").alias("amount"),
                 F.count_distinct("customer_id").alias("customers")))


def restate_late_days(facts: DataFrame, stores: DataFrame, path: str, last_run: dt.datetime,
                      settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Bring the stored ``tenant_sales`` at ``path`` up to date with facts loaded since ``last_run``.

    Only days that such facts fall on are computed and written again (also
    those of facts without a load time, which may be late); a rerun finds the
    same days and writes the same rows.  Returns one row per tenant and day
    with late facts: its figures as stored before and as stored now.
    """
    spark = facts.sparkSession
    since = F.col("loaded_at") >= F.lit(last_run)
    # A list of calendar days, so its length is bounded by the history's.
    days = [r[0] for r in facts.where((since | F.col("loaded_at").isNull()) & F.col("par_dt").isNotNull())
            .select("par_dt").distinct().collect()]
    key = ["merchant_user_id", "par_dt"]
    late = _at_tenants(facts.where(since), stores, settings).select(*key).distinct()
    stored = read_table(spark, path)
    new = tenant_sales(facts.where(F.col("par_dt").isin(*days)), stores, settings)
    both = new.select(*key, *[F.col(c).alias(f"new_{c}") for c in FIGURES]).join(late, key, "left_semi")
    if stored is not None:
        both = both.join(stored.where(F.col("par_dt").isin(*days)).select(*key, *[F.col(c).alias(f"old_{c}") for c in FIGURES]), key, "left")
    zero = {f"old_{c}": F.coalesce(F.col(f"old_{c}") if stored is not None else F.lit(None), F.lit(0)).cast(dict(new.dtypes)[c])
            for c in FIGURES}
    # Written before the table changes, since it compares with what was stored.
    report = new_scratch_path(spark, "restated")
    both.withColumns(zero).select(*key, *[f"{when}_{c}" for c in FIGURES for when in ("old", "new")]).write.parquet(report)
    if days:
        replace_slice(new, path, "par_dt", days, F.col("par_dt").isin(*days))
    return spark.read.parquet(report)
