"""Dashboard and data-quality reports built on the facts and the pipeline's intermediates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import age_band, double_ratio, has_membership, percent_of
from spendlens.functions.periods import date_key, month_key
from spendlens.settings import DEFAULT_SETTINGS, Settings


def _money(col) -> F.Column:
    return col.cast("decimal(25,2)")


def share_of_wallet(facts: DataFrame, tenant_stores: DataFrame) -> DataFrame:
    """Each tenant's share of its customers' whole card spend over the facts given (one month)."""
    f = facts.where(F.col("customer_id").isNotNull()).select("merchant_id", "customer_id", "amount")
    wallet = f.groupBy("customer_id").agg(F.sum("amount").alias("wallet"))
    at_tenant = (f.join(tenant_stores, f["merchant_id"] == tenant_stores["merchantid"])
                 .groupBy("merchant_user_id", "customer_id").agg(F.sum("amount").alias("tenant_amount")))
    return (at_tenant.join(wallet, "customer_id")
            .select("merchant_user_id", "customer_id", _money(F.col("tenant_amount")).alias("tenant_amount"),
                    _money(F.col("wallet")).alias("wallet"),
                    percent_of(F.col("tenant_amount"), F.col("wallet")).cast("decimal(10,2)").alias("share")))


def retailer_market_share(facts: DataFrame, domestic_stores: DataFrame) -> DataFrame:
    """Monthly turnover share of each retailer within each MCC at domestic stores."""
    s = domestic_stores.select("merchantid", "mcc", "retailer").distinct()
    f = facts.select("merchant_id", "amount", "number_of_transactions", "par_dt")
    sums = (f.join(s, f["merchant_id"] == s["merchantid"])
            .groupBy(month_key(F.col("par_dt")).alias("par_ym"), "mcc", "retailer")
            .agg(F.sum("amount").alias("amount"), F.sum("number_of_transactions").alias("transactions")))
    total = F.sum("amount").over(Window.partitionBy("par_ym", "mcc"))
    return sums.select("par_ym", "mcc", "retailer", _money(F.col("amount")).alias("amount"), "transactions",
                       double_ratio(F.col("amount"), total).alias("share"))


def tenant_vs_competitors(own_facts: DataFrame, comp_facts: DataFrame, tenants_with_competitors: DataFrame
                          ) -> DataFrame:
    """Daily own and competitor sales per tenant.

    ``own_facts`` and ``comp_facts`` carry merchant_user_id, par_dt,
    customer_id and amount.
    """
    def side(df: DataFrame, prefix: str) -> DataFrame:
        return (df.groupBy("merchant_user_id", "par_dt")
                .agg(F.sum("amount").alias(f"{prefix}_amount"),
                     F.countDistinct("customer_id").alias(f"{prefix}_customers")))
    own = side(own_facts.join(tenants_with_competitors, "merchant_user_id", "left_semi"), "own")
    comp = side(comp_facts, "comp")
    zero = F.lit(0).cast("decimal(25,2)")
    out = own.join(comp, ["merchant_user_id", "par_dt"], "full")
    own_amount = F.coalesce(_money(F.col("own_amount")), zero)
    comp_amount = F.coalesce(_money(F.col("comp_amount")), zero)
    return out.select("merchant_user_id", "par_dt", own_amount.alias("own_amount"),
                      F.coalesce(F.col("own_customers"), F.lit(0)).cast("bigint").alias("own_customers"),
                      comp_amount.alias("comp_amount"),
                      F.coalesce(F.col("comp_customers"), F.lit(0)).cast("bigint").alias("comp_customers"),
                      double_ratio(own_amount, own_amount + comp_amount).alias("own_share"))


def location_spend_rollup(market: DataFrame) -> DataFrame:
    """Spend by home region, regional unit and municipality with subtotals and a grand total."""
    r = (market.rollup("home_region", "home_regional_unit", "home_municipality")
         .agg(F.grouping_id().alias("_gid"), _money(F.sum("amount")).alias("amount"),
              F.sum("number_of_transactions").alias("transactions"),
              F.countDistinct("customer_id").alias("customers")))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1)
             .otherwise(0))
    return r.select(level.cast("int").alias("level"), "home_region", "home_regional_unit", "home_municipality",
                    "amount", "transactions", "customers")


def channel_mix_by_sector(volumes: DataFrame) -> DataFrame:
    """Online versus in-store transactions and spend per month and hyper-category."""
    v = volumes.where(F.col("ecommerce_ind").isNotNull())
    online = F.col("ecommerce_ind") == F.lit(True)
    s = (v.groupBy("par_ym", "hyper_category")
         .agg(F.sum(F.when(online, F.col("frequency"))).alias("on_t"),
              F.sum(F.when(~online, F.col("frequency"))).alias("in_t"),
              F.sum(F.when(online, F.col("monthly_amount"))).alias("on_a"),
              F.sum(F.when(~online, F.col("monthly_amount"))).alias("in_a")))
    zero = F.lit(0).cast("decimal(25,2)")
    on_t = F.coalesce(F.col("on_t"), F.lit(0)).cast("bigint")
    in_t = F.coalesce(F.col("in_t"), F.lit(0)).cast("bigint")
    return s.select("par_ym", "hyper_category", on_t.alias("online_transactions"),
                    in_t.alias("instore_transactions"),
                    F.coalesce(_money(F.col("on_a")), zero).alias("online_amount"),
                    F.coalesce(_money(F.col("in_a")), zero).alias("instore_amount"),
                    double_ratio(on_t, on_t + in_t).alias("online_share"))


def late_days(txns: DataFrame, watermark: dt.datetime) -> DataFrame:
    """Past days that received rows at or after ``watermark`` (the previous run's start)."""
    first_day = date_key(F.lit(watermark))
    late = txns.where((F.col("loaded_at") >= F.lit(watermark).cast("timestamp_ntz")) & (F.col("par_dt") < first_day))
    return (late.groupBy("par_dt")
            .agg(F.count(F.lit(1)).alias("late_rows"), _money(F.sum("amount")).alias("late_amount"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .select("par_dt", month_key(F.col("par_dt")).alias("month"), "late_rows", "late_amount",
                    "last_loaded_at"))


def cross_border_spend(facts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly domestic, foreign and unknown-country spend per customer."""
    home = F.col("country") == F.lit(settings.domestic_country)
    foreign = F.col("country").isNotNull() & ~home
    zero = F.lit(0).cast("decimal(25,2)")
    s = (facts.groupBy(month_key(F.col("par_dt")).alias("par_ym"), "customer_id")
         .agg(F.sum(F.when(home, F.col("amount"))).alias("d"), F.sum(F.when(foreign, F.col("amount"))).alias("f"),
              F.sum(F.when(F.col("country").isNull(), F.col("amount"))).alias("u"),
              F.sum(F.when(foreign, F.col("number_of_transactions"))).alias("ft")))
    return s.select("par_ym", "customer_id", F.coalesce(_money(F.col("d")), zero).alias("domestic_amount"),
                    F.coalesce(_money(F.col("f")), zero).alias("foreign_amount"),
                    F.coalesce(_money(F.col("u")), zero).alias("unknown_amount"),
                    F.coalesce(F.col("ft"), F.lit(0)).cast("bigint").alias("foreign_transactions"))


def new_customers_per_tenant(facts: DataFrame, tenant_stores: DataFrame) -> DataFrame:
    """Per tenant and month: buyers, first-time buyers and returning buyers."""
    f = facts.where(F.col("customer_id").isNotNull())
    monthly = (f.join(tenant_stores, f["merchant_id"] == tenant_stores["merchantid"])
               .groupBy("merchant_user_id", "customer_id", month_key(F.col("par_dt")).alias("par_ym"))
               .agg(F.min("par_dt").alias("first_in_month")))
    first = monthly.groupBy("merchant_user_id", "customer_id").agg(F.min("par_ym").alias("first_month"))
    out = (monthly.join(first, ["merchant_user_id", "customer_id"])
           .groupBy("merchant_user_id", "par_ym")
           .agg(F.count(F.lit(1)).alias("customers"),
                F.sum(F.when(F.col("par_ym") == F.col("first_month"), 1).otherwise(0)).alias("new_customers")))
    return out.select("merchant_user_id", "par_ym", "customers", F.col("new_customers").cast("bigint"),
                      (F.col("customers") - F.col("new_customers")).cast("bigint").alias("returning"))


def interest_audience_size(profiles: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct customers and contactable customers per shopping interest and home region."""
    p = profiles.where(F.col("shopping_interests").isNotNull())
    contactable = (F.col("sms_ind") == F.lit(True)) & has_membership(F.col("memberships"),
                                                                      settings.loyalty_programme)
    return (p.groupBy("shopping_interests", "home_region")
            .agg(F.countDistinct("customer_id").alias("customers"),
                 F.countDistinct(F.when(contactable, F.col("customer_id"))).alias("contactable")))


def tenant_demographics(tenant_facts: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Per tenant: customers, transactions and spend by age band and gender."""
    demo = cardholders.select(F.col("customer_id").alias("_c"), "age", "gender").distinct()
    f = tenant_facts.join(demo, tenant_facts["customer_id"] == demo["_c"], "left")
    return (f.groupBy("merchant_user_id", age_band(F.col("age")).alias("age_group"), "gender")
            .agg(F.countDistinct("customer_id").alias("customers"),
                 F.sum("number_of_transactions").alias("transactions"), _money(F.sum("amount")).alias("amount")))


def payment_mix(facts: DataFrame, tenant_stores: DataFrame) -> DataFrame:
    """Per tenant and month: transactions, spend and buyers by payment type and channel."""
    f = facts.join(tenant_stores, facts["merchant_id"] == tenant_stores["merchantid"])
    return (f.groupBy("merchant_user_id", month_key(F.col("par_dt")).alias("par_ym"), "payment_type",
                      "ecommerce_ind")
            .agg(F.sum("number_of_transactions").alias("transactions"), _money(F.sum("amount")).alias("amount"),
                 F.countDistinct("customer_id").alias("customers")))


def loyalty_redemption_rate(loyalty: DataFrame, tenant_stores: DataFrame) -> DataFrame:
    """Per tenant and month: loyalty points collected and redeemed, members and redemption ratio."""
    f = loyalty.join(tenant_stores, loyalty["filler_2"] == tenant_stores["merchantid"])
    s = (f.groupBy("merchant_user_id", F.date_format("transactiondate", "yyyyMM").cast("int").alias("par_ym"))
         .agg(F.sum("actualcollectedpoints").alias("collected"), F.sum("redeempoints").alias("redeemed"),
              F.countDistinct("customerkey").alias("members")))
    return s.withColumn("ratio", double_ratio(F.col("redeemed"), F.col("collected")))


def store_daily_sales(facts: DataFrame) -> DataFrame:
    """Daily transactions, spend, buyers and online transactions per store."""
    online = F.col("ecommerce_ind") == F.lit(True)
    return (facts.groupBy("merchant_id", "par_dt")
            .agg(F.sum("number_of_transactions").alias("transactions"), _money(F.sum("amount")).alias("amount"),
                 F.countDistinct("customer_id").alias("customers"),
                 F.sum(F.when(online, F.col("number_of_transactions"))).alias("online_transactions")))


def duplicate_deliveries(txns: DataFrame) -> DataFrame:
    """Per day: fact rows present more than once (all columns equal, NULLs equal) and their excess."""
    copies = txns.groupBy(*txns.columns).agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
    extra = F.col("_copies") - 1
    return (copies.groupBy("par_dt")
            .agg(F.count(F.lit(1)).alias("distinct_repeated"), F.sum(extra).alias("extra_rows"),
                 _money(F.sum(extra * F.col("amount"))).alias("extra_amount")))


def customer_overlap(own_facts: DataFrame, comp_facts: DataFrame, tenants_with_competitors: DataFrame
                     ) -> DataFrame:
    """Per tenant with competitors: own buyers, competitor-store buyers and those in both."""
    own = (own_facts.where(F.col("customer_id").isNotNull()).select("merchant_user_id", "customer_id").distinct()
           .withColumn("_own", F.lit(1)))
    comp = (comp_facts.where(F.col("customer_id").isNotNull()).select("merchant_user_id", "customer_id")
            .distinct().withColumn("_comp", F.lit(1)))
    both = own.join(comp, ["merchant_user_id", "customer_id"], "full")
    s = (both.groupBy("merchant_user_id")
         .agg(F.count("_own").alias("own_customers"), F.count("_comp").alias("comp_customers"),
              F.count(F.when(F.col("_own").isNotNull() & F.col("_comp").isNotNull(), 1)).alias("shared")))
    out = tenants_with_competitors.join(s, "merchant_user_id", "left")
    own_n = F.coalesce(F.col("own_customers"), F.lit(0)).cast("bigint")
    shared = F.coalesce(F.col("shared"), F.lit(0)).cast("bigint")
    return out.select("merchant_user_id", own_n.alias("own_customers"),
                      F.coalesce(F.col("comp_customers"), F.lit(0)).cast("bigint").alias("comp_customers"),
                      shared.alias("shared"), double_ratio(shared, own_n).alias("shared_ratio"))


def reference_gaps(txns: DataFrame, cardholders: DataFrame, stores: DataFrame, categories: DataFrame
                   ) -> DataFrame:
    """Per day: fact rows with a NULL or unknown customer, an unknown store, or a NULL or unmapped MCC."""
    known_c = cardholders.select(F.col("customer_id").alias("_kc")).distinct().withColumn("_has_c", F.lit(True))
    known_s = stores.select(F.col("merchantid").alias("_ks")).distinct().withColumn("_has_s", F.lit(True))
    known_m = categories.select(F.col("mcc").alias("_km")).distinct().withColumn("_has_m", F.lit(True))
    t = txns.select("par_dt", "customer_id", "merchant_id", "mcc")
    j = (t.join(known_c, t["customer_id"] == known_c["_kc"], "left")
         .join(F.broadcast(known_s), t["merchant_id"] == known_s["_ks"], "left")
         .join(F.broadcast(known_m), t["mcc"] == known_m["_km"], "left"))

    def n(cond) -> F.Column:
        return F.count(F.when(cond, 1))
    return (j.groupBy("par_dt")
            .agg(F.count(F.lit(1)).alias("rows"), n(F.col("customer_id").isNull()).alias("null_customer"),
                 n(F.col("customer_id").isNotNull() & F.col("_has_c").isNull()).alias("unknown_customer"),
                 n(F.col("_has_s").isNull()).alias("unknown_store"),
                 n(F.col("mcc").isNotNull() & F.col("_has_m").isNull()).alias("unmapped_mcc"),
                 n(F.col("mcc").isNull()).alias("null_mcc")))


def tenant_daily_kpis(tenant_facts: DataFrame, matches: DataFrame) -> DataFrame:
    """Per tenant and day: buyers, transactions, spend and buyers targeted by a running promotion."""
    base = (tenant_facts.groupBy("merchant_user_id", "par_dt")
            .agg(F.countDistinct("customer_id").alias("customers"),
                 F.sum("number_of_transactions").alias("transactions"), _money(F.sum("amount")).alias("amount")))
    promo = (matches.where(F.col("promotion_id").isNotNull())
             .groupBy("merchant_user_id", "par_dt").agg(F.countDistinct("customer_id").alias("promo_customers")))
    return (base.join(promo, ["merchant_user_id", "par_dt"], "left")
            .withColumn("promo_customers", F.coalesce(F.col("promo_customers"), F.lit(0)).cast("bigint")))


def activity_mix(activity: DataFrame) -> DataFrame:
    """Per tenant and day: frequent and less frequent customers and the frequent share."""
    s = (activity.groupBy("merchant_user_id", "par_dt")
         .agg(F.count(F.when(F.col("activity") == "frequent", 1)).alias("frequent"),
              F.count(F.when(F.col("activity") == "less_frequent", 1)).alias("less_frequent")))
    return s.withColumn("frequent_share", double_ratio(F.col("frequent"), F.col("frequent") + F.col("less_frequent")))


def segment_mix(segments: DataFrame) -> DataFrame:
    """Per month and hyper-category: counts of high spenders, digital and in-store consumers."""
    return (segments.groupBy("par_ym", "hyper_category")
            .agg(F.count(F.when(F.col("spending_profile") == "high_spenders", 1)).alias("high_spenders"),
                 F.count(F.when(F.col("channel_preference") == "digital_consumers", 1)).alias("digital"),
                 F.count(F.when(F.col("channel_preference") == "in_store_consumers", 1)).alias("in_store"),
                 F.count(F.lit(1)).alias("labelled")))


def tenant_interest_mix(tenant_interests: DataFrame) -> DataFrame:
    """Per tenant and interest: distinct customers and their share of the tenant's customers."""
    per = (tenant_interests.groupBy("merchant_user_id", "shopping_interests")
           .agg(F.countDistinct("customer_id").alias("customers")))
    total = tenant_interests.groupBy("merchant_user_id").agg(F.countDistinct("customer_id").alias("_all"))
    return (per.join(total, per["merchant_user_id"].eqNullSafe(total["merchant_user_id"]))
            .select(per["merchant_user_id"], "shopping_interests", "customers",
                    double_ratio(F.col("customers"), F.col("_all")).alias("share")))
