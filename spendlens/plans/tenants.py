"""Tenant (insights) layer: domestic purchases at a tenant's stores with promotions and rewards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.columns import age_band, card_type, has_membership, or_default
from spendlens.functions.periods import DayRange, date_key, iso_date_key, key_to_date, month_key
from spendlens.operators.joins import left_join_spreading_null_keys
from spendlens.settings import DEFAULT_SETTINGS, Settings

STATISTICS_COLUMNS = ["par_dt", "merchant_user_id", "statistics_type", "customer_id", "merchant_id", "gender",
                      "home_location", "home_municipality", "home_regional_unit", "home_region", "work_location",
                      "work_municipality", "work_regional_unit", "work_region", "age_group", "age", "occupation",
                      "segment", "promotion_id", "shopping_interests", "activity", "spending_profile",
                      "channel_preference", "ecommerce_ind", "card_type", "sms_ind", "loyalty_ind", "ibank_ind",
                      "number_of_transactions", "amount", "rewarded_points", "redeemed_points", "rewarded_amount",
                      "redeemed_amount"]

TENANT_TXN_COLUMNS = ["merchant_user_id", "merchant_id", "customer_id", "number_of_transactions", "amount", "mcc",
                      "ecommerce_ind", "card_type", "age", "age_group", "home_location", "home_municipality",
                      "home_regional_unit", "home_region", "work_location", "work_municipality",
                      "work_regional_unit", "work_region", "gender", "occupation", "annual_income", "segment",
                      "sms_ind", "loyalty_ind", "ibank_ind", "shopping_interests", "activity", "promotion_id",
                      "rewarded_points", "rewarded_amount", "redeemed_points", "redeemed_amount", "par_dt"]


def promotion_targets(promotions: DataFrame, targets: DataFrame) -> DataFrame:
    """(promotion_id, promo_tenant, customercode, start_key, end_key) per target row (exact id match)."""
    p = promotions.select("promotion_id", F.col("merchant_id").alias("promo_tenant"),
                          iso_date_key(F.col("startdate")).alias("start_key"),
                          iso_date_key(F.col("enddate")).alias("end_key"))
    return targets.select("promotion_id", "customercode").join(p, "promotion_id")


def domestic_tenant_facts(txns: DataFrame, tenant_stores: DataFrame, rng: DayRange | None,
                          settings: Settings = DEFAULT_SETTINGS, first_day: int | None = None) -> DataFrame:
    """Domestic card facts at tenants' domestic stores with the tenant and its MCC.

    ``tenant_stores`` holds (merchantid, merchant_user_id, merchant_mcc) of
    stores with is_merchant_user true and the domestic country.  Either a
    closed range or an open-ended ``first_day`` selects the days.
    """
    f = txns.where(F.col("country") == F.lit(settings.domestic_country))
    f = f.where(rng.contains(F.col("par_dt"))) if rng is not None else f.where(F.col("par_dt") >= first_day)
    return f.join(tenant_stores, f["merchant_id"] == tenant_stores["merchantid"]).drop("merchantid")


def with_promotions(facts: DataFrame, targets: DataFrame) -> DataFrame:
    """Left interval join: each fact once per running promotion of its tenant that targets the buyer.

    Equality on tenant and customer, with start_key <= par_dt <= end_key as a
    residual; a NULL end never matches.  Facts without a match keep one row
    with NULL promotion_id.
    """
    t = targets.select(F.col("promotion_id"), "promo_tenant", "customercode", "start_key", "end_key")
    running = (facts["par_dt"] >= t["start_key"]) & (facts["par_dt"] <= t["end_key"])
    return (left_join_spreading_null_keys(facts, t, {"merchant_user_id": "promo_tenant", "customer_id": "customercode"},
                                          "customer_id", running)
            .drop("promo_tenant", "customercode", "start_key", "end_key"))


def promotion_matches(tenant_facts: DataFrame, targets: DataFrame) -> DataFrame:
    return with_promotions(tenant_facts, targets).select(
        "merchant_user_id", "merchant_id", "customer_id", "par_dt", "number_of_transactions", "amount",
        "promotion_id")


def loyalty_rollup(loyalty: DataFrame, tenant_store_ids: DataFrame, rng: DayRange | None,
                   settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily loyalty points and amounts per tenant store, customer key (as text) and card type.

    The day filter compares the timestamp with a half-open range so that it is
    pushed into the scan.
    """
    lt = loyalty
    if rng is not None:
        lo = dt.datetime.combine(key_to_date(rng.start), dt.time())
        hi = dt.datetime.combine(key_to_date(rng.end) + dt.timedelta(days=1), dt.time())
        lt = lt.where((F.col("transactiondate") >= F.lit(lo)) & (F.col("transactiondate") < F.lit(hi)))
    lt = lt.join(tenant_store_ids, lt["filler_2"] == tenant_store_ids["merchantid"], "left_semi")
    return (lt.groupBy(date_key(F.col("transactiondate")).alias("par_dt"),
                       F.col("filler_2").alias("merchant_id"),
                       F.col("customerkey").cast("string").alias("customer_id"),
                       card_type(F.col("cardnumbermasked"), settings.card_prefixes).alias("card_type"))
            .agg(F.sum("actualcollectedpoints").alias("rewarded_points"),
                 F.sum("amount").alias("rewarded_amount"),
                 F.sum("redeemedamount").alias("redeemed_amount"),
                 F.sum("redeempoints").alias("redeemed_points")))


def tenant_transactions(promo_facts: DataFrame, customers: DataFrame, activity: DataFrame, rewards: DataFrame,
                        settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Tenant facts with demographics, contact flags, activity label, interests and loyalty rewards.

    ``promo_facts``: domestic tenant facts after the promotion join.
    ``customers``: customer side keyed by customer_id with demographics,
    sms_ind, ibank_ind, loyalty_ind and the month -> interests map.
    """
    f = promo_facts.select("merchant_user_id", "merchant_id", "customer_id", "number_of_transactions", "amount",
                           F.col("merchant_mcc").alias("mcc"), "ecommerce_ind",
                           F.col("payment_type").alias("card_type"), "promotion_id", "par_dt")
    c = customers.withColumnRenamed("customer_id", "_cust")
    out = left_join_spreading_null_keys(f, c, {"customer_id": "_cust"}, "customer_id")
    act = activity.select(F.col("par_dt").alias("_a_dt"), F.col("merchant_user_id").alias("_a_tenant"),
                          F.col("customer_id").alias("_a_cust"), "activity")
    out = left_join_spreading_null_keys(
        out, act, {"par_dt": "_a_dt", "merchant_user_id": "_a_tenant", "customer_id": "_a_cust"}, "customer_id")
    r = rewards.select(F.col("par_dt").alias("_r_dt"), F.col("merchant_id").alias("_r_store"),
                       F.col("customer_id").alias("_r_cust"), F.col("card_type").alias("_r_card"),
                       "rewarded_points", F.col("rewarded_amount").cast("decimal(15,2)").alias("rewarded_amount"),
                       "redeemed_points", F.col("redeemed_amount").cast("decimal(15,2)").alias("redeemed_amount"))
    out = left_join_spreading_null_keys(
        out, r, {"par_dt": "_r_dt", "merchant_id": "_r_store", "customer_id": "_r_cust", "card_type": "_r_card"},
        "customer_id")
    interests = F.element_at(F.col("interest_by_month"), month_key(F.col("par_dt")))
    out = (out.withColumn("shopping_interests",
                          F.when(F.col("_cust").isNotNull(), F.coalesce(interests, F.lit(""))))
           .withColumn("loyalty_ind", F.coalesce(F.col("loyalty_ind"), F.lit(False)))
           .withColumn("age_group", age_band(F.col("age")))
           .withColumn("activity", or_default(F.col("activity"), settings.no_interest_label)))
    return out.select(*TENANT_TXN_COLUMNS)


def tenant_customer_side(geography: DataFrame, interest_lists: DataFrame, settings: Settings = DEFAULT_SETTINGS
                         ) -> DataFrame:
    from spendlens.plans.market import interest_map
    from spendlens.plans.profiles import DEMOGRAPHIC_COLUMNS
    demo = geography.select("customer_id", *DEMOGRAPHIC_COLUMNS, "sms_ind", "ibank_ind",
                            has_membership(F.col("memberships"), settings.loyalty_programme).alias("loyalty_ind")
                            ).distinct()
    return demo.join(interest_map(interest_lists), "customer_id", "left")


def tenant_interests(visits: DataFrame, targets: DataFrame, interests: DataFrame, segments: DataFrame,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct tenant, customer, day, promotion, interest and segment labels of domestic visits.

    ``visits``: distinct (merchant_id, customer_id, par_dt, merchant_user_id,
    store_hyper_category) of domestic facts at tenants' domestic stores.
    """
    v = with_promotions(visits, targets).withColumn("par_ym", month_key(F.col("par_dt")))
    own = interests.select(F.col("par_ym").alias("_i_ym"), F.col("customer_id").alias("_i_cust"),
                           F.col("shopping_interests").alias("_interest"))
    v = (left_join_spreading_null_keys(v, own, {"par_ym": "_i_ym", "customer_id": "_i_cust"}, "customer_id")
         .withColumn("shopping_interests", or_default(F.col("_interest"), settings.no_interest_label)))
    seg = segments.select(F.col("par_ym").alias("_s_ym"), F.col("customer_id").alias("_s_cust"),
                          "hyper_category", "spending_profile", "channel_preference")
    v = left_join_spreading_null_keys(v, seg, {"par_ym": "_s_ym", "customer_id": "_s_cust",
                                               "store_hyper_category": "hyper_category"}, "customer_id")
    return v.select("promotion_id", "merchant_user_id", "customer_id", "shopping_interests", "hyper_category",
                    "spending_profile", "channel_preference", "par_dt").distinct()


def tenant_statistics(tenant_txns: DataFrame, tenant_interests_df: DataFrame) -> DataFrame:
    """The 'analytics' statistics rows: tenant transactions with each distinct segment-label pair."""
    labels = tenant_interests_df.select(F.col("par_dt").alias("_l_dt"), F.col("merchant_user_id").alias("_l_t"),
                                        F.col("customer_id").alias("_l_c"), "spending_profile",
                                        "channel_preference").distinct()
    t = tenant_txns
    out = left_join_spreading_null_keys(t, labels, {"par_dt": "_l_dt", "merchant_user_id": "_l_t", "customer_id": "_l_c"},
                                        "customer_id")
    out = (out.withColumn("statistics_type", F.lit("analytics"))
           .withColumn("amount", F.col("amount").cast("decimal(38,2)"))
           .withColumn("rewarded_amount", F.col("rewarded_amount").cast("decimal(38,2)"))
           .withColumn("redeemed_amount", F.col("redeemed_amount").cast("decimal(38,2)")))
    return out.select(*STATISTICS_COLUMNS).distinct()
