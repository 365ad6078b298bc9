"""Market-wide daily facts enriched with customer and store attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.columns import age_band, or_default
from spendlens.functions.periods import month_key
from spendlens.operators.joins import left_join_spreading_null_keys
from spendlens.plans.profiles import DEMOGRAPHIC_COLUMNS
from spendlens.settings import DEFAULT_SETTINGS, Settings

MARKET_COLUMNS = ["merchant_id", "customer_id", "number_of_transactions", "amount", "mcc", "ecommerce_ind",
                  "country", "card_type", "age", "age_group", "home_location", "home_municipality",
                  "home_regional_unit", "home_region", "work_location", "work_municipality",
                  "work_regional_unit", "work_region", "gender", "occupation", "annual_income", "segment",
                  "shopping_interests", "retailer", "brand", "par_dt"]

MARKET_INTEREST_COLUMNS = ["merchant_id", "customer_id", "mcc", "shopping_interests", "hyper_category",
                           "spending_profile", "channel_preference", "retailer", "brand", "par_dt"]


def interest_map(interest_lists: DataFrame) -> DataFrame:
    """One row per customer: month key -> comma-joined interests.

    Keying the monthly interest lists by customer alone lets a fact stream
    pick up demographics and its month's interests in joins on one key, so the
    facts are shuffled once.
    """
    return (interest_lists.groupBy("customer_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("par_ym", "interest_list"))).alias("interest_by_month")))


def customer_side(geography: DataFrame, interest_lists: DataFrame, extra: list | None = None) -> DataFrame:
    """Distinct demographic rows of each cardholder with the month -> interests map."""
    cols = ["customer_id", *DEMOGRAPHIC_COLUMNS, *(extra or [])]
    demo = geography.select(*cols).distinct()
    return demo.join(interest_map(interest_lists), "customer_id", "left")


def market_transactions(facts: DataFrame, customers: DataFrame, store_retailers: DataFrame,
                        settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every fact row with that month's customer attributes, age band, interests, retailer and brand.

    ``facts`` are card_txns rows already limited to the run range.  A fact is
    repeated once per matching customer row and per store-retailer row; with
    no customer row the customer columns are NULL and interests are the
    default label.
    """
    f = facts.select("merchant_id", "customer_id", "number_of_transactions", "amount", "mcc", "ecommerce_ind",
                     "country", F.col("payment_type").alias("card_type"), "par_dt")
    c = customers.withColumnRenamed("customer_id", "_cust")
    joined = left_join_spreading_null_keys(f, c, {"customer_id": "_cust"}, "customer_id")
    joined = joined.join(store_retailers, joined["merchant_id"] == store_retailers["merchantid"], "left")
    interests = F.element_at(F.col("interest_by_month"), month_key(F.col("par_dt")))
    return (joined
            .withColumn("age_group", age_band(F.col("age")))
            .withColumn("shopping_interests", or_default(interests, settings.no_interest_label))
            .select(*MARKET_COLUMNS))


def store_hyper_categories(stores: DataFrame, categories: DataFrame, mcc_col: str = "mcc") -> DataFrame:
    """Distinct (merchantid, store_hyper_category) from a store MCC column."""
    cats = categories.select(F.col("mcc").alias("_mcc"), "hyper_category")
    return (stores.join(cats, stores[mcc_col] == cats["_mcc"], "left")
            .select("merchantid", F.col("hyper_category").alias("store_hyper_category")).distinct())


def market_interests(facts: DataFrame, interests: DataFrame, store_hcs: DataFrame, segments: DataFrame,
                     store_retailers: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct store-customer-day visits with each interest and the segment labels in the store's category."""
    visits = facts.select("merchant_id", "customer_id", "mcc", "par_dt").distinct()
    visits = visits.withColumn("par_ym", month_key(F.col("par_dt")))
    own = interests.select(F.col("par_ym").alias("_own_ym"), F.col("customer_id").alias("_own_cust"),
                           F.col("shopping_interests").alias("_interest"))
    seg = segments.select(F.col("par_ym").alias("_seg_ym"), F.col("customer_id").alias("_seg_cust"),
                          F.col("hyper_category"), "spending_profile", "channel_preference")
    out = (left_join_spreading_null_keys(visits, own, {"par_ym": "_own_ym", "customer_id": "_own_cust"}, "customer_id")
           .withColumn("shopping_interests", or_default(F.col("_interest"), settings.no_interest_label))
           .join(store_hcs, visits["merchant_id"] == store_hcs["merchantid"], "left").drop("merchantid"))
    out = left_join_spreading_null_keys(out, seg, {"par_ym": "_seg_ym", "customer_id": "_seg_cust",
                                                   "store_hyper_category": "hyper_category"}, "customer_id")
    out = out.join(store_retailers, out["merchant_id"] == store_retailers["merchantid"], "left")
    return out.select(*MARKET_INTEREST_COLUMNS).distinct()
