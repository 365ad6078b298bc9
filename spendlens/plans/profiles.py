"""Customer snapshots: geography, shopping interests and spending segments.

Interests and segments are computed for any set of report months at once: the
monthly volumes are assigned to every report month whose lookback covers them
by an equi-join on a small (report month, source month) spine, so a backfill
of many months is one job rather than one job per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import double_ratio, percent_of, rounded_ratio
from spendlens.operators.joins import month_lookback_pairs
from spendlens.operators.ranking import percent_rank_cutoff
from spendlens.settings import DEFAULT_SETTINGS, Settings

CARDHOLDER_COLUMNS = ["customer_id", "age", "home_location", "work_location", "gender", "occupation",
                      "annual_income", "segment", "sms_ind", "email_ind", "addr_ind", "memberships",
                      "ibank_ind", "age_range_cat"]

PROFILE_COLUMNS = ["par_ym", "customer_id", "age", "home_location", "home_municipality",
                   "home_regional_unit", "home_region", "work_location", "work_municipality",
                   "work_regional_unit", "work_region", "gender", "occupation", "annual_income",
                   "segment", "sms_ind", "email_ind", "addr_ind", "memberships", "ibank_ind",
                   "shopping_interests", "age_range_cat"]

# Customer attributes carried into the fact reports (no month, no interests).
DEMOGRAPHIC_COLUMNS = ["age", "home_location", "home_municipality", "home_regional_unit", "home_region",
                       "work_location", "work_municipality", "work_regional_unit", "work_region",
                       "gender", "occupation", "annual_income", "segment"]


def month_list_frame(spark, months: list[int]) -> DataFrame:
    """The months as rows, made by one task without Python workers."""
    return spark.range(0, 1, 1, 1).select(F.explode(F.array(*[F.lit(m) for m in months])).alias("par_ym"))


def cardholder_geography(cardholders: DataFrame, postal: DataFrame) -> DataFrame:
    """Distinct cardholder rows with home and work municipality, regional unit and region.

    A location missing from the postal table gives NULLs; a location listed
    with different values yields one row per listing.
    """
    geo = postal.select("postal", "municipality", "regional_unit", "region").distinct()
    home = geo.select(F.col("postal").alias("_home"), F.col("municipality").alias("home_municipality"),
                      F.col("regional_unit").alias("home_regional_unit"), F.col("region").alias("home_region"))
    work = geo.select(F.col("postal").alias("_work"), F.col("municipality").alias("work_municipality"),
                      F.col("regional_unit").alias("work_regional_unit"), F.col("region").alias("work_region"))
    base = cardholders.select(*CARDHOLDER_COLUMNS).distinct()
    out = (base.join(F.broadcast(home), base["home_location"] == home["_home"], "left")
           .join(F.broadcast(work), base["work_location"] == work["_work"], "left"))
    return out.drop("_home", "_work")


def customer_hyper_amounts(volumes: DataFrame) -> DataFrame:
    """Monthly spend per customer and hyper-category (NULL customer and category included)."""
    return (volumes.groupBy(F.col("par_ym").alias("src_ym"), "customer_id", "hyper_category")
            .agg(F.sum("monthly_amount").alias("amount")))


def monthly_interests(volumes: DataFrame, categories: DataFrame, report_months: DataFrame,
                      settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """(par_ym, customer_id, shopping_interests) for every interest of every report month.

    Over months m-12..m, a hyper-category is an interest of a customer when its
    share of the customer's spend (percent, 2 places) is strictly above the
    rounded mean share of the customers with spend there.  Each interest yields
    the distinct non-NULL sectors paired with it in the category lookup.
    """
    pairs = F.broadcast(month_lookback_pairs(report_months, settings.interest_lookback_months))
    # One shuffle by customer serves the sums, the customer's total and the distinct interests.
    by_customer = volumes.select("par_ym", "customer_id", "hyper_category", "monthly_amount").repartition("customer_id")
    amounts = (customer_hyper_amounts(by_customer).join(pairs, "src_ym")
               .groupBy("par_ym", "customer_id", "hyper_category")
               .agg(F.sum("amount").alias("amount")))
    customer_total = F.sum("amount").over(Window.partitionBy("par_ym", "customer_id"))
    shares = amounts.withColumn("share", percent_of(F.col("amount"), customer_total))
    # One row per report month and hyper-category: bounded by the category lookup.
    peers = (shares.groupBy("par_ym", "hyper_category")
             .agg(rounded_ratio(F.sum("share"), F.count("share")).alias("peer_share")))
    interesting = (shares.where(F.col("hyper_category").isNotNull())
                   .join(F.broadcast(peers), ["par_ym", "hyper_category"])
                   .where(F.col("share") > F.col("peer_share"))
                   .select("par_ym", "customer_id", "hyper_category"))
    sectors = (categories.where(F.col("hyper_category").isNotNull() & F.col("sector").isNotNull())
               .select("hyper_category", F.col("sector").alias("shopping_interests")).distinct())
    return (interesting.join(F.broadcast(sectors), "hyper_category")
            .select("par_ym", "customer_id", "shopping_interests").distinct())


def customer_profiles(geography: DataFrame, interests: DataFrame, months: list[int]) -> DataFrame:
    """Monthly snapshot: every cardholder row, once per interest (NULL when it has none)."""
    month_array = F.array(*[F.lit(m) for m in months])
    base = geography.withColumn("par_ym", F.explode(month_array))
    own = interests.where(F.col("par_ym").isin(*months))
    return base.join(own, ["par_ym", "customer_id"], "left").select(*PROFILE_COLUMNS).distinct()


def cardholder_interests(geography: DataFrame, interests: DataFrame) -> DataFrame:
    """Interest rows of cardholders only (customers outside the cardholder table have no profile)."""
    known = geography.select("customer_id").distinct()
    return interests.join(known, "customer_id", "left_semi")


def lookback_spend(volumes: DataFrame, report_months: DataFrame, settings: Settings = DEFAULT_SETTINGS
                   ) -> DataFrame:
    """(par_ym, customer_id, hyper_category, spend): spend over m-12..m in each non-NULL hyper-category."""
    spend_pairs = F.broadcast(month_lookback_pairs(report_months, settings.spend_lookback_months))
    return (volumes.where(F.col("hyper_category").isNotNull())
            .groupBy(F.col("par_ym").alias("src_ym"), "customer_id", "hyper_category")
            .agg(F.sum("monthly_amount").alias("src_amount"))
            .join(spend_pairs, "src_ym")
            .groupBy("par_ym", "customer_id", "hyper_category")
            .agg(F.sum("src_amount").alias("spend")))


def _month_index(month: Column) -> Column:
    return F.floor(month / 100) * 12 + month % 100


def sector_segments(volumes: DataFrame, report_months: DataFrame,
                    settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """High-spender and dominant-channel labels per month, customer and hyper-category.

    ``high_spenders``: ascending percent rank of the customer's spend over
    m-12..m among customers of the hyper-category is at least 0.8.
    ``digital_consumers`` / ``in_store_consumers``: over m-6..m, the channel's
    rounded share of the customer's transactions in categorised spend is above
    66.66.  Only rows with at least one label are returned.

    The volumes are shuffled once, by customer; every sum of a customer is then made where its rows are.
    """
    longest = max(settings.spend_lookback_months, settings.channel_lookback_months)
    age = _month_index(F.col("par_ym")) - _month_index(F.col("src_ym"))
    pairs = (month_lookback_pairs(report_months, longest)
             .select("par_ym", "src_ym", (age <= settings.spend_lookback_months).alias("for_spend"),
                     (age <= settings.channel_lookback_months).alias("for_channel")))

    def frequency(condition: Column) -> Column:
        return F.sum(F.when(F.col("for_channel") & condition, F.col("frequency")))
    sums = (volumes.where(F.col("hyper_category").isNotNull())
            .select(F.col("par_ym").alias("src_ym"), "customer_id", "hyper_category", "ecommerce_ind", "frequency",
                    (F.col("monthly_amount") * 100).cast("long").alias("cents"))
            .repartition("customer_id").join(F.broadcast(pairs), "src_ym")
            .groupBy("par_ym", "customer_id", "hyper_category")
            .agg(F.sum(F.when(F.col("for_spend"), F.col("cents"))).alias("spend"),
                 F.max("for_spend").alias("ranked"), frequency(F.lit(True)).alias("all"),
                 frequency(F.col("ecommerce_ind")).alias("online"), frequency(~F.col("ecommerce_ind")).alias("in_store")))

    share = settings.high_spender_percent_rank
    cutoffs = percent_rank_cutoff(sums.where("ranked"), ["par_ym", "hyper_category"], "spend", share, "high_spend", width=100)
    high = F.col("ranked") & ((F.col("spend") >= F.col("high_spend")) | F.lit(share <= 0))
    total = F.sum("all").over(Window.partitionBy("par_ym", "customer_id"))

    def dominant(channel: str) -> Column:
        # A quick division rules most rows out; the exact share, rounded to two places, decides on the others.
        near = double_ratio(F.col(channel), F.col("total")) * 100 > F.lit(settings.dominant_channel_share - 1)
        return near & (percent_of(F.col(channel), F.col("total")) > F.lit(settings.dominant_channel_share))
    return (sums.withColumn("total", total)
            .join(F.broadcast(cutoffs), ["par_ym", "hyper_category"], "left")
            .select("par_ym", "customer_id", "hyper_category", F.when(high, "high_spenders").alias("spending_profile"),
                    F.when(dominant("in_store"), "in_store_consumers").when(dominant("online"), "digital_consumers")
                    .alias("channel_preference"))
            .where("spending_profile is not null or channel_preference is not null"))
