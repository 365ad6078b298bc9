"""Retailer ranking, tenant market position, competitor selection and the competition report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import age_band, or_default, strip_prefix
from spendlens.functions.periods import DayRange, month_key
from spendlens.operators.joins import broadcast_bounded, broadcast_checked
from spendlens.plans.tenants import STATISTICS_COLUMNS
from spendlens.settings import DEFAULT_SETTINGS, Settings

RANKING_COLUMNS = ["year", "mcc", "sector", "hyper_category", "brand", "yearly_amount", "top_rank"]


def domestic_store_retailers(stores: DataFrame, retailers: DataFrame, categories: DataFrame,
                             settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct (merchantid, retailer, mcc, category, hyper_category) of domestic stores."""
    s = stores.where(F.col("country") == F.lit(settings.domestic_country)).select("merchantid", "retailer_info_id",
                                                                                 "mcc")
    r = retailers.select("uuid", "retailer")
    c = categories.select("mcc", "category", "hyper_category")
    return (s.join(r, s["retailer_info_id"] == r["uuid"], "left").join(c, "mcc", "left")
            .select("merchantid", "retailer", "mcc", "category", "hyper_category").distinct())


def retailer_ranking(txns: DataFrame, domestic_stores: DataFrame, year: int,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Yearly turnover of each retailer (``brand``) within its MCC at domestic stores, ranked descending.

    Ties share a rank and leave gaps; NULL turnover ranks last.  The window
    runs over the aggregated ranking rows (retailers per MCC), not over facts.
    """
    facts = (txns.where(F.col("par_dt").between(year * 10000 + 101, year * 10000 + 1231))
             .select("merchant_id", "amount"))
    stores = broadcast_checked(domestic_stores, settings.broadcast_row_limit)
    totals = (facts.join(stores, facts["merchant_id"] == stores["merchantid"])
              .groupBy("mcc", F.col("retailer").alias("brand"), F.col("category").alias("sector"),
                       "hyper_category")
              .agg(F.sum("amount").cast("decimal(38,2)").alias("yearly_amount")))
    by_mcc = Window.partitionBy("mcc").orderBy(F.col("yearly_amount").desc_nulls_last())
    return (totals.withColumn("top_rank", F.rank().over(by_mcc))
            .withColumn("year", F.lit(year))
            .select(*RANKING_COLUMNS))


def market_position_matches(ranking: DataFrame, stores: DataFrame, retailers: DataFrame,
                            settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Tenant rows matched to the ranking on MCC and alias-resolved store name, with the matched brand."""
    s = stores.where(F.col("is_merchant_user") == F.lit(True))
    r = retailers.select("uuid", "retailer")
    tenants = (s.join(r, s["retailer_info_id"] == r["uuid"], "left")
               .select("merchant_user_id", "retailer", F.col("merchant_mcc").alias("mcc"),
                       strip_prefix(F.col("merchant_name"), settings.alias_prefix).alias("resolved_name"))
               .distinct())
    ranked = ranking.select(F.col("mcc").alias("_ranked_mcc"), F.col("brand").alias("ranked_brand"), "top_rank",
                            F.count(F.lit(1)).over(Window.partitionBy("mcc")).alias("n"))
    cond = (F.col("mcc") == F.col("_ranked_mcc")) & (F.col("resolved_name") == F.col("ranked_brand"))
    m = tenants.join(ranked, cond, "left").drop("_ranked_mcc")
    k = settings.competitor_top_k
    place = (F.when(F.col("top_rank").isNull(), F.lit(None).cast("string"))
             .when(F.col("top_rank") <= k, "top_10")
             .when(F.col("top_rank") >= F.col("n") - k, "last")
             .otherwise("other"))
    return m.select("merchant_user_id", "mcc", "retailer", place.alias("place"),
                    F.col("top_rank").alias("position_rank"), "ranked_brand")


def market_position(matches: DataFrame) -> DataFrame:
    return matches.select("merchant_user_id", "mcc", "retailer", "place", "position_rank").distinct()


def competitor_selection(matches: DataFrame, ranking: DataFrame, overrides: DataFrame,
                         settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Competitor retailers per tenant with the list size.

    top_10 tenants get the 10 best-ranked other retailers of their MCC, last
    tenants the 10 worst, others every retailer within +-5 ranks; ties at a
    cut go by retailer name.  A tenant with an explicit list gets only that.
    Store rows without a tenant id get no competitors.
    """
    auto = (matches.where(F.col("place").isNotNull() & (F.col("retailer") == F.col("ranked_brand"))
                          & F.col("merchant_user_id").isNotNull())
            .select("merchant_user_id", "mcc", "retailer", "place", "position_rank").distinct())
    k, band = settings.competitor_top_k, settings.competitor_rank_band
    cand = (ranking.where(F.col("brand").isNotNull())
            .select("mcc", F.col("brand").alias("comp_retailer"), F.col("top_rank").alias("comp_rank")))
    # A retailer may have several ranking rows in an MCC, so candidates are cut only per tenant.
    owner = ["merchant_user_id", "mcc", "retailer", "place", "position_rank"]
    best = Window.partitionBy(*owner).orderBy(F.col("comp_rank").asc(), F.col("comp_retailer").asc())
    worst = Window.partitionBy(*owner).orderBy(F.col("comp_rank").desc(), F.col("comp_retailer").asc())
    place = F.col("place")
    chosen = (((place == "top_10") & (F.col("_best") <= k)) | ((place == "last") & (F.col("_worst") <= k))
              | ((place == "other") & (F.abs(F.col("comp_rank") - F.col("position_rank")) <= band)))
    automatic = (auto.join(cand, "mcc").where(F.col("comp_retailer") != F.col("retailer"))
                 .withColumns({"_best": F.row_number().over(best), "_worst": F.row_number().over(worst)})
                 .where(chosen).select("merchant_user_id", "comp_retailer"))
    explicit = (overrides.where(F.col("merchant_user_id").isNotNull())
                .select("merchant_user_id", F.trim(F.col("brand")).alias("comp_retailer")))
    automatic = automatic.join(explicit.select("merchant_user_id").distinct(), "merchant_user_id", "left_anti")
    chosen = automatic.unionByName(explicit).distinct()
    return chosen.withColumn("total", F.count(F.lit(1)).over(Window.partitionBy("merchant_user_id")))


def competitor_stores(selection: DataFrame, stores: DataFrame, retailers: DataFrame, txns: DataFrame,
                      rng: DayRange, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Competitor stores with domestic sales in the range, minus the tenant's own stores."""
    r = retailers.select("uuid", "retailer")
    store_retailer = (stores.join(r, stores["retailer_info_id"] == r["uuid"])
                      .select("merchantid", "retailer").distinct())
    active = (txns.where(rng.contains(F.col("par_dt")) & (F.col("country") == F.lit(settings.domestic_country)))
              .select(F.col("merchant_id").alias("merchantid")).distinct())
    own = (stores.where(F.col("merchant_user_id").isNotNull())
           .select("merchant_user_id", "merchantid").distinct())
    cand = (selection.join(store_retailer, selection["comp_retailer"] == store_retailer["retailer"])
            .join(active, "merchantid", "left_semi")
            .join(own, ["merchant_user_id", "merchantid"], "left_anti"))
    return cand.select("merchant_user_id", F.col("merchantid").alias("comp_merchant_id"), "total").distinct()


CUSTOMER_COLUMNS = ["gender", "home_location", "home_municipality", "home_regional_unit", "home_region",
                    "work_location", "work_municipality", "work_regional_unit", "work_region", "age", "occupation",
                    "segment"]


def competitor_groups(comp_stores: DataFrame, store_hcs: DataFrame, store_retailers: DataFrame) -> DataFrame:
    """Competitor stores in groups that share their tenants and hyper-categories.

    One row per store: ``comp_merchant_id``, ``group_id`` (the group's first
    store), ``tenants`` (tenant and size of its competitor list),
    ``hyper_categories`` and ``copies``, the retailer rows that each of its
    facts counts for.
    """
    tenants = (comp_stores.groupBy("comp_merchant_id")
               .agg(F.sort_array(F.collect_set(F.struct("merchant_user_id", "total"))).alias("tenants")))
    # In a struct, because collect_set leaves out a bare NULL.
    hcs = (store_hcs.groupBy(F.col("merchantid").alias("comp_merchant_id"))
           .agg(F.sort_array(F.collect_set(F.struct("store_hyper_category"))).alias("hyper_categories")))
    copies = (store_retailers.groupBy(F.col("merchantid").alias("comp_merchant_id"))
              .agg(F.count(F.lit(1)).cast("int").alias("copies")))
    alike = Window.partitionBy("tenants", "hyper_categories", "copies")
    return (tenants.join(hcs, "comp_merchant_id").join(copies, "comp_merchant_id")
            .withColumn("group_id", F.min("comp_merchant_id").over(alike)))


def competition_statistics(facts: DataFrame, customers: DataFrame, segments: DataFrame, groups: DataFrame,
                           stores: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The 'competition' statistics rows: competitors' domestic sales per day and customer attributes.

    Sales at a tenant's competitor stores are summed across stores; each sum
    is repeated once per distinct segment-label pair of the customer at those
    stores that day.  ``merchant_id`` carries the competitor count as text.

    ``facts`` are card_txns rows of the range, ``groups`` come from
    ``competitor_groups`` and ``stores`` is the store table, whose size bounds
    theirs.  Facts are summed per group of stores first, and only these sums
    are handed to each tenant; customer attributes join the sums, not the facts.
    """
    by_store = groups.select("comp_merchant_id", "group_id")
    by_store = broadcast_bounded(by_store, stores.select("merchantid"), settings.broadcast_byte_limit)
    domestic = F.coalesce(F.col("country") == F.lit(settings.domestic_country), F.lit(False))
    spent = (facts.join(by_store, facts["merchant_id"] == by_store["comp_merchant_id"])
             .groupBy("group_id", "par_dt", "customer_id", domestic.alias("domestic"), "ecommerce_ind",
                      F.col("payment_type").alias("card_type"))
             .agg(F.sum("number_of_transactions").alias("n"), F.sum("amount").alias("amount")))
    shared = (groups.where(F.col("comp_merchant_id") == F.col("group_id"))
              .select("group_id", "tenants", "hyper_categories", "copies"))
    day = ["par_dt", "merchant_user_id", "total", "customer_id"]
    # Placed by day, tenant and customer once: both sums below then find their rows together.
    sales = (spent.join(shared, "group_id").withColumn("tenant", F.explode("tenants"))
             .select("*", "tenant.*").repartition(*day[:2], "customer_id")
             .groupBy(*day, "domestic", "ecommerce_ind", "card_type")
             .agg(F.sum(F.col("n") * F.col("copies")).alias("n"), F.sum(F.col("amount") * F.col("copies")).alias("amount"),
                  F.flatten(F.collect_set("hyper_categories")).alias("hyper_categories")))
    # A visit abroad brings its labels but no sale.
    sale = F.when(F.col("domestic"), F.struct("ecommerce_ind", "card_type", "n", "amount"))
    days = (sales.groupBy(*day).agg(F.collect_list(sale).alias("sales"),
                                    F.array_distinct(F.flatten(F.collect_list("hyper_categories"))).alias("visited"))
            .where(F.size("sales") > 0))

    # Rows that differ only in columns not reported here count several times over.
    people = (customers.groupBy(F.col("customer_id").alias("_cust"), *CUSTOMER_COLUMNS)
              .agg(F.count(F.lit(1)).cast("int").alias("rows"), F.first("interest_by_month").alias("interest_by_month")))
    labels = (segments.groupBy(F.col("customer_id").alias("_seg_cust"))
              .agg(F.collect_list(F.struct("par_ym", "hyper_category", "spending_profile", "channel_preference")).alias("labels")))
    out = days.join(people, days["customer_id"] == people["_cust"], "left")
    out = out.join(labels, out["customer_id"] == labels["_seg_cust"], "left")
    month = month_key(F.col("par_dt"))
    unlabelled = F.array(F.struct(F.lit(None).cast("string").alias("spending_profile"),
                                  F.lit(None).cast("string").alias("channel_preference")))

    def labels_at(store):
        own = F.filter("labels", lambda s: (s["par_ym"] == month) & (s["hyper_category"] == store["store_hyper_category"]))
        own = F.transform(own, lambda s: F.struct(s["spending_profile"].alias("spending_profile"),
                                                  s["channel_preference"].alias("channel_preference")))
        return F.when(F.size(own) > 0, own).otherwise(unlabelled)

    pairs = F.array_distinct(F.flatten(F.transform("visited", labels_at)))
    rows = F.coalesce(F.col("rows"), F.lit(1))
    out = (out.withColumn("label", F.explode(pairs)).withColumn("sale", F.explode("sales"))
           .select("*", "label.*", "sale.ecommerce_ind", "sale.card_type",
                   (F.col("sale.n") * rows).alias("number_of_transactions"),
                   (F.col("sale.amount") * rows).cast("decimal(38,2)").alias("amount")))
    interests = or_default(F.element_at("interest_by_month", month), settings.no_interest_label)
    nulls = {c: F.lit(None).cast(t) for c, t in [
        ("promotion_id", "string"), ("activity", "string"), ("sms_ind", "boolean"), ("loyalty_ind", "boolean"),
        ("ibank_ind", "boolean"), ("rewarded_points", "bigint"), ("redeemed_points", "bigint"),
        ("rewarded_amount", "decimal(38,2)"), ("redeemed_amount", "decimal(38,2)")]}
    out = out.withColumns({"statistics_type": F.lit("competition"), "merchant_id": F.col("total").cast("string"),
                           "age_group": age_band(F.col("age")), "shopping_interests": interests, **nulls})
    return out.select(*STATISTICS_COLUMNS)
