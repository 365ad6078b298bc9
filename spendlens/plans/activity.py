"""Customer activity per tenant: trailing frequency labels, prospects and campaign lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import has_membership
from spendlens.functions.periods import DayRange, date_key, day_spine, key_date, key_to_date
from spendlens.operators.joins import day_lookback_pairs
from spendlens.settings import DEFAULT_SETTINGS, Settings


def tenant_day_counts(txns: DataFrame, tenant_stores: DataFrame, first: int, last: int) -> DataFrame:
    """(merchant_user_id, customer_id, day, transactions): what each customer bought at a tenant on a day."""
    facts = (txns.where(F.col("par_dt").between(first, last))
             .select("merchant_id", "customer_id", "number_of_transactions", "par_dt"))
    return (facts.join(tenant_stores, facts["merchant_id"] == tenant_stores["merchantid"])
            .groupBy("merchant_user_id", "customer_id", F.col("par_dt").alias("day"))
            .agg(F.coalesce(F.sum("number_of_transactions"), F.lit(0)).alias("transactions")))


def daily_activity(counts: DataFrame, rng: DayRange, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """For each day d of the range, tenant and customer seen in [d - 6 months, d]: frequency label.

    A customer is ``frequent`` when its transaction count in the window is
    strictly above the tenant's mean per distinct customer (the NULL customer
    adds to the total but not to the customer count), else ``less_frequent``.

    ``counts`` holds daily sums (``tenant_day_counts``).  Each enters the window on one
    report day and leaves it on another, so it becomes two changes, and the window's
    totals are running sums of a customer's changes, at most one per report day.  The
    tenant threshold is an aggregate joined back, so a tenant with millions of customers
    is never one window partition.
    """
    spine = day_lookback_pairs(day_spine(counts.sparkSession, rng), settings.activity_lookback_months)
    after = F.date_add(key_date(F.max("par_dt")), 1)
    bounds = spine.groupBy(F.col("src_dt").alias("day")).agg(key_date(F.min("par_dt")).alias("enters"), after.alias("leaves"))
    changes = F.explode(F.array(F.struct(F.col("enters").alias("on"), F.col("transactions").alias("c"), F.lit(1).alias("days")),
                                F.struct(F.col("leaves").alias("on"), (-F.col("transactions")).alias("c"), F.lit(-1).alias("days"))))
    changes = (counts.join(F.broadcast(bounds), "day").select("merchant_user_id", "customer_id", changes.alias("e"))
               .groupBy("merchant_user_id", "customer_id", "e.on").agg(F.sum("e.c").alias("c"), F.sum("e.days").alias("days")))
    so_far = Window.partitionBy("merchant_user_id", "customer_id").orderBy("on")
    end = F.date_add(F.lit(key_to_date(rng.end)), 1)
    totals = changes.select("merchant_user_id", "customer_id", "on", F.lead("on", 1).over(so_far).alias("next"),
                            F.sum("c").over(so_far).alias("c"), F.sum("days").over(so_far).alias("days"))
    held = F.explode(F.sequence("on", F.date_sub(F.coalesce("next", end), 1)))
    window = (totals.where((F.col("days") > 0) & (F.col("on") < end))
              .select("merchant_user_id", "customer_id", "c", held.alias("held"))
              .select("merchant_user_id", "customer_id", "c", date_key(F.col("held")).alias("par_dt")))
    thresholds = (window.groupBy("par_dt", "merchant_user_id")
                  .agg(F.sum("c").alias("total"), F.count("customer_id").alias("customers"))
                  .where(F.col("customers") > 0))
    threshold = F.col("total") / F.col("customers")
    return (window.where(F.col("customer_id").isNotNull())
            .join(thresholds, ["par_dt", "merchant_user_id"])
            .select("merchant_user_id", "customer_id",
                    F.when(F.col("c") > threshold, "frequent").otherwise("less_frequent").alias("activity"),
                    "par_dt"))


def tenant_activity(market: DataFrame, tenant_store_rows: DataFrame) -> DataFrame:
    """Current label per tenant and customer (NULL customer kept) from market facts since a start day.

    ``frequent`` above the tenant's mean per distinct non-NULL customer,
    ``less_frequent`` at or below it, NULL when either side is unknown.
    """
    s = tenant_store_rows.select("merchantid", "merchant_user_id")
    counts = (market.join(s, market["merchant_id"] == s["merchantid"])
              .groupBy("merchant_user_id", "customer_id")
              .agg(F.sum("number_of_transactions").alias("c")))
    thresholds = (counts.groupBy("merchant_user_id")
                  .agg(F.sum("c").alias("total"), F.count("customer_id").alias("customers")))
    threshold = F.try_divide(F.col("total").cast("double"), F.col("customers").cast("double"))
    return (counts.join(thresholds, "merchant_user_id")
            .select("merchant_user_id", "customer_id",
                    F.when(F.col("c") > threshold, "frequent")
                    .when(F.col("c") <= threshold, "less_frequent").alias("activity")))


def loyalty_tenant_sectors(stores: DataFrame, categories: DataFrame, settings: Settings = DEFAULT_SETTINGS
                           ) -> DataFrame:
    """Distinct (merchant_user_id, sector) of tenant stores on the loyalty platform (sector via merchant_mcc)."""
    s = stores.where((F.col("is_merchant_user") == F.lit(True))
                     & has_membership(F.col("merchant_platforms"), settings.loyalty_programme))
    c = categories.select(F.col("mcc").alias("_mcc"), "sector")
    return (s.join(c, s["merchant_mcc"] == c["_mcc"])
            .select("merchant_user_id", "sector").distinct())


def prospects(loyalty_sectors: DataFrame, customer_interests: DataFrame, visited: DataFrame) -> DataFrame:
    """Customers whose interest equals a loyalty tenant's sector and who have not visited that tenant.

    ``customer_interests``: distinct (customer_id, shopping_interests);
    ``visited``: distinct (merchant_user_id, customer_id).

    The tenants a customer visited meet its interests before these are matched with
    tenants, so the many matches go straight to the result and are never shuffled.
    """
    seen = visited.groupBy("customer_id").agg(F.collect_set("merchant_user_id").alias("seen"))
    known = customer_interests.join(seen, "customer_id", "left")
    matched = known.join(F.broadcast(loyalty_sectors), known["shopping_interests"] == loyalty_sectors["sector"])
    return (matched.where(~F.coalesce(F.array_contains("seen", F.col("merchant_user_id")), F.lit(False)))
            .select("merchant_user_id", "customer_id", F.lit("prospective").alias("activity")))


CONTACT_COLUMNS = ["merchant_user_id", "customer_id", "channel_preference", "spending_profile", "age",
                   "age_range_cat", "gender", "home_municipality", "work_municipality", "segment", "occupation",
                   "shopping_interests", "activity"]


def reachable(customers: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Cardholder or profile rows of loyalty members with SMS and online banking."""
    return customers.where((F.col("ibank_ind") == F.lit(True)) & (F.col("sms_ind") == F.lit(True))
                           & has_membership(F.col("memberships"), settings.loyalty_programme))


def contactable_customers(snapshot: DataFrame, segments: DataFrame, profiles: DataFrame,
                          tenant_hyper_categories: DataFrame, settings: Settings = DEFAULT_SETTINGS
                          ) -> DataFrame:
    """Campaign list: loyalty members with SMS and online banking, an activity label and a segment
    label in a hyper-category that some tenant trades in.

    ``snapshot`` may leave out customers who aren't ``reachable``.
    """
    seg = (segments.join(tenant_hyper_categories, "hyper_category", "left_semi")
           .select("customer_id", "channel_preference", "spending_profile").distinct())
    prof = (reachable(profiles, settings)
            .select("customer_id", "age", "age_range_cat", "gender", "home_municipality", "work_municipality",
                    "segment", "occupation", "shopping_interests").distinct())
    act = snapshot.select("merchant_user_id", "customer_id", "activity").distinct()
    # Every column of three distinct sets is kept, so the joined rows are distinct too.
    return act.join(seg.join(prof, "customer_id"), "customer_id").select(*CONTACT_COLUMNS)
