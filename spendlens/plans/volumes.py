"""Customer spending volumes per month, category and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.periods import DayRange, month_key
from spendlens.operators.joins import broadcast_checked
from spendlens.settings import DEFAULT_SETTINGS, Settings

VOLUME_COLUMNS = ["customer_id", "sector", "hyper_category", "monthly_amount", "frequency",
                  "gr_ind", "total_wallet", "ecommerce_ind", "par_ym"]


def store_categories(stores: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct (merchantid, category, hyper_category) of every store row.

    A store whose MCC is not in the lookup keeps one pair of NULLs; a store with
    several category pairs (several rows or a duplicated MCC) gets each pair.
    """
    cats = categories.select("mcc", "category", "hyper_category")
    return (stores.select("merchantid", "mcc")
            .join(cats, "mcc", "left")
            .select("merchantid", "category", "hyper_category")
            .distinct())


def sector_volumes(txns: DataFrame, stores: DataFrame, categories: DataFrame, rng: DayRange | None,
                   settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Spend and transactions per customer, month, category, hyper-category, domestic flag and channel.

    Every fact row of the day range counts (repeats included).  ``total_wallet``
    is the customer's whole spend of the month, over all of its rows.  Callers
    widen the range to whole months for the monthly table; a partial range
    gives month-to-date figures; ``None`` covers every day of the table.
    """
    facts = txns if rng is None else txns.where(rng.contains(F.col("par_dt")))
    facts = (facts
             .select("merchant_id", "customer_id", "amount", "number_of_transactions",
                     "ecommerce_ind", "country", "par_dt"))
    cats = broadcast_checked(store_categories(stores, categories), settings.broadcast_row_limit)
    joined = facts.join(cats, facts["merchant_id"] == cats["merchantid"], "left")
    grouped = (joined
               .groupBy(F.col("customer_id"),
                        month_key(F.col("par_dt")).alias("par_ym"),
                        F.col("category").alias("sector"),
                        F.col("hyper_category"),
                        F.coalesce(F.col("country") == F.lit(settings.domestic_country),
                                   F.lit(False)).alias("gr_ind"),
                        F.col("ecommerce_ind"))
               .agg(F.sum("amount").cast("decimal(15,2)").alias("monthly_amount"),
                    F.sum("number_of_transactions").cast("int").alias("frequency")))
    wallet = Window.partitionBy("par_ym", "customer_id")
    return (grouped
            .withColumn("total_wallet", F.sum("monthly_amount").over(wallet).cast("decimal(15,2)"))
            .select(*VOLUME_COLUMNS))
