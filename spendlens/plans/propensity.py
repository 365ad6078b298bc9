"""How likely a tenant's past customers are to come back within a month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.periods import shift_day_key
from spendlens.settings import DEFAULT_SETTINGS, Settings

CELL = ["merchant_user_id", "total", "recency"]


def _habits(day: int) -> dict[str, Column]:
    """Aggregates of a customer's visits before ``day``: the last one and their number."""
    before = F.col("par_dt") < day
    return {f"last_{day}": F.max(F.when(before, F.col("par_dt"))),
            f"total_{day}": F.count(F.when(before, 1))}


def _cell(day: int) -> Column:
    """The tenant with the habits on a doubling scale: some hundred groups a tenant, however many customers it has."""
    def date(key):
        return F.to_date(key.cast("string"), "yyyyMMdd")

    def doublings(n):
        return F.floor(F.log2(n + F.lit(1))).cast("int")
    return F.struct("merchant_user_id", doublings(F.col(f"total_{day}")).alias("total"),
                    doublings(F.datediff(date(F.lit(day)), date(F.col(f"last_{day}")))).alias("recency"))


def purchase_propensity(facts: DataFrame, stores: DataFrame, day: int, settings: Settings = DEFAULT_SETTINGS,
                        weight: float = 20.0) -> DataFrame:
    """Probability of a visit in the month from ``day`` on, per tenant and customer with a visit before it.

    A tenant's customers are grouped by how often and how recently they came.
    A group's score is the share of customers with such habits a month earlier
    who came within that month.  Small groups are drawn, as strongly as
    ``weight`` further customers would, towards the share of the tenant's
    customers who came as often, and that towards the share at all tenants.
    Without any history the score is a half.  Facts from ``day`` on are never read.

    ``stores`` holds the distinct (merchantid, merchant_user_id) of tenants'
    domestic stores.
    """
    earlier = shift_day_key(day, -1)
    seen = facts.where((F.col("par_dt") < day) & (F.col("country") == F.lit(settings.domestic_country))
                       & F.col("customer_id").isNotNull()).select("merchant_id", "customer_id", "par_dt")
    named = stores.where(F.col("merchant_user_id").isNotNull())
    habits = {**_habits(day), **_habits(earlier), "came": F.max((F.col("par_dt") >= earlier).cast("int"))}
    people = (seen.join(named, seen["merchant_id"] == named["merchantid"]).groupBy("merchant_user_id", "customer_id")
              .agg(*[value.alias(name) for name, value in habits.items()]))

    # Today's groups take part with no customers of their own, so that each gets a score.
    known = F.struct(_cell(earlier).alias("cell"), F.lit(1).alias("n"), F.col("came").alias("came"))
    asked = F.struct(_cell(day).alias("cell"), F.lit(0).alias("n"), F.lit(0).alias("came"))
    cells = (people.select(F.explode(F.array(F.when(F.col(f"last_{earlier}").isNotNull(), known), asked)).alias("g"))
             .where(F.col("g").isNotNull()).groupBy("g.cell").agg(F.sum("g.n").alias("n"), F.sum("g.came").alias("came"))
             .select("cell.*", "n", "came"))
    came, n = F.col("came"), F.col("n")
    at_all, at_tenant = Window.partitionBy("total"), Window.partitionBy("merchant_user_id", "total")
    often = (F.sum(came).over(at_all) + 1) / (F.sum(n).over(at_all) + 2)
    here = (F.sum(came).over(at_tenant) + weight * F.col("often")) / (F.sum(n).over(at_tenant) + weight)
    scores = (cells.withColumn("often", often).withColumn("here", here)
              .select(*CELL, ((came + weight * F.col("here")) / (n + weight)).alias("score")))
    placed = people.select("customer_id", _cell(day).alias("cell")).select("customer_id", "cell.*")
    return placed.join(scores, CELL).select("merchant_user_id", "customer_id", "score")
