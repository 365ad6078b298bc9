"""Shared intermediate datasets of one pipeline run.

A ``Pipeline`` binds the input tables under a folder to the settings and
builds the intermediate DataFrames (volumes, interests, segments, market and
tenant facts, rankings…) that several jobs read.  Each intermediate is built
once per pipeline object and, with ``materialize``, persisted (memory, spilling
to disk): the branches of one job and the jobs of one run read the stored
result instead of re-running its plan (the competition report would
otherwise scan the facts dozens of times).  Persisted blocks lost with an
executor are recomputed from lineage.  ``release()`` frees them; the refresh
writes each job's output as a table and hands the stored rows back with
``stored_now``, so later jobs neither plan nor run what led to them again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.periods import (DayRange, month_first_day, month_key, month_last_day, months_between_keys,
                                         shift_day_key, shift_month_key)
from spendlens.functions.columns import joined_labels
from spendlens.operators.joins import broadcast_checked
from spendlens.operators.slices import read_table
from spendlens.plans import profiles as prof
from spendlens.plans.volumes import sector_volumes
from spendlens.settings import DEFAULT_SETTINGS, Settings
from spendlens.sources.tables import Tables


class Pipeline:
    def __init__(self, spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS,
                 materialize: bool = False, tenant: str | None = None, history: str | None = None,
                 run: DayRange | None = None):
        """``tenant`` limits the tenant layer and the competitors to one tenant; market data is never limited.

        ``history`` is a folder of output tables that earlier runs wrote.  Monthly volumes, tenants' daily
        counts and yearly rankings found there are read instead of the card facts they were made from,
        except for the months of ``run``, which may have changed.
        """
        self.spark = spark
        self.root = root
        self.settings = settings
        self.tables = Tables(spark, root)
        self.materialize = materialize
        self.tenant = tenant
        self.history = history
        self.run_months = set(run.months()) if run else set()
        self._memo: dict[tuple, DataFrame] = {}
        self._written: set[str] = set()
        self._stored: dict[str, tuple[DataFrame | None, set[int]]] = {}

    def stored(self, name: str, partition_col: str) -> tuple[DataFrame | None, set[int]]:
        """A table in ``history`` and its partitions with rows; the months of this run only count once it wrote them."""
        if name not in self._stored:
            table = read_table(self.spark, f"{self.history}/{name}") if self.history else None
            values = set() if table is None else {r[0] for r in table.select(partition_col).distinct().collect()}
            self._stored[name] = table, values if name in self._written else values - self.run_months
        return self._stored[name]

    def stored_now(self, name: str, key: tuple, rows: DataFrame) -> None:
        """This run wrote the table ``name``: later jobs read its ``rows`` for the intermediate ``key``."""
        self._written.add(name)
        self._stored.pop(name, None)
        if key in self._memo:
            self._memo[key].unpersist()
        self._memo[key] = rows

    def by_month(self, name: str, first_month: int, last_month: int, build) -> DataFrame:
        """Rows of the months, from the stored table where it has them, else from ``build(first, last)``."""
        table, known = self.stored(name, "par_ym")
        known = known & set(months_between_keys(first_month, last_month))
        parts = [table.where(F.col("par_ym").isin(*known))] if known else []
        missing: list[list[int]] = []
        for m in months_between_keys(first_month, last_month):
            if m not in known:
                if missing and shift_month_key(missing[-1][-1], 1) == m:
                    missing[-1].append(m)
                else:
                    missing.append([m])
        parts += [build(span[0], span[-1]) for span in missing]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def _once(self, key: tuple, build, shared: bool = True) -> DataFrame:
        """What ``build`` returns, built once; ``shared`` says that several jobs read its rows before they are stored."""
        if key not in self._memo:
            df = build()
            self._memo[key] = df.persist(StorageLevel.MEMORY_AND_DISK) if self.materialize and shared else df
        return self._memo[key]

    def release(self) -> None:
        """Unpersist every intermediate this pipeline stored."""
        for df in self._memo.values():
            df.unpersist()
        self._memo.clear()

    # Dimensions -----------------------------------------------------------

    def small(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Broadcast a lookup when its size check passes; a named one is checked again only when its files or plan change."""
        key = (name, self.settings.broadcast_row_limit, df.semanticHash(), *df.inputFiles()) if name else None
        return broadcast_checked(df, self.settings.broadcast_row_limit, key)

    @property
    def geography(self) -> DataFrame:
        t = self.tables
        return self._once(("geography",), lambda: prof.cardholder_geography(t.cardholders, t.postal_codes))

    def _own(self, df: DataFrame) -> DataFrame:
        return df if self.tenant is None else df.where(F.col("merchant_user_id") == F.lit(self.tenant))

    def tenant_store_rows(self, domestic: bool) -> DataFrame:
        """Store rows of tenants (is_merchant_user true), optionally domestic only; rows kept as listed."""
        s = self.tables.merchant_stores.where(F.col("is_merchant_user") == F.lit(True))
        if domestic:
            s = s.where(F.col("country") == F.lit(self.settings.domestic_country))
        return self._own(s)

    def tenant_stores(self) -> DataFrame:
        """Distinct (merchantid, merchant_user_id) of stores that name a tenant."""
        return (self._own(self.tables.merchant_stores.where(F.col("merchant_user_id").isNotNull()))
                .select("merchantid", "merchant_user_id").distinct())

    def store_retailers(self) -> DataFrame:
        """(merchantid, retailer, brand) per distinct (merchantid, retailer_info_id) store row."""
        s = self.tables.merchant_stores.select("merchantid", "retailer_info_id").distinct()
        r = self.tables.retailer_info.select("uuid", "retailer", "brand")
        return s.join(r, s["retailer_info_id"] == r["uuid"], "left").select("merchantid", "retailer", "brand")

    # Volumes, interests, segments ------------------------------------------

    def volumes(self, first_month: int, last_month: int) -> DataFrame:
        t = self.tables

        def build(first: int, last: int) -> DataFrame:
            rng = DayRange(month_first_day(first), month_last_day(last))
            return sector_volumes(t.card_txns, t.merchant_stores, t.mcc_categories, rng, self.settings)
        known = self.stored("customer_sector_volumes", "par_ym")[1]
        return self._once(("volumes", first_month, last_month),
                          lambda: self.by_month("customer_sector_volumes", first_month, last_month, build),
                          shared=not known.issuperset(months_between_keys(first_month, last_month)))

    def lookback_volumes(self, months: list[int], lookback: int) -> DataFrame:
        return self.volumes(shift_month_key(min(months), -lookback), max(months))

    def interests(self, months: list[int]) -> DataFrame:
        """Interest rows of cardholders for the given report months."""
        key = ("interests", tuple(months))

        def build():
            vols = self.lookback_volumes(months, self.settings.interest_lookback_months)
            raw = prof.monthly_interests(vols, self.tables.mcc_categories,
                                         prof.month_list_frame(self.spark, months), self.settings)
            return prof.cardholder_interests(self.geography, raw)
        return self._once(key, build)

    def profiles(self, months: list[int]) -> DataFrame:
        return prof.customer_profiles(self.geography, self.interests(months), months)

    def segments(self, months: list[int]) -> DataFrame:
        key = ("segments", tuple(months))
        lookback = max(self.settings.spend_lookback_months, self.settings.channel_lookback_months)
        return self._once(key, lambda: prof.sector_segments(
            self.lookback_volumes(months, lookback), prof.month_list_frame(self.spark, months), self.settings))

    def months_of(self, rng: DayRange) -> list[int]:
        return months_between_keys(rng.first_month, rng.last_month)

    # Facts -------------------------------------------------------------------

    def facts(self, rng: DayRange | None = None, first_day: int | None = None) -> DataFrame:
        """card_txns rows of a closed range, or from ``first_day`` on."""
        f = self.tables.card_txns
        if rng is not None:
            return f.where(rng.contains(F.col("par_dt")))
        return f.where(F.col("par_dt") >= F.lit(first_day))

    def months_present(self, first_day: int) -> list[int]:
        """Month keys with facts from ``first_day`` on (a calendar-bounded list, at most a few hundred)."""
        rows = (self.facts(first_day=first_day)
                .select(F.floor(F.col("par_dt") / 100).cast("int").alias("m")).distinct().collect())
        return sorted(r["m"] for r in rows)

    def facts_months(self, rng: DayRange | None, first_day: int | None) -> tuple[DataFrame, list[int]]:
        if rng is not None:
            return self.facts(rng), self.months_of(rng)
        return self.facts(first_day=first_day), self.months_present(first_day)

    def interest_lists(self, months: list[int]) -> DataFrame:
        return (self.interests(months).groupBy("par_ym", "customer_id")
                .agg(joined_labels(F.col("shopping_interests")).alias("interest_list")))

    # Market layer --------------------------------------------------------------

    def market(self, rng: DayRange | None = None, first_day: int | None = None) -> DataFrame:
        from spendlens.plans.market import customer_side, market_transactions
        key = ("market", rng, first_day)

        def build():
            facts, months = self.facts_months(rng, first_day)
            if not months:
                months = [rng.first_month] if rng is not None else [first_day // 100]
            customers = customer_side(self.geography, self.interest_lists(months))
            return market_transactions(facts, customers, self.small(self.store_retailers(), "store_retailers"), self.settings)
        return self._once(key, build, shared=False)

    def market_interests(self, rng: DayRange | None = None, first_day: int | None = None) -> DataFrame:
        from spendlens.plans.market import market_interests, store_hyper_categories
        key = ("market_interests", rng, first_day)

        def build():
            facts, months = self.facts_months(rng, first_day)
            months = months or [first_day // 100]
            hcs = self.small(store_hyper_categories(self.tables.merchant_stores, self.tables.mcc_categories),
                             "store_hyper_categories")
            return market_interests(facts, self.interests(months), hcs, self.segments(months),
                                    self.small(self.store_retailers(), "store_retailers"), self.settings)
        return self._once(key, build, shared=False)

    def daily_activity(self, rng: DayRange) -> DataFrame:
        from spendlens.plans.activity import daily_activity
        first = shift_day_key(rng.start, -self.settings.activity_lookback_months)
        return self._once(("daily_activity", rng), lambda: daily_activity(
            self.tenant_counts(first // 100, rng.last_month), rng, self.settings), shared=False)

    def tenant_counts(self, first_month: int, last_month: int) -> DataFrame:
        """What each customer bought at a tenant on each day of whole months."""
        from spendlens.plans.activity import tenant_day_counts

        def build(first: int, last: int) -> DataFrame:
            counts = tenant_day_counts(self.tables.card_txns, self.small(self.tenant_stores(), "tenant_stores"),
                                       month_first_day(first), month_last_day(last))
            return counts.withColumn("par_ym", month_key(F.col("day")))
        return self._own(self.by_month("tenant_day_counts", first_month, last_month, build))

    # Tenant layer --------------------------------------------------------------

    def tenant_domestic_stores(self) -> DataFrame:
        """(merchantid, merchant_user_id, merchant_mcc) of domestic tenant store rows, as listed.

        A fact matches each listed store row, so a store listed twice counts twice.
        """
        return self.tenant_store_rows(domestic=True).select("merchantid", "merchant_user_id", "merchant_mcc")

    def domestic_tenant_store_ids(self) -> DataFrame:
        """Distinct (merchantid, merchant_user_id) of tenants' domestic stores."""
        return self.tenant_store_rows(domestic=True).select("merchantid", "merchant_user_id").distinct()

    def targets(self) -> DataFrame:
        from spendlens.plans.tenants import promotion_targets
        t = self.tables
        return promotion_targets(t.promotions, t.promotion_customers)

    def tenant_facts(self, rng: DayRange | None = None, first_day: int | None = None) -> DataFrame:
        from spendlens.plans.tenants import domestic_tenant_facts
        return domestic_tenant_facts(self.tables.card_txns, self.small(self.tenant_domestic_stores(), "tenant_domestic_stores"), rng,
                                     self.settings, first_day)

    def matches(self, rng: DayRange) -> DataFrame:
        from spendlens.plans.tenants import promotion_matches
        return self._once(("matches", rng), lambda: promotion_matches(self.tenant_facts(rng), self.targets()))

    def loyalty(self, rng: DayRange | None) -> DataFrame:
        from spendlens.plans.tenants import loyalty_rollup
        ids = self.tenant_store_rows(domestic=False).select("merchantid").distinct()
        return loyalty_rollup(self.tables.loyalty_txns, self.small(ids, "tenant_store_ids"), rng, self.settings)

    def tenant_transactions(self, rng: DayRange) -> DataFrame:
        from spendlens.plans.tenants import tenant_customer_side, tenant_transactions, with_promotions

        def build():
            customers = tenant_customer_side(self.geography, self.interest_lists(self.months_of(rng)),
                                             self.settings)
            promo = with_promotions(self.tenant_facts(rng), self.targets())
            return tenant_transactions(promo, customers, self.daily_activity(rng), self.loyalty(rng),
                                       self.settings)
        return self._once(("tenant_transactions", rng), build, shared=False)

    def tenant_visits(self, rng: DayRange | None = None, first_day: int | None = None) -> DataFrame:
        from spendlens.plans.market import store_hyper_categories
        stores = self.tenant_store_rows(domestic=True)
        hcs = store_hyper_categories(stores, self.tables.mcc_categories, "merchant_mcc")
        tf = self.tenant_facts(rng, first_day).select("merchant_id", "customer_id", "par_dt", "merchant_user_id")
        return (tf.distinct().join(self.small(hcs, "tenant_store_hyper_categories"), tf["merchant_id"] == hcs["merchantid"], "left")
                .drop("merchantid"))

    def tenant_interests(self, rng: DayRange) -> DataFrame:
        from spendlens.plans.tenants import tenant_interests
        months = self.months_of(rng)
        return self._once(("tenant_interests", rng), lambda: tenant_interests(
            self.tenant_visits(rng), self.targets(), self.interests(months), self.segments(months),
            self.settings), shared=False)

    # Competition -----------------------------------------------------------------

    def ranking(self, year: int, again: bool = False) -> DataFrame:
        """The year's ranking, as stored unless ``again``."""
        from spendlens.plans.competition import RANKING_COLUMNS, domestic_store_retailers, retailer_ranking
        t = self.tables

        def build() -> DataFrame:
            table, years = self.stored("mcc_top_competitors", "year")
            if year in years and not again:
                return table.where(F.col("year") == year).select(*RANKING_COLUMNS)
            stores = domestic_store_retailers(t.merchant_stores, t.retailer_info, t.mcc_categories, self.settings)
            return retailer_ranking(t.card_txns, stores, year, self.settings)
        return self._once(("ranking", year), build)

    def position_matches(self, year: int) -> DataFrame:
        from spendlens.plans.competition import market_position_matches
        t = self.tables
        return self._once(("position", year), lambda: market_position_matches(
            self.ranking(year), t.merchant_stores, t.retailer_info, self.settings))

    def competitor_selection(self, year: int) -> DataFrame:
        from spendlens.plans.competition import competitor_selection
        return self._once(("selection", year), lambda: competitor_selection(
            self._own(self.position_matches(year)), self.ranking(year), self._own(self.tables.merchant_competitors),
            self.settings))

    def competitor_stores(self, rng: DayRange, year: int) -> DataFrame:
        from spendlens.plans.competition import competitor_stores
        t = self.tables
        return self._once(("comp_stores", rng, year), lambda: competitor_stores(
            self.competitor_selection(year), t.merchant_stores, t.retailer_info, t.card_txns, rng, self.settings))

    def competition_statistics(self, rng: DayRange, year: int) -> DataFrame:
        from spendlens.plans.competition import competition_statistics, competitor_groups
        from spendlens.plans.market import customer_side, store_hyper_categories
        t, months = self.tables, self.months_of(rng)
        groups = competitor_groups(self.competitor_stores(rng, year),
                                   store_hyper_categories(t.merchant_stores, t.mcc_categories), self.store_retailers())
        return competition_statistics(self.facts(rng), customer_side(self.geography, self.interest_lists(months)),
                                      self.segments(months), groups, t.merchant_stores, self.settings)

    # Narrow forms used by the activity snapshot ----------------------------------

    def market_activity_facts(self, first_day: int) -> DataFrame:
        """(merchant_id, customer_id, number_of_transactions) of the market facts from ``first_day`` on.

        Rows repeat exactly as in ``market`` (once per demographic row of the
        customer and per store-retailer row), without computing interests.
        """
        from spendlens.plans.profiles import DEMOGRAPHIC_COLUMNS
        f = self.facts(first_day=first_day).select("merchant_id", "customer_id", "number_of_transactions")
        demo = (self.geography.select("customer_id", *DEMOGRAPHIC_COLUMNS).distinct()
                .select(F.col("customer_id").alias("_cust")))
        stores = self.small(self.store_retailers(), "store_retailers").select(F.col("merchantid").alias("_store"))
        return (f.join(demo, f["customer_id"] == demo["_cust"], "left")
                .join(stores, f["merchant_id"] == stores["_store"], "left")
                .select("merchant_id", "customer_id", "number_of_transactions"))

    def customer_interest_pairs(self, first_day: int) -> DataFrame:
        """Distinct (customer_id, shopping_interests) of market visits from ``first_day`` on."""
        from spendlens.functions.columns import or_default
        from spendlens.functions.periods import month_key
        months = self.months_present(first_day) or [first_day // 100]
        visits = (self.facts(first_day=first_day)
                  .select("customer_id", month_key(F.col("par_dt")).alias("par_ym")).distinct())
        own = self.interests(months).select("par_ym", "customer_id", F.col("shopping_interests").alias("_i"))
        return (visits.join(own, ["par_ym", "customer_id"], "left")
                .select("customer_id", or_default(F.col("_i"), self.settings.no_interest_label)
                        .alias("shopping_interests"))
                .distinct())
