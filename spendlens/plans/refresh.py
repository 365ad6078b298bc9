"""Daily load, backfill and one-tenant reruns that write every job's slice in dependency order.

``refresh`` recomputes the slices a run range affects and writes them into
the output tables under ``out_root`` with ``replace_slice`` (day, month or
year slices, optionally one tenant) or ``overwrite_table`` (snapshots):

1. monthly volumes, tenants' daily counts and the retailer ranking for the
   previous year (shared; all-tenant runs only);
2. profiles and segments (shared; all-tenant runs only) and tenant activity;
3. market facts and market interests (shared; all-tenant runs only), tenant
   interests and tenant transactions;
4. the statistics report ('analytics' and 'competition' rows) and converters;
5. snapshots (reach, audience, lookups, activity snapshot, campaign list),
   only when ``snapshots`` is set, so a backfill leaves them alone.

The tables of one step don't read each other and are written side by side, since
the many short stages of a single slice leave most of a cluster idle.

A one-tenant run reads only that tenant's stores, rewrites only its rows of the
tenant tables and leaves the shared tables as they are.  Every table is written
in files clustered on its keys (``OUTPUT_TABLES``).

Card facts are read only for the months of the run.  Earlier months come from the volumes
and the tenants' daily counts that earlier runs stored, and last year's ranking from its
table; what is missing there is computed from the facts.  Facts that arrive late for a past
month therefore count once that month is refreshed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.periods import DayRange, months_between_keys, shift_month_key
from spendlens.operators.slices import overwrite_table, replace_slice
from spendlens.pipeline import Pipeline
from spendlens.settings import DEFAULT_SETTINGS, Settings
from spendlens.sources.schemas import OUTPUT_TABLES


def _tenant_scope(tenant: str | None) -> Column:
    return F.lit(True) if tenant is None else (F.col("merchant_user_id") == F.lit(tenant))


def _only(df: DataFrame, tenant: str | None) -> DataFrame:
    return df if tenant is None else df.where(F.col("merchant_user_id") == F.lit(tenant))


def write_together(spark: SparkSession, writes: dict[str, list[Callable[[], object]]]) -> None:
    """Run the writes of several tables side by side; those of one table follow each other.

    All of them end before this returns, also when one fails; its error is then raised.
    """
    def write_table(parts: list[Callable[[], object]]) -> None:
        for write in parts:
            write()
    if writes:
        with ThreadPoolExecutor(len(writes)) as pool:
            running = [pool.submit(inheritable_thread_target(spark)(write_table), parts) for parts in writes.values()]
        for done in running:
            done.result()


def refresh(spark: SparkSession, root: str, out_root: str, start: int | None, end: int,
            tenant: str | None = None, analytical: bool = True, insights: bool = True,
            snapshots: bool = False, as_of: dt.datetime | None = None,
            settings: Settings = DEFAULT_SETTINGS, only: set[str] | None = None) -> dict[str, str]:
    """Recompute and write the slices of ``start``..``end``, of all tables or ``only`` some; returns table name -> path."""
    from spendlens.jobs import activity_snapshot, contactable_customers
    from spendlens.plans.competition import market_position
    from spendlens.plans.lookups import category_hierarchy, filter_catalog, loyalty_store_flags
    from spendlens.plans.promotions import promotion_audience, promotion_converters, promotion_reach
    from spendlens.plans.tenants import tenant_statistics

    # What one run reads several times but doesn't store as such (interests, rankings of tenants, ...) the
    # pipeline keeps persisted until the run ends.
    rng = DayRange.of(start, end)
    days, months, year = rng.days(), rng.months(), rng.end // 10000 - 1
    out = out_root.rstrip("/")
    p = Pipeline(spark, root, settings, materialize=True, tenant=tenant, history=out, run=rng)
    t = p.tables
    paths: dict[str, str] = {}

    step: dict[str, list[Callable[[], object]]] = {}

    def put(name: str, rows: Callable[[], DataFrame], part: str, values: list, scope: Column = F.lit(True),
            key: tuple | None = None) -> None:
        """Write a slice at the end of the step; later steps then read it for the intermediate ``key``."""
        if only is not None and name not in only:
            return
        new, paths[name] = rows(), f"{out}/{name}"

        def write() -> None:
            stored = replace_slice(new, paths[name], part, values, scope, OUTPUT_TABLES[name][1])
            if key:
                p.stored_now(name, key, stored.where(scope).select(*new.columns))
        step.setdefault(name, []).append(write)

    def whole(name: str, df: DataFrame) -> None:
        paths[name] = f"{out}/{name}"
        step.setdefault(name, []).append(partial(overwrite_table, df, paths[name], OUTPUT_TABLES[name][1]))

    def end_step() -> None:
        write_together(spark, step)
        step.clear()

    try:
        day_scope = F.col("par_dt").isin(*days)
        scope = day_scope & _tenant_scope(tenant)
        if analytical:
            shared = tenant is None
            if shared:
                put("customer_sector_volumes", lambda: p.volumes(rng.first_month, rng.last_month), "par_ym", months,
                    key=("volumes", rng.first_month, rng.last_month))
                put("tenant_day_counts", lambda: p.tenant_counts(rng.first_month, rng.last_month), "par_ym", months,
                    key=("tenant_counts", rng))
                new_year = rng.start % 10000 == 101
                if new_year or year not in p.stored("mcc_top_competitors", "year")[1]:
                    put("mcc_top_competitors", lambda: p.ranking(year, again=new_year), "year", [year], key=("ranking", year))
                end_step()
                put("cards_customer_characteristics", lambda: p.profiles(months), "par_ym", months)
                put("customer_sector_characteristics", lambda: p.segments(months), "par_ym", months, key=("segments", tuple(months)))
            put("customer_activity_insights", lambda: p.daily_activity(rng), "par_dt", days, scope, key=("daily_activity", rng))
            end_step()
            if shared:
                put("merchant_all_statistics", lambda: p.market(rng), "par_dt", days)
                put("merchant_all_statistics_interests", lambda: p.market_interests(rng), "par_dt", days)
            put("merchant_insights_customer_interests", lambda: p.tenant_interests(rng), "par_dt", days, scope,
                key=("tenant_interests", rng))
            put("merchant_insights_customer", lambda: p.tenant_transactions(rng), "par_dt", days, scope, key=("tenant_transactions", rng))
            end_step()
        if insights:
            def statistics() -> DataFrame:
                analytics = tenant_statistics(p.tenant_transactions(rng), p.tenant_interests(rng))
                return analytics.unionByName(p.competition_statistics(rng, year))
            put("statistics_raw", statistics, "par_dt", days, scope & F.col("statistics_type").isin("analytics", "competition"))
            put("analytics_conversion_rate", lambda: promotion_converters(p.matches(rng)), "par_dt", days, scope)
            end_step()
        if snapshots:
            audience = _only(promotion_audience(t.promotions, t.promotion_customers), tenant)
            put("analytics_conversion_rate", lambda: audience, "par_dt", [-1], _tenant_scope(tenant))
            if tenant is None:
                whole("analytics_total_reach", promotion_reach(t.promotions, t.promotion_customers))
                whole("mcc_hierarchy", category_hierarchy(t.mcc_categories))
                whole("merchant_filters", filter_catalog(t.postal_codes, t.portal_stores, t.promotions,
                                                         t.mcc_categories, as_of or dt.datetime.now(), settings))
                whole("mid_details", loyalty_store_flags(t.loyalty_merchants))
                whole("customer_activity", activity_snapshot(spark, root, rng.start, settings))
                whole("customer_data", contactable_customers(spark, root, rng.last_month, rng.start, settings))
                whole("market_position", market_position(p.position_matches(year)))
            end_step()
    finally:
        p.release()
    return paths


def store_history(spark: SparkSession, root: str, out_root: str, before_month: int,
                  settings: Settings = DEFAULT_SETTINGS) -> dict[str, str]:
    """Store what refreshing ``before_month`` and later months needs of earlier card facts, which may then be archived.

    These are the monthly volumes and tenants' daily counts of the months that its lookbacks
    cover.  Each later refresh adds its own months.  (The yearly ranking needs last year's
    facts once, when it is first made.)
    """
    p = Pipeline(spark, root, settings)
    out, last = out_root.rstrip("/"), shift_month_key(before_month, -1)
    needed = {"customer_sector_volumes": (p.volumes, max(settings.interest_lookback_months, settings.spend_lookback_months, settings.channel_lookback_months)),
              "tenant_day_counts": (p.tenant_counts, settings.activity_lookback_months)}
    writes = {}
    for name, (rows, lookback) in needed.items():
        first = shift_month_key(before_month, -lookback)
        writes[name] = [partial(replace_slice, rows(first, last), f"{out}/{name}", "par_ym", months_between_keys(first, last), F.lit(True),
                                OUTPUT_TABLES[name][1])]
    write_together(spark, writes)
    return {name: f"{out}/{name}" for name in needed}


def backfill(spark: SparkSession, root: str, out_root: str, first_month: int, last_month: int,
             settings: Settings = DEFAULT_SETTINGS) -> dict[str, str]:
    """First load or backfill of whole months, oldest first.

    What the first month needs of earlier facts is stored before it; every later month then
    reads the volumes and daily counts that the months before it stored.
    """
    paths = store_history(spark, root, out_root, first_month, settings)
    for m in months_between_keys(first_month, last_month):
        rng = DayRange.of(m * 100 + 1, m * 100 + 31)
        paths.update(refresh(spark, root, out_root, rng.start, rng.end, settings=settings))
    return paths


def table_summary(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(table, rows) of each written table, counted by Spark over the stored files."""
    frames = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
              for name, path in sorted(paths.items())]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
