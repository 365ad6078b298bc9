"""Job entry points: each takes a SparkSession and the folder of input tables.

These functions bind the DataFrame jobs of ``spendlens.plans`` to the tables
stored under ``root`` for one run (a day range, a report month or a year) and
return the result as a lazy DataFrame.  Writing results into the output
tables is done by ``spendlens.plans.refresh``.

Defaults describe a June 2024 run: days 2024-06-01..2024-06-30, report month
2024-06, ranking year 2023.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.functions.periods import DayRange
from spendlens.pipeline import Pipeline
from spendlens.settings import DEFAULT_SETTINGS, Settings

RUN_START = 20240601
RUN_END = 20240630
REPORT_MONTH = 202406


def _pipe(spark: SparkSession, root: str, settings: Settings) -> Pipeline:
    return Pipeline(spark, root, settings)


def sector_volumes(spark: SparkSession, root: str, start: int = RUN_START, end: int = RUN_END,
                   settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly customer volumes for the whole months of the run range."""
    p = _pipe(spark, root, settings)
    rng = DayRange.of(start, end)
    return p.volumes(rng.first_month, rng.last_month)


def month_to_date_volumes(spark: SparkSession, root: str, day: int = 20240615,
                          settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Customer volumes from the first of the month up to ``day``."""
    from spendlens.plans.volumes import sector_volumes as volumes
    t = _pipe(spark, root, settings).tables
    rng = DayRange.of(day // 100 * 100 + 1, day)
    return volumes(t.card_txns, t.merchant_stores, t.mcc_categories, rng, settings)


def customer_profiles(spark: SparkSession, root: str, month: int = REPORT_MONTH,
                      settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly customer snapshot with geography and shopping interests."""
    return _pipe(spark, root, settings).profiles([month])


def sector_segments(spark: SparkSession, root: str, month: int = REPORT_MONTH,
                    settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """High-spender and channel labels per customer and hyper-category for one month."""
    return _pipe(spark, root, settings).segments([month])


def _range(start: int, end: int) -> DayRange:
    return DayRange.of(start, end)


def market_transactions(spark: SparkSession, root: str, start: int = RUN_START, end: int = RUN_END,
                        settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every card fact of the range with demographics, interests, retailer and brand."""
    return _pipe(spark, root, settings).market(_range(start, end))


def market_interests(spark: SparkSession, root: str, start: int = RUN_START, end: int = RUN_END,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct store-customer-day visits with interests and segment labels."""
    return _pipe(spark, root, settings).market_interests(_range(start, end))


def daily_activity(spark: SparkSession, root: str, start: int = RUN_START, end: int = RUN_END,
                   settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per day, tenant and recent customer: frequent or less frequent over the trailing six months."""
    return _pipe(spark, root, settings).daily_activity(_range(start, end))


def activity_snapshot(spark: SparkSession, root: str, start: int = RUN_START,
                      settings: Settings = DEFAULT_SETTINGS, customers: DataFrame | None = None) -> DataFrame:
    """Current activity label per tenant and customer, plus prospective customers of loyalty tenants.

    With ``customers`` (customer_id), only their rows; labels still compare them with everyone.
    """
    from spendlens.functions.periods import shift_day_key
    from spendlens.plans.activity import loyalty_tenant_sectors, prospects, tenant_activity
    p = _pipe(spark, root, settings)
    t = p.tables
    active = tenant_activity(p.market_activity_facts(shift_day_key(start, -settings.activity_lookback_months)),
                             p.tenant_store_rows(domestic=False))
    since = shift_day_key(start, -settings.prospect_lookback_months)
    interests = p.customer_interest_pairs(since)
    if customers is not None:
        active = active.join(customers, "customer_id", "left_semi").select(*active.columns)
        interests = interests.join(customers, "customer_id", "left_semi")
    visited = p.tenant_visits(first_day=since).select("merchant_user_id", "customer_id").distinct()
    sectors = loyalty_tenant_sectors(t.merchant_stores, t.mcc_categories, settings)
    return active.unionByName(prospects(sectors, interests, visited))


def contactable_customers(spark: SparkSession, root: str, month: int = REPORT_MONTH, start: int = RUN_START,
                          settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Campaign list of reachable loyalty members with activity and segment labels."""
    from pyspark.sql import functions as F
    from spendlens.plans.activity import contactable_customers as contactable, reachable
    from spendlens.plans.market import store_hyper_categories
    p = _pipe(spark, root, settings)
    t = p.tables
    hcs = (store_hyper_categories(p.tenant_store_rows(domestic=False), t.mcc_categories)
           .select(F.col("store_hyper_category").alias("hyper_category")).where("hyper_category is not null")
           .distinct())
    members = reachable(t.cardholders, settings).select("customer_id").distinct()
    snapshot = activity_snapshot(spark, root, start, settings, members)
    return contactable(snapshot, p.segments([month]), p.profiles([month]), hcs, settings)


def retailer_ranking(spark: SparkSession, root: str, year: int = RUN_END // 10000 - 1,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Yearly domestic turnover and rank of each retailer within its MCC."""
    return _pipe(spark, root, settings).ranking(year)


def tenant_transactions(spark: SparkSession, root: str, start: int = RUN_START, end: int = RUN_END,
                        settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Domestic facts at tenants' stores with demographics, activity, rewards and running promotions."""
    return _pipe(spark, root, settings).tenant_transactions(_range(start, end))


def tenant_interests(spark: SparkSession, root: str, start: int = RUN_START, end: int = RUN_END,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct tenant visits with promotion, interest and segment labels."""
    return _pipe(spark, root, settings).tenant_interests(_range(start, end))


def tenant_statistics(spark: SparkSession, root: str, start: int = RUN_START, end: int = RUN_END,
                      settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The tenant dashboard's 'analytics' rows in the statistics layout."""
    from spendlens.plans.tenants import tenant_statistics as stats
    p = _pipe(spark, root, settings)
    rng = _range(start, end)
    return stats(p.tenant_transactions(rng), p.tenant_interests(rng))


def market_position(spark: SparkSession, root: str, year: int = RUN_END // 10000 - 1,
                    settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each tenant's band (top ten, last, other) within its MCC ranking."""
    from spendlens.plans.competition import market_position as position
    return position(_pipe(spark, root, settings).position_matches(year))


def competitor_selection(spark: SparkSession, root: str, year: int = RUN_END // 10000 - 1,
                         settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Competitor retailers per tenant with the list size."""
    return _pipe(spark, root, settings).competitor_selection(year)


def competitor_stores(spark: SparkSession, root: str, start: int = RUN_START, end: int = RUN_END,
                      settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Stores of each tenant's competitors with domestic sales in the range."""
    rng = _range(start, end)
    return _pipe(spark, root, settings).competitor_stores(rng, rng.end // 10000 - 1)


def competition_statistics(spark: SparkSession, root: str, start: int = RUN_START, end: int = RUN_END,
                           settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The competitor benchmark's 'competition' rows in the statistics layout."""
    rng = _range(start, end)
    return _pipe(spark, root, settings).competition_statistics(rng, rng.end // 10000 - 1)


def promotion_matches(spark: SparkSession, root: str, start: int = RUN_START, end: int = RUN_END,
                      settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each domestic tenant purchase with every running promotion of the tenant targeting the buyer."""
    return _pipe(spark, root, settings).matches(_range(start, end))


def promotion_converters(spark: SparkSession, root: str, start: int = RUN_START, end: int = RUN_END,
                         settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Customers who bought from a tenant while targeted by one of its running promotions."""
    from spendlens.plans.promotions import promotion_converters as converters
    return converters(_pipe(spark, root, settings).matches(_range(start, end)))


def promotion_audience(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct targeted customers of each promotion."""
    from spendlens.plans.promotions import promotion_audience as audience
    t = _pipe(spark, root, settings).tables
    return audience(t.promotions, t.promotion_customers)


def promotion_reach(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Tenant, customer and promotion of every promotion target row."""
    from spendlens.plans.promotions import promotion_reach as reach
    t = _pipe(spark, root, settings).tables
    return reach(t.promotions, t.promotion_customers)


def promotion_conversion_rate(spark: SparkSession, root: str, start: int = RUN_START, end: int = RUN_END,
                              settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Targeted customers, converted customers and the conversion rate per promotion."""
    from spendlens.plans.promotions import promotion_conversion_rate as rate
    return rate(promotion_audience(spark, root, settings), promotion_converters(spark, root, start, end, settings))


def promotion_uplift(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Targeted customers' spend during each promotion against the same number of days before it."""
    from pyspark.sql import functions as F
    from spendlens.plans.promotions import promotion_uplift as uplift
    p = _pipe(spark, root, settings)
    stores = p.tenant_store_rows(domestic=True).select("merchantid", "merchant_user_id")
    facts = p.tables.card_txns.where(F.col("country") == F.lit(settings.domestic_country))
    facts = facts.join(p.small(stores, "domestic_tenant_store_rows"), facts["merchant_id"] == stores["merchantid"])
    return uplift(p.tables.promotions, p.tables.promotion_customers, facts)


def promotion_overlap(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Pairs of a tenant's concurrent promotions with the customers they both target."""
    from spendlens.plans.promotions import promotion_overlap as overlap
    t = _pipe(spark, root, settings).tables
    return overlap(t.promotions, t.promotion_customers)


def loyalty_rollup(spark: SparkSession, root: str, start: int = RUN_START, end: int = RUN_END,
                   settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily loyalty points and amounts per tenant store, customer and card type."""
    return _pipe(spark, root, settings).loyalty(_range(start, end))


def category_hierarchy(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Three-level MCC tree as id, display name and parent rows."""
    from spendlens.plans.lookups import category_hierarchy as hierarchy
    return hierarchy(_pipe(spark, root, settings).tables.mcc_categories)


def filter_catalog(spark: SparkSession, root: str, as_of=None, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Dashboard filter values (locations, stores, promotions, interests) stamped with ``as_of``."""
    import datetime as dt
    from spendlens.plans.lookups import filter_catalog as catalog
    t = _pipe(spark, root, settings).tables
    as_of = as_of or dt.datetime(2024, 7, 1)
    return catalog(t.postal_codes, t.portal_stores, t.promotions, t.mcc_categories, as_of, settings)


def loyalty_store_flags(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Loyalty-programme stores with a flag for those still in the programme."""
    from spendlens.plans.lookups import loyalty_store_flags as flags
    return flags(_pipe(spark, root, settings).tables.loyalty_merchants)


def _tenant_stores(p: Pipeline) -> DataFrame:
    return p.small(p.tenant_stores(), "tenant_stores")


def _months(first: int, last: int) -> DayRange:
    from spendlens.functions.periods import month_first_day, month_last_day
    return DayRange(month_first_day(first), month_last_day(last))


def share_of_wallet(spark: SparkSession, root: str, month: int = REPORT_MONTH,
                    settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each tenant's share of its customers' monthly card spend."""
    from spendlens.plans.reports import share_of_wallet as sow
    p = _pipe(spark, root, settings)
    return sow(p.facts(_months(month, month)), _tenant_stores(p))


def retailer_market_share(spark: SparkSession, root: str, first_month: int = 202401, last_month: int = REPORT_MONTH,
                          settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly domestic turnover share of each retailer within each MCC."""
    from spendlens.plans.competition import domestic_store_retailers
    from spendlens.plans.reports import retailer_market_share as share
    p = _pipe(spark, root, settings)
    t = p.tables
    stores = p.small(domestic_store_retailers(t.merchant_stores, t.retailer_info, t.mcc_categories, settings),
                     "domestic_store_retailers")
    return share(p.facts(_months(first_month, last_month)), stores)


def _own_and_competitor_facts(p: Pipeline, rng: DayRange):
    from pyspark.sql import functions as F
    dom = p.facts(rng).where(F.col("country") == F.lit(p.settings.domestic_country))
    stores = _tenant_stores(p)
    own = dom.join(stores, dom["merchant_id"] == stores["merchantid"])
    cs = p.small(p.competitor_stores(rng, rng.end // 10000 - 1), f"competitor_stores_{rng.start}_{rng.end}")
    comp = dom.join(cs, dom["merchant_id"] == cs["comp_merchant_id"])
    with_comp = p.competitor_selection(rng.end // 10000 - 1).select("merchant_user_id").distinct()
    return own, comp, with_comp


def tenant_vs_competitors(spark: SparkSession, root: str, start: int = RUN_START, end: int = RUN_END,
                          settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily domestic sales of each tenant next to its competitor stores' sales."""
    from spendlens.plans.reports import tenant_vs_competitors as vs
    own, comp, with_comp = _own_and_competitor_facts(_pipe(spark, root, settings), _range(start, end))
    return vs(own, comp, with_comp)


def customer_overlap(spark: SparkSession, root: str, start: int = RUN_START, end: int = RUN_END,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per tenant: own customers also buying at its competitors' stores."""
    from spendlens.plans.reports import customer_overlap as overlap
    own, comp, with_comp = _own_and_competitor_facts(_pipe(spark, root, settings), _range(start, end))
    return overlap(own, comp, with_comp)


def location_spend_rollup(spark: SparkSession, root: str, month: int = REPORT_MONTH,
                          settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly spend by home region, regional unit and municipality with subtotals."""
    from spendlens.plans.reports import location_spend_rollup as rollup
    return rollup(_pipe(spark, root, settings).market(_months(month, month)))


def channel_mix_by_sector(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly online versus in-store transactions and spend per hyper-category (all months)."""
    from spendlens.plans.reports import channel_mix_by_sector as mix
    from spendlens.plans.volumes import sector_volumes as volumes
    t = _pipe(spark, root, settings).tables
    return mix(volumes(t.card_txns, t.merchant_stores, t.mcc_categories, None, settings))


def late_days(spark: SparkSession, root: str, watermark=None, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Past days that received rows since the last run started, for recomputation."""
    import datetime as dt
    from spendlens.plans.reports import late_days as late
    return late(_pipe(spark, root, settings).tables.card_txns, watermark or dt.datetime(2024, 6, 1))


def cross_border_spend(spark: SparkSession, root: str, first_month: int = 202401, last_month: int = REPORT_MONTH,
                       settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly domestic, foreign and unknown-country spend per customer."""
    from spendlens.plans.reports import cross_border_spend as cbs
    return cbs(_pipe(spark, root, settings).facts(_months(first_month, last_month)), settings)


def new_customers_per_tenant(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per tenant and month: buyers, first-time buyers and returning buyers (whole history)."""
    from spendlens.plans.reports import new_customers_per_tenant as new
    p = _pipe(spark, root, settings)
    return new(p.tables.card_txns, _tenant_stores(p))


def interest_audience_size(spark: SparkSession, root: str, month: int = REPORT_MONTH,
                           settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Audience per shopping interest and home region, for planning promotions."""
    from spendlens.plans.reports import interest_audience_size as audience
    return audience(_pipe(spark, root, settings).profiles([month]), settings)


def tenant_demographics(spark: SparkSession, root: str, month: int = REPORT_MONTH,
                        settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per tenant: customers, transactions and spend by age band and gender for one month."""
    from spendlens.plans.reports import tenant_demographics as demo
    p = _pipe(spark, root, settings)
    return demo(p.tenant_facts(_months(month, month)), p.tables.cardholders)


def payment_mix(spark: SparkSession, root: str, first_month: int = 202401, last_month: int = REPORT_MONTH,
                settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per tenant and month: transactions and spend by payment type and channel."""
    from spendlens.plans.reports import payment_mix as mix
    p = _pipe(spark, root, settings)
    return mix(p.facts(_months(first_month, last_month)), _tenant_stores(p))


def loyalty_redemption_rate(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per tenant and month: loyalty points collected and redeemed and the redemption ratio."""
    from spendlens.plans.reports import loyalty_redemption_rate as rate
    p = _pipe(spark, root, settings)
    return rate(p.tables.loyalty_txns, _tenant_stores(p))


def store_daily_sales(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily transactions, spend, buyers and online transactions per store (all days)."""
    from spendlens.plans.reports import store_daily_sales as sales
    return sales(_pipe(spark, root, settings).tables.card_txns)


def duplicate_deliveries(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per day: card fact rows delivered more than once."""
    from spendlens.plans.reports import duplicate_deliveries as dups
    return dups(_pipe(spark, root, settings).tables.card_txns)


def reference_gaps(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per day: facts referencing unknown customers, stores or MCCs."""
    from spendlens.plans.reports import reference_gaps as gaps
    t = _pipe(spark, root, settings).tables
    return gaps(t.card_txns, t.cardholders, t.merchant_stores, t.mcc_categories)


def tenant_daily_kpis(spark: SparkSession, root: str, start: int = RUN_START, end: int = RUN_END,
                      settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Headline daily figures per tenant, including buyers targeted by a running promotion."""
    from pyspark.sql import functions as F
    from spendlens.plans.reports import tenant_daily_kpis as kpis
    p = _pipe(spark, root, settings)
    rng = _range(start, end)
    stores = p.small(p.domestic_tenant_store_ids(), "domestic_tenant_store_ids")
    dom = p.facts(rng).where(F.col("country") == F.lit(settings.domestic_country))
    facts = dom.join(stores, dom["merchant_id"] == stores["merchantid"])
    return kpis(facts, p.matches(rng))


def activity_mix(spark: SparkSession, root: str, start: int = RUN_START, end: int = RUN_END,
                 settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per tenant and day: frequent and less frequent recent customers."""
    from spendlens.plans.reports import activity_mix as mix
    return mix(_pipe(spark, root, settings).daily_activity(_range(start, end)))


def segment_mix(spark: SparkSession, root: str, first_month: int = 202401, last_month: int = REPORT_MONTH,
                settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per month and hyper-category: high spenders, digital and in-store consumers."""
    from spendlens.functions.periods import months_between_keys
    from spendlens.plans.reports import segment_mix as mix
    return mix(_pipe(spark, root, settings).segments(months_between_keys(first_month, last_month)))


def tenant_interest_mix(spark: SparkSession, root: str, start: int = RUN_START, end: int = RUN_END,
                        settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per tenant and interest: domestic customers holding it and their share."""
    from spendlens.plans.reports import tenant_interest_mix as mix
    return mix(_pipe(spark, root, settings).tenant_interests(_range(start, end)))


def approx_store_reach(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Approximate distinct buyers per store and month."""
    from spendlens.plans.approx import approx_store_reach as reach
    return reach(_pipe(spark, root, settings).tables.card_txns)


def approx_tenant_reach(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Approximate distinct domestic customers per tenant and month."""
    from spendlens.plans.approx import approx_tenant_reach as reach
    return reach(_pipe(spark, root, settings).tenant_facts(first_day=0))


def approx_high_spenders(spark: SparkSession, root: str, month: int = REPORT_MONTH,
                         settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """High-spender labels from an approximate 80th percentile of customer spend."""
    from spendlens.plans.approx import approx_high_spenders as high
    from spendlens.plans.profiles import lookback_spend, month_list_frame
    p = _pipe(spark, root, settings)
    vols = p.lookback_volumes([month], settings.spend_lookback_months)
    return high(lookback_spend(vols, month_list_frame(spark, [month]), settings),
                settings.high_spender_percent_rank)


def approx_spend_quantiles(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Median and 90th percentile of monthly customer spend per hyper-category (all months)."""
    from spendlens.plans.approx import approx_spend_quantiles as quantiles
    from spendlens.plans.volumes import sector_volumes as volumes
    t = _pipe(spark, root, settings).tables
    return quantiles(volumes(t.card_txns, t.merchant_stores, t.mcc_categories, None, settings))


def purchase_propensity(spark: SparkSession, root: str, day: int = RUN_START,
                        settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """How likely each past customer of a tenant is to buy there in the month from ``day`` on."""
    from spendlens.plans.propensity import purchase_propensity as propensity
    p = _pipe(spark, root, settings)
    stores = p.small(p.domestic_tenant_store_ids(), "domestic_tenant_store_ids")
    return propensity(p.tables.card_txns, stores, day, settings)


# Document and conversation tables ---------------------------------------------

ASSISTANT_SYSTEM = "You are a helpful assistant."


def attach_context(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every document with the shared context built from the reference files."""
    from spendlens.corpus.documents import attach_context as attach, benchmark_references, documents_from_table
    t = _pipe(spark, root, settings).tables
    return attach(documents_from_table(t.documents), benchmark_references(t.benchmark))


def render_prompts(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """System and user messages of the design-note prompt for every document."""
    from spendlens.corpus.generation import render_prompts as render
    from spendlens.corpus.notes import DESIGN_SYSTEM, DESIGN_USER
    return render(attach_context(spark, root, settings), DESIGN_SYSTEM, DESIGN_USER, ["directory", "filename"])


def bundle_documents(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per folder: file count and all its documents as one text bundle."""
    from spendlens.corpus.documents import bundle_documents as bundle, documents_from_table
    return bundle(documents_from_table(_pipe(spark, root, settings).tables.documents))


def conversation_history(spark: SparkSession, root: str, system: str | None = ASSISTANT_SYSTEM,
                         settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Ordered message list per conversation, system message first."""
    from spendlens.corpus.conversations import conversation_history as history
    return history(_pipe(spark, root, settings).tables.conversations, system)


# Refresh runs --------------------------------------------------------------------

def _out_root(spark: SparkSession, out_root: str | None, label: str) -> str:
    from spendlens.operators.slices import new_scratch_path
    return out_root or new_scratch_path(spark, label)


def daily_refresh(spark: SparkSession, root: str, out_root: str | None = None, start: int = RUN_START,
                  end: int = RUN_END, snapshots: bool = True, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Recompute every analytical and insights slice of the range into ``out_root``; returns (table, rows)."""
    import datetime as dt
    from spendlens.plans.refresh import refresh, table_summary
    paths = refresh(spark, root, _out_root(spark, out_root, "refresh"), start, end, snapshots=snapshots,
                    as_of=dt.datetime(2024, 7, 1), settings=settings)
    return table_summary(spark, paths)


def tenant_refresh(spark: SparkSession, root: str, out_root: str | None = None, tenant: str = "T00001",
                   start: int = RUN_START, end: int = RUN_END, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rerun the insights layer for one tenant; other tenants' rows and shared tables are not touched."""
    from spendlens.plans.refresh import refresh, table_summary
    paths = refresh(spark, root, _out_root(spark, out_root, "tenant-refresh"), start, end, tenant=tenant,
                    settings=settings)
    return table_summary(spark, paths)


def layout_audit(spark: SparkSession, root: str, out_root: str | None = None, files: int = 64,
                 settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Cluster the card facts on store and customer alike; returns how many files a filter on either must read."""
    from spendlens.operators.slices import cluster_table, files_to_read, read_table
    path, keys = f"{_out_root(spark, out_root, 'clustered')}/card_txns", ["merchant_id", "customer_id"]
    cluster_table(_pipe(spark, root, settings).tables.card_txns, path, keys, files)
    return files_to_read(read_table(spark, path), keys)


def history_backfill(spark: SparkSession, root: str, out_root: str | None = None, first_month: int = 202405,
                     last_month: int = REPORT_MONTH, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """First load of several months, oldest first; returns (table, rows) of the written tables."""
    from spendlens.plans.refresh import backfill, table_summary
    paths = backfill(spark, root, _out_root(spark, out_root, "backfill"), first_month, last_month, settings)
    return table_summary(spark, paths)
