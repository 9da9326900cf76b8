"""One function per job: ``(spark, root) -> DataFrame``.

``root`` is the folder holding the report tables (``<root>/<table>.parquet``),
or a ``Reports`` of it that leaves out denied tenants or later loads.
Each job composes the plans lazily; nothing runs until the caller acts on
the returned DataFrame. Jobs pin the session zone to UTC, in which dates and
row keys are defined.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from sellerpulse.plans import advice, alert_refresh, alerts, audits, facts, marts, monthly, offboarding, staging
from sellerpulse.operators.scoring import threshold_pivot as _pivot
from sellerpulse.session import ensure_utc, scratch_dir, written
from sellerpulse.sources.reports import Reports, publish_view

# Default reference day for jobs that look back from a given date.
DEFAULT_AS_OF = date(2025, 1, 1)


# Every job takes a folder, or reports narrowed to some tenants or loads.
Folder = str | Reports


def reports(spark: SparkSession, root: Folder) -> Reports:
    ensure_utc(spark)
    return root if isinstance(root, Reports) else Reports(spark, root)


def _stage(spark: SparkSession, root: Folder, spec: staging.StageSpec) -> DataFrame:
    return staging.stage(reports(spark, root)[spec.table], spec)


# ------------------------------------------------------------------ staging

def stage_sp_campaigns(spark: SparkSession, root: Folder) -> DataFrame:
    """Current Sponsored Products campaign rows per tenant, campaign, name and day."""
    return _stage(spark, root, staging.SP_CAMPAIGNS)


def stage_sb_campaigns(spark: SparkSession, root: Folder) -> DataFrame:
    """Current Sponsored Brands campaign rows per tenant, campaign and day."""
    return _stage(spark, root, staging.SB_CAMPAIGNS)


def stage_sbv_campaigns(spark: SparkSession, root: Folder) -> DataFrame:
    """Current Sponsored Brands video campaign rows per tenant, campaign and day."""
    return _stage(spark, root, staging.SBV_CAMPAIGNS)


def stage_sd_campaigns(spark: SparkSession, root: Folder) -> DataFrame:
    """Current Sponsored Display campaign rows per tenant, campaign and day."""
    return _stage(spark, root, staging.SD_CAMPAIGNS)


def stage_sp_product_ads(spark: SparkSession, root: Folder) -> DataFrame:
    """Current Sponsored Products product-ad rows."""
    return _stage(spark, root, staging.SP_PRODUCT_ADS)


def stage_sd_product_ads(spark: SparkSession, root: Folder) -> DataFrame:
    """Current Sponsored Display product-ad rows."""
    return _stage(spark, root, staging.SD_PRODUCT_ADS)


def stage_orders(spark: SparkSession, root: Folder) -> DataFrame:
    """Current state of every order line, with its country."""
    return _stage(spark, root, staging.ORDERS)


def stage_traffic(spark: SparkSession, root: Folder) -> DataFrame:
    """Current daily child-ASIN sales and traffic rows."""
    return _stage(spark, root, staging.TRAFFIC)


def stage_inventory(spark: SparkSession, root: Folder) -> DataFrame:
    """Current fulfillable-stock snapshot per Pacific day, SKU and ASIN."""
    return _stage(spark, root, staging.INVENTORY)


def stage_returns(spark: SparkSession, root: Folder) -> DataFrame:
    """Current customer-return rows per order, SKU and license plate."""
    return _stage(spark, root, staging.RETURNS)


CATALOG_VIEW = "stage_catalog"


def stage_catalog(spark: SparkSession, root: Folder) -> DataFrame:
    """One current image link per tenant, marketplace and ASIN, published as a view
    that is recomputed on every read."""
    publish_view(staging.stage_catalog(reports(spark, root)["catalog_report"]), CATALOG_VIEW)
    return spark.table(CATALOG_VIEW)


def flatten_catalog_images(spark: SparkSession, root: Folder) -> DataFrame:
    """Every inner image entry of every catalog delivery."""
    return staging.flatten_catalog_images(reports(spark, root)["catalog_report"])


# ------------------------------------------------------------------ facts

def ad_feeds(spark: SparkSession, root: Folder) -> DataFrame:
    """The four staged campaign reports as one feed with ad type and attribution."""
    return facts.ad_feeds(
        stage_sp_campaigns(spark, root), stage_sb_campaigns(spark, root),
        stage_sbv_campaigns(spark, root), stage_sd_campaigns(spark, root))


def campaign_ad_fact(spark: SparkSession, root: Folder) -> DataFrame:
    """Daily ad totals per tenant, country, ad type and campaign, with a row key."""
    return facts.campaign_ad_fact(ad_feeds(spark, root))


def product_ad_fact(spark: SparkSession, root: Folder, sales_14d_tenants: Sequence[str] = ()) -> DataFrame:
    """Daily ad totals per tenant, country, ASIN, campaign and ad type.

    Sponsored Products sales count 14 days instead of 7 for tenants whose name contains one of ``sales_14d_tenants``.
    """
    return facts.product_ad_fact(
        stage_sp_product_ads(spark, root), stage_sb_campaigns(spark, root),
        stage_sbv_campaigns(spark, root), stage_sd_product_ads(spark, root), sales_14d_tenants)


def order_fact(spark: SparkSession, root: Folder) -> DataFrame:
    """Marketplace order lines per Pacific purchase day with the image link."""
    found = reports(spark, root)
    return facts.order_fact(staging.stage(found["order_report"], staging.ORDERS, whole=False),
                            staging.stage_catalog(found["catalog_report"]))


def traffic_fact(spark: SparkSession, root: Folder) -> DataFrame:
    """Typed daily child-ASIN traffic."""
    return facts.traffic_fact(stage_traffic(spark, root))


# ------------------------------------------------------------------ marts
#
# Facts built here in one pass hold a single version of every key, so the
# marts skip their current-version window (``versioned=False``): the result is
# the same and the largest facts are not shuffled for it.

def account_ads_by_type(spark: SparkSession, root: Folder) -> DataFrame:
    """Daily ad metrics per account and ad type, plus 'Total'."""
    return marts.account_ads_by_type(campaign_ad_fact(spark, root), versioned=False)


def account_sales_daily(spark: SparkSession, root: Folder) -> DataFrame:
    """Daily marketplace sales, units and order lines per account."""
    return marts.account_sales_daily(order_fact(spark, root), versioned=False)


def account_sessions_daily(spark: SparkSession, root: Folder) -> DataFrame:
    """Daily detail-page sessions per account."""
    return marts.account_sessions_daily(traffic_fact(spark, root))


def ad_type_pivot(spark: SparkSession, root: Folder) -> DataFrame:
    """Account-day ad metrics split into one column per ad type."""
    return marts.ad_type_pivot(account_ads_by_type(spark, root))


def organic_split(spark: SparkSession, root: Folder) -> DataFrame:
    """Account-day sales, units and orders split into ad and organic parts."""
    return marts.organic_split(account_sales_daily(spark, root), account_ads_by_type(spark, root))


def account_ratios(spark: SparkSession, root: Folder) -> DataFrame:
    """Daily account ratios, 0 when undefined."""
    return marts.account_ratios(organic_split(spark, root), account_ads_by_type(spark, root))


def campaign_daily(spark: SparkSession, root: Folder) -> DataFrame:
    """Daily campaign KPIs over all products of the campaign."""
    return marts.campaign_daily(product_ad_fact(spark, root))


def product_ads_daily(spark: SparkSession, root: Folder) -> DataFrame:
    """Daily ad metrics per product and ad type."""
    return marts.product_ads_daily(product_ad_fact(spark, root))


def product_sales_daily(spark: SparkSession, root: Folder) -> DataFrame:
    """Daily marketplace sales per product name, with image link."""
    return marts.product_sales_daily(order_fact(spark, root), versioned=False)


def product_sessions_buybox(spark: SparkSession, root: Folder) -> DataFrame:
    """Daily sessions and mean buy-box share per child ASIN."""
    return marts.product_sessions_buybox(traffic_fact(spark, root))


def product_returns_daily(spark: SparkSession, root: Folder) -> DataFrame:
    """Returned units per return day and product."""
    return marts.product_returns_daily(stage_returns(spark, root))


def product_stock_daily(spark: SparkSession, root: Folder) -> DataFrame:
    """Fulfillable stock per Pacific day and product name."""
    return marts.product_stock_daily(stage_inventory(spark, root))


def sales_velocity_30d(spark: SparkSession, root: Folder, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Units per product-day divided by 30, for the 30 days before ``as_of``."""
    return marts.sales_velocity_30d(order_fact(spark, root), as_of)


def trailing_sales_velocity(spark: SparkSession, root: Folder) -> DataFrame:
    """Mean daily units of the 30 days before each product-day, and the days its stock covers."""
    return marts.trailing_sales_velocity(product_sales_daily(spark, root), product_stock_daily(spark, root))


def product_daily(spark: SparkSession, root: Folder, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Daily product KPIs per ad type."""
    orders = order_fact(spark, root)
    traffic = traffic_fact(spark, root)
    return marts.product_daily(
        marts.product_sales_daily(orders, versioned=False),
        product_ads_daily(spark, root),
        marts.product_sessions_buybox(traffic),
        product_returns_daily(spark, root),
        marts.sales_velocity_30d(orders, as_of),
        product_stock_daily(spark, root),
    )


# ------------------------------------------------------------------ thresholds and history

def threshold_pivot(spark: SparkSession, root: Folder) -> DataFrame:
    """Absolute and relative limits per tenant, country and month, one column per KPI."""
    return _pivot(reports(spark, root).thresholds)


def calendar_lags(spark: SparkSession, root: Folder) -> DataFrame:
    """Campaign spend 7, 14, 21, 28 and 364 calendar days earlier."""
    return monthly.calendar_lags(campaign_daily(spark, root))


def trailing_average(spark: SparkSession, root: Folder) -> DataFrame:
    """Mean campaign spend over the rows of the previous 30 and 90 days."""
    return monthly.trailing_average(campaign_daily(spark, root))


def open_average(spark: SparkSession, root: Folder) -> DataFrame:
    """The unbounded 30 and 90 day averages that also include later days."""
    return monthly.open_average(campaign_daily(spark, root))


def row_lags(spark: SparkSession, root: Folder) -> DataFrame:
    """Account total sales 7, 14, 21, 28 and 364 rows earlier."""
    return monthly.row_lags(account_sales_daily(spark, root))


def row_average(spark: SparkSession, root: Folder) -> DataFrame:
    """Mean account total sales over the previous 30 and 90 rows."""
    return monthly.row_average(account_sales_daily(spark, root))


# ------------------------------------------------------------------ alerts

def campaign_baselines(spark: SparkSession, root: Folder) -> DataFrame:
    """Five baselines per campaign-day."""
    return alerts.campaign_baselines(campaign_daily(spark, root))


def campaign_change_status(spark: SparkSession, root: Folder) -> DataFrame:
    """Change and status of every campaign KPI against every baseline."""
    return alerts.campaign_change_status(campaign_daily(spark, root), threshold_pivot(spark, root))


def campaign_alerts(spark: SparkSession, root: Folder) -> DataFrame:
    """Campaign comparisons that crossed a threshold."""
    return alerts.campaign_alerts(campaign_daily(spark, root), threshold_pivot(spark, root))


def campaign_wow_alerts(spark: SparkSession, root: Folder) -> DataFrame:
    """Campaign alerts against the same day last week."""
    return alerts.campaign_wow_alerts(campaign_daily(spark, root), threshold_pivot(spark, root))


def product_level_alerts(spark: SparkSession, root: Folder) -> DataFrame:
    """Product-days with low buy-box share or high return rate."""
    return alerts.product_level_alerts(product_daily(spark, root), threshold_pivot(spark, root))


def product_alerts(spark: SparkSession, root: Folder, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Product comparisons that crossed a threshold, plus level alerts."""
    return alerts.product_alerts(product_daily(spark, root, as_of), threshold_pivot(spark, root))


def account_base(spark: SparkSession, root: Folder) -> DataFrame:
    """Daily account metrics and ratios, before history."""
    return alerts.account_base(account_sales_daily(spark, root), marts.account_ads_wide(campaign_ad_fact(spark, root)),
                               account_sessions_daily(spark, root))


def account_daily(spark: SparkSession, root: Folder) -> DataFrame:
    """The account mart with row-based history."""
    return alerts.account_daily(account_base(spark, root))


def account_kpi_tree(spark: SparkSession, root: Folder) -> DataFrame:
    """59 account KPIs against five baselines with status and gauge targets."""
    return alerts.account_kpi_tree(account_daily(spark, root), threshold_pivot(spark, root))


def account_gauge_targets(spark: SparkSession, root: Folder) -> DataFrame:
    """The account KPI tree in long form, one row per KPI."""
    return alerts.account_gauge_targets(account_kpi_tree(spark, root))


# ------------------------------------------------------------------ monthly and audits

def return_rate_monthly(spark: SparkSession, root: Folder) -> DataFrame:
    """Monthly returned units, sold units and return rate per product."""
    return monthly.return_rate_monthly(product_returns_daily(spark, root),
                                       product_sales_daily(spark, root))


def days_of_cover(spark: SparkSession, root: Folder, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Latest stock over mean daily units of the last 30 days, per product."""
    return monthly.days_of_cover(product_stock_daily(spark, root), product_sales_daily(spark, root),
                                 as_of)


def ad_type_mix(spark: SparkSession, root: Folder) -> DataFrame:
    """Monthly spend per ad type and its share of the account's ad spend."""
    return monthly.ad_type_mix(account_ads_by_type(spark, root))


def tacos_monthly(spark: SparkSession, root: Folder) -> DataFrame:
    """Monthly ad spend over marketplace sales per account."""
    return monthly.tacos_monthly(account_ads_by_type(spark, root), account_sales_daily(spark, root))


def top_campaigns_by_spend(spark: SparkSession, root: Folder) -> DataFrame:
    """The ten campaigns with the highest spend per tenant and month."""
    return monthly.top_campaigns_by_spend(campaign_ad_fact(spark, root))


def spend_reconciliation(spark: SparkSession, root: Folder) -> DataFrame:
    """Campaign-level versus product-level spend and sales per account-day and ad type."""
    return monthly.spend_reconciliation(campaign_ad_fact(spark, root), product_ad_fact(spark, root))


def approx_distinct_orders(spark: SparkSession, root: Folder) -> DataFrame:
    """Approximate distinct orders per account and month."""
    return monthly.approx_distinct_orders(order_fact(spark, root))


def approx_acos_percentiles(spark: SparkSession, root: Folder) -> DataFrame:
    """Approximate median and 90th percentile of daily campaign ACOS."""
    return monthly.approx_acos_percentiles(campaign_daily(spark, root))


def shard_catalog(spark: SparkSession, root: Folder) -> DataFrame:
    """Every tenant shard of the report tables with size and load range."""
    return audits.shard_catalog(reports(spark, root))


def redelivery_changes(spark: SparkSession, root: Folder) -> DataFrame:
    """SP campaign-days delivered more than once and how their cost moved."""
    return audits.redelivery_changes(reports(spark, root)["sp_campaign_report"])


def late_corrections(spark: SparkSession, root: Folder) -> DataFrame:
    """How late report rows arrive after their business day."""
    return audits.late_corrections(reports(spark, root))


def report_gaps(spark: SparkSession, root: Folder) -> DataFrame:
    """Business days that a tenant's report never delivered."""
    return audits.report_gaps(reports(spark, root))


def traffic_text_validation(spark: SparkSession, root: Folder) -> DataFrame:
    """Traffic text fields that cannot be read or are out of range."""
    return audits.traffic_text_validation(reports(spark, root)["traffic_report"])


def order_quarantine(spark: SparkSession, root: Folder) -> DataFrame:
    """Order-report rows that fail validation, with the first failing rule."""
    return audits.order_quarantine(reports(spark, root)["order_report"])


def load_time_ties(spark: SparkSession, root: Folder) -> DataFrame:
    """Order lines whose newest load time is shared by several batches."""
    return audits.load_time_ties(reports(spark, root)["order_report"])


def threshold_coverage(spark: SparkSession, root: Folder) -> DataFrame:
    """Account-months with sales but no threshold for a KPI."""
    return audits.threshold_coverage(account_sales_daily(spark, root),
                                     reports(spark, root).thresholds)


def threshold_proposals(spark: SparkSession, root: Folder, quiet: float = 0.9) -> DataFrame:
    """Alert limits per account, month and KPI that leave ``quiet`` of the days without an alert, beside today's alerts."""
    return advice.threshold_proposals(account_daily(spark, root), threshold_pivot(spark, root), quiet)


def wasted_ad_spend(spark: SparkSession, root: Folder) -> DataFrame:
    """Monthly ad spend per product on days without stock or without the buy box."""
    return advice.wasted_ad_spend(product_ad_fact(spark, root), product_stock_daily(spark, root),
                                  product_sessions_buybox(spark, root), threshold_pivot(spark, root))


def alert_digest(spark: SparkSession, root: Folder) -> DataFrame:
    """Campaign and product alert counts per account-day, comparison, KPI and direction."""
    pivot = threshold_pivot(spark, root)
    return alerts.alert_digest(alerts.campaign_alerts(campaign_daily(spark, root), pivot),
                               alerts.product_alerts(product_daily(spark, root), pivot))


def account_alert_drivers(spark: SparkSession, root: Folder) -> DataFrame:
    """For each account-level ad alert against last week, the campaigns behind it."""
    return alerts.account_alert_drivers(account_kpi_tree(spark, root), campaign_daily(spark, root))


def alert_restatements(spark: SparkSession, root: Folder, known_at: datetime = datetime(2024, 7, 1)) -> DataFrame:
    """Campaign alerts that later deliveries added, withdrawn or changed since ``known_at`` (UTC)."""
    now = reports(spark, root)
    then = Reports(spark, now.root, now.deny, loaded_before=known_at)
    return alert_refresh.restatements(campaign_daily(spark, then), campaign_daily(spark, now), threshold_pivot(spark, now), known_at)


def incremental_alert_refresh(spark: SparkSession, root: Folder, known_at: datetime = datetime(2025, 4, 1)) -> DataFrame:
    """Publishes campaign alerts as of ``known_at`` (UTC), then brings them up to date with all later loads.

    One row per account-day: its campaign-days, how many of them the new loads could reach and were
    scored again, and its alerts before and after. Like the next job, this one writes its tables when it is called.
    """
    return alert_refresh.refresh_report(spark, reports(spark, root), threshold_pivot(spark, root),
                                        scratch_dir(spark, "alert-refresh"), known_at)


def tenant_offboarding(spark: SparkSession, root: Folder, deny: Sequence[str] = ("ZANQUIRO",)) -> DataFrame:
    """Writes all stages and facts, removes the tenants on ``deny`` from them, and reports rows before and after.

    Unlike the other jobs, this one writes its tables when it is called.
    """
    folder = scratch_dir(spark, "offboarding")
    tables = offboarding.write_tables(reports(spark, root), folder)
    before = written(offboarding.tenant_rows(spark, folder, tables), "tenant-rows")
    offboarding.remove_tenants(spark, folder, tables, deny)
    return offboarding.removal_report(before, offboarding.tenant_rows(spark, folder, tables))


def campaign_alert_streaks(spark: SparkSession, root: Folder) -> DataFrame:
    """Runs of consecutive days a campaign KPI kept alerting against the same day last week."""
    return alerts.campaign_alert_streaks(campaign_change_status(spark, root))
