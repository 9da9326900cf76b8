"""Conformed facts built from the staged reports.

Where a fact's grouping key contains the staged business key, each group holds
exactly one staged row, so the "sum" is a projection: the campaign ad fact and
the order fact are therefore computed without a shuffle. The product ad fact
really aggregates (many ad groups and ads per product), with map-side partial
aggregation before its single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerpulse.functions import columns as C

MONEY = T.DecimalType(18, 4)
MONEY_SUM = T.DecimalType(28, 4)

SP = "SponsoredProduct"
SB = "SponsoredBrands"
SBV = "SponsoredBrands Video"
SD = "SponsoredDisplay"
AD_TYPES = (SP, SB, SBV, SD)


@dataclass(frozen=True)
class FeedSpec:
    """Attribution columns of one ad type in the campaign-level feed (None = constant 0)."""

    ad_type: str
    sales: str
    orders: str
    units: str | None


# Attribution windows per ad type: sales / orders / units.
FEEDS = (
    FeedSpec(SP, "attributedSales7d", "attributedConversions7d", "attributedUnitsOrdered7d"),
    FeedSpec(SB, "attributedSales14d", "attributedConversions14d", "unitsSold14d"),
    FeedSpec(SBV, "attributedSales14d", "attributedConversions14d", None),
    FeedSpec(SD, "attributedSales7d", "attributedConversions14d", "attributedUnitsOrdered14d"),
)

FEED_COLUMNS = ("client_name", "country_name", "ad_type", "report_date", "campaign_id",
                "campaign_name", "impressions", "clicks", "spend", "sales", "orders", "units",
                "part_key")


def normalize_campaign_feed(staged: DataFrame, spec: FeedSpec) -> DataFrame:
    """One staged campaign report as the common feed columns."""
    units = F.col(spec.units).cast("bigint") if spec.units else F.lit(0).cast("bigint")
    return staged.select(
        "client_name",
        F.col("countryName").alias("country_name"),
        F.lit(spec.ad_type).alias("ad_type"),
        F.col("reportDate").alias("report_date"),
        F.col("campaignId").alias("campaign_id"),
        F.col("campaignName").alias("campaign_name"),
        F.col("impressions").cast("bigint").alias("impressions"),
        F.col("clicks").cast("bigint").alias("clicks"),
        F.col("cost").cast(MONEY).alias("spend"),
        F.col(spec.sales).cast(MONEY).alias("sales"),
        F.col(spec.orders).cast("bigint").alias("orders"),
        units.alias("units"),
        "part_key",
    )


def ad_feeds(sp: DataFrame, sb: DataFrame, sbv: DataFrame, sd: DataFrame) -> DataFrame:
    """The four staged campaign reports as one feed.

    Each staged key (tenant, campaign, [name,] day) is part of the feed row and
    the ad type differs between feeds, so identical feed rows cannot occur and
    no distinct pass is needed.
    """
    parts = [normalize_campaign_feed(df, spec) for df, spec in zip((sp, sb, sbv, sd), FEEDS)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def campaign_ad_fact(feeds: DataFrame) -> DataFrame:
    """Daily ad totals per (day, tenant, country, ad type, campaign id and name, part_key).

    The group key contains the feed's unique key, so every group is one feed
    row and the totals are the row's own values (NULL stays NULL).
    """
    df = feeds.select(
        "report_date", "client_name", "country_name", "ad_type", "campaign_id", "campaign_name",
        "part_key",
        "impressions", "clicks",
        F.col("spend").cast(MONEY_SUM).alias("spend"),
        F.col("sales").cast(MONEY_SUM).alias("sales"),
        "orders", "units",
    )
    return df.withColumn(
        "row_key",
        C.row_key(df, ["report_date", "client_name", "country_name", "ad_type", "campaign_id",
                       "campaign_name"]),
    )


def _matches_any(text: Column, needles: Sequence[str]) -> Column:
    out = F.lit(False)
    for n in needles:
        out = out | text.contains(n.lower())
    return out


PRODUCT_AD_ROW_COLUMNS = ("report_date", "client_name", "country_name", "asin", "campaign_id",
                          "campaign_name", "ad_type", "sales", "spend", "orders", "clicks", "impressions",
                          "part_key")


def product_ad_rows_of(feed: str, staged: DataFrame, sales_14d_tenants: Sequence[str] = (),
                       keep: Sequence[str] = ()) -> DataFrame:
    """One staged product-level feed ('sp', 'sb', 'sbv' or 'sd') as common columns.

    ``keep`` names staged columns carried along (e.g. the stage key).
    """
    na = F.lit("NA")
    if feed == "sp":
        ad_type, asin, orders = SP, F.col("asin"), F.col("attributedConversions7d")
        sales = F.when(_matches_any(F.lower("client_name"), sales_14d_tenants),
                       F.col("attributedSales14d")).otherwise(F.col("attributedSales7d"))
    elif feed == "sb":
        ad_type, asin, orders = SB, na, F.col("attributedConversions14d")
        sales = F.round("attributedSales14d", 0)
    elif feed == "sbv":
        ad_type, asin, orders, sales = SBV, na, F.col("attributedConversions14d"), F.col("attributedSales14d")
    elif feed == "sd":
        ad_type, asin, orders, sales = SD, F.col("asin"), F.col("attributedConversions14d"), F.col("attributedSales14d")
    else:
        raise ValueError(f"unknown feed {feed!r}")
    common = [
        F.col("reportDate").alias("report_date"),
        F.col("client_name"),
        F.col("countryName").alias("country_name"),
        asin.alias("asin"),
        F.col("campaignId").alias("campaign_id"),
        F.col("campaignName").alias("campaign_name"),
        F.lit(ad_type).alias("ad_type"),
        sales.cast(MONEY).alias("sales"),
        F.col("cost").cast(MONEY).alias("spend"),
        orders.cast("bigint").alias("orders"),
        F.col("clicks").cast("bigint").alias("clicks"),
        F.col("impressions").cast("bigint").alias("impressions"),
        F.col("part_key"),
    ]
    extra = [F.col(k).alias(f"__stage_{k}") for k in keep]
    out = staged.select(*common, *extra)
    return out.withColumnsRenamed({f"__stage_{k}": k for k in keep if k not in PRODUCT_AD_ROW_COLUMNS})


def product_ad_rows(sp_ads: DataFrame, sb: DataFrame, sbv: DataFrame, sd_ads: DataFrame,
                    sales_14d_tenants: Sequence[str] = ()) -> DataFrame:
    """The four staged product-level feeds as common columns, before aggregation."""
    parts = [product_ad_rows_of(n, df, sales_14d_tenants)
             for n, df in (("sp", sp_ads), ("sb", sb), ("sbv", sbv), ("sd", sd_ads))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PRODUCT_AD_KEYS = ("report_date", "client_name", "country_name", "asin", "campaign_id",
                   "campaign_name", "ad_type")


def product_ad_fact(sp_ads: DataFrame, sb: DataFrame, sbv: DataFrame, sd_ads: DataFrame,
                    sales_14d_tenants: Sequence[str] = (), deny: Sequence[str] = ()) -> DataFrame:
    """Daily ad totals per (day, tenant, country, ASIN, campaign, ad type).

    Brand campaigns have no product and appear under ASIN 'NA'. SP sales use
    the 14-day window for tenants whose lower-cased name contains one of
    ``sales_14d_tenants``; tenants on ``deny`` are dropped.
    """
    rows = product_ad_rows(sp_ads, sb, sbv, sd_ads, sales_14d_tenants)
    if deny:
        rows = rows.filter(C.allowed("client_name", deny))
    return aggregate_product_ads(rows)


def aggregate_product_ads(rows: DataFrame, placed: Sequence[str] = ()) -> DataFrame:
    """The fact's rows. Columns that follow from its keys and that ``rows`` are partitioned by go in ``placed``."""
    df = rows.groupBy(*PRODUCT_AD_KEYS, *placed).agg(
        F.sum("sales").alias("sales"),
        F.sum("spend").alias("spend"),
        F.sum("orders").alias("orders"),
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
    )
    df = df.select(*PRODUCT_AD_KEYS,
                   F.col("sales").cast(MONEY_SUM).alias("sales"),
                   F.col("spend").cast(MONEY_SUM).alias("spend"),
                   "orders", "clicks", "impressions")
    return df.withColumn(
        "row_key", C.row_key(df, ["report_date", "client_name", "country_name", "ad_type", "asin"]))


# Order statuses and channel that count as marketplace sales.
SALES_STATUSES = ("Shipped", "Shipping", "Pending", "Cancelled")
SALES_CHANNEL_MARK = "Amazon."

ORDER_FACT_COLUMNS = ("client_name", "order_date", "sku", "asin", "amazon_order_id",
                      "order_status", "product_name", "sales_channel", "fulfillment_channel",
                      "country_name", "ship_country", "currency", "link", "part_key")


def catalog_links(catalog: DataFrame) -> DataFrame:
    """One link per (tenant, ASIN, sales channel): the smallest, if marketplaces share a channel."""
    return catalog.groupBy("client_name", "asin", "sales_channel").agg(F.min("link").alias("link"))


def is_marketplace_sale() -> Column:
    """Order lines that count as marketplace sales."""
    return F.coalesce(
        F.col("order_status").isin(*SALES_STATUSES) & F.col("sales_channel").contains(SALES_CHANNEL_MARK),
        F.lit(False))


def order_fact(orders: DataFrame, catalog: DataFrame, mark_excluded: bool = False, few_links: bool = False) -> DataFrame:
    """Marketplace order lines per Pacific purchase day, with the product image link.

    ``orders`` are staged order lines, ``catalog`` the staged catalog. The
    fact's key contains the staged order-line key, so each group is one line:
    units, sales and order count are the line's own values. The link table is
    bounded by the product catalog, not by order volume; adaptive execution
    broadcasts it where its measured bytes allow, and splits hot products where not.

    With ``mark_excluded`` the lines that are not marketplace sales are kept
    with ``deleted = true``, so that an incremental table can retire an
    earlier version of the line. ``few_links`` promises a catalog that every task can hold; lines
    then stay where they are.
    """
    lines = orders.withColumn("order_date", C.local_date("purchase_date"))
    lines = lines.withColumn("deleted", ~is_marketplace_sale()) if mark_excluded else lines.filter(is_marketplace_sale())
    links = catalog_links(catalog)
    joined = lines.join(F.broadcast(links) if few_links else links, on=["client_name", "asin", "sales_channel"], how="left")
    df = joined.select(
        *ORDER_FACT_COLUMNS,
        F.col("quantity").cast("bigint").alias("units"),
        F.col("item_price").cast(MONEY_SUM).alias("total_sales"),
        F.when(F.col("amazon_order_id").isNotNull(), F.lit(1)).otherwise(F.lit(0))
        .cast("bigint").alias("orders"),
        *(["deleted"] if mark_excluded else []),
    )
    return df.withColumn(
        "row_key", C.row_key(df, ["client_name", "order_date", "amazon_order_id", "sku", "asin"]))


TRAFFIC_PERCENTS = (
    ("sessionPercentage", "session_pct"),
    ("pageViewsPercentage", "page_views_pct"),
    ("buyBoxPercentage", "buy_box_pct"),
    ("unitSessionPercentage", "unit_session_pct"),
    ("unitSessionPercentageB2B", "unit_session_pct_b2b"),
)
TRAFFIC_MONEY = (
    ("orderedProductSales_amount", "ordered_sales"),
    ("orderedProductSalesB2B_amount", "ordered_sales_b2b"),
)


def traffic_fact(traffic: DataFrame) -> DataFrame:
    """Staged traffic rows with percentages and money parsed from text and countries named."""
    return traffic.select(
        "client_name",
        F.col("marketplaceName").alias("marketplace_name"),
        C.marketplace_country("marketplaceName").alias("country_name"),
        F.col("date").alias("report_date"),
        F.col("parentAsin").alias("parent_asin"),
        F.col("childAsin").alias("asin"),
        F.col("sessions").alias("sessions"),
        F.col("pageViews").alias("page_views"),
        F.col("unitsOrdered").alias("units_ordered"),
        F.col("unitsOrderedB2B").alias("units_ordered_b2b"),
        F.col("totalOrderItems").alias("total_order_items"),
        F.col("totalOrderItemsB2B").alias("total_order_items_b2b"),
        *[C.parse_percent(src).alias(dst) for src, dst in TRAFFIC_PERCENTS],
        *[C.parse_money(src).alias(dst) for src, dst in TRAFFIC_MONEY],
        "part_key",
    )
