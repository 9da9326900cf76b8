"""Daily marts: account, campaign and product KPIs per day.

Each mart reduces its facts to the join grain first (one row per series and
day), so the joins between marts work on small, evenly keyed inputs. A series
has at most one row per day, which bounds the work of every history window.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerpulse.functions import columns as C
from sellerpulse.operators.dedup import current_state
from sellerpulse.plans.facts import AD_TYPES, MONEY_SUM, SB, SBV, SD, SP

ACCOUNT = ("report_date", "client_name", "country_name")
WHOLE = T.DecimalType(28, 0)
TOTAL = "Total"

# Ad metrics of the account rollup and their fact columns.
ACCOUNT_AD_METRICS = (
    ("AdSpend", "spend"),
    ("AdSales", "sales"),
    ("AdImpressions", "impressions"),
    ("AdClicks", "clicks"),
    ("AdOrders", "orders"),
    ("AdUnits", "units"),
)

# Pivot column suffix per ad type label.
AD_TYPE_SUFFIX = {SP: "SponsoredProduct", SB: "SponsoredBrands", SBV: "SponsoredBrandsVideo",
                  SD: "SponsoredDisplay"}


def _typed_sum(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0))


def account_ads_by_type(campaign_fact: DataFrame, versioned: bool = True) -> DataFrame:
    """Daily ad metrics per account and ad type, plus a 'Total' row per account-day.

    Uses the current version of each campaign-day (greatest part_key). A fact
    built in one pass, or read through its current state, holds one version per
    campaign-day already; ``versioned=False`` then skips that window and its
    shuffle. Both levels come from one aggregation over grouping sets.
    """
    campaign_key = ["report_date", "client_name", "country_name", "ad_type", "campaign_id",
                    "campaign_name"]
    cur = current_state(campaign_fact, campaign_key) if versioned else campaign_fact
    agg = cur.groupingSets(
        [list(ACCOUNT) + ["ad_type"], list(ACCOUNT)], *ACCOUNT, "ad_type"
    ).agg(
        *[_typed_sum(src).alias(name) for name, src in ACCOUNT_AD_METRICS],
        F.grouping("ad_type").alias("__total"),
    )
    return agg.select(
        *ACCOUNT,
        F.when(F.col("__total") == 1, F.lit(TOTAL)).otherwise(F.col("ad_type")).alias("ad_type"),
        F.col("AdSpend").cast(MONEY_SUM).alias("AdSpend"),
        F.col("AdSales").cast(MONEY_SUM).alias("AdSales"),
        F.col("AdImpressions").cast("bigint").alias("AdImpressions"),
        F.col("AdClicks").cast("bigint").alias("AdClicks"),
        F.col("AdOrders").cast("bigint").alias("AdOrders"),
        F.col("AdUnits").cast("bigint").alias("AdUnits"),
    )


def ad_type_pivot(ads_by_type: DataFrame) -> DataFrame:
    """One row per account-day with each ad metric split by ad type (NULL when absent)."""
    rows = ads_by_type.filter(F.col("ad_type").isin(*AD_TYPES))
    aggs = []
    for metric, _ in ACCOUNT_AD_METRICS:
        for label in AD_TYPES:
            aggs.append(F.max(F.when(F.col("ad_type") == label, F.col(metric)))
                        .alias(f"{metric}_{AD_TYPE_SUFFIX[label]}"))
    return rows.groupBy(*ACCOUNT).agg(*aggs)


def account_ads_wide(campaign_fact: DataFrame) -> DataFrame:
    """One row per account-day: each ad metric in total and per ad type.

    The same figures as ``account_ads_by_type`` and ``ad_type_pivot`` hold, from
    one aggregation. A metric is NULL for an ad type without campaigns that day.
    ``campaign_fact`` has one version per campaign-day.
    """
    aggs = []
    for metric, src in ACCOUNT_AD_METRICS:
        kind = "decimal(28,4)" if src in ("spend", "sales") else "bigint"
        aggs.append(f"cast(sum(coalesce({src}, 0)) as {kind}) as {metric}")
        aggs += [f"cast(sum(if(ad_type = '{label}', coalesce({src}, 0), null)) as {kind}) as {metric}_{suffix}"
                 for label, suffix in AD_TYPE_SUFFIX.items()]
    return campaign_fact.groupBy(*ACCOUNT).agg(*[F.expr(a) for a in aggs])


def order_days(order_fact: DataFrame) -> DataFrame:
    """The order fact summed per day, account and named product, under the same column names.

    Every daily mart of sales can be built from it. ``order_fact`` has one version per row key.
    """
    return order_fact.groupBy("order_date", "client_name", "country_name", "asin", "product_name").agg(
        *[F.sum(c).alias(c) for c in ("total_sales", "units", "orders")], F.max("link").alias("link"))


def account_sales_daily(order_fact: DataFrame, versioned: bool = True) -> DataFrame:
    """Daily marketplace sales (rounded), units and order lines per account.

    Counts the current version of each order line (greatest part_key per row
    key); ``versioned=False`` skips that shuffle for a fact with one version
    per row key.
    """
    cur = current_state(order_fact, ["row_key"]) if versioned else order_fact
    return cur.groupBy(F.col("order_date").alias("report_date"), "client_name", "country_name").agg(
        C.round_whole(_typed_sum("total_sales")).alias("TotalSales"),
        _typed_sum("units").cast("bigint").alias("Units"),
        _typed_sum("orders").cast("bigint").alias("Orders"),
    )


def account_sessions_daily(traffic: DataFrame) -> DataFrame:
    """Daily detail-page sessions per account (the account tree's Clicks)."""
    return traffic.groupBy(*ACCOUNT).agg(_typed_sum("sessions").cast("bigint").alias("Clicks"))


def _organic(total: str, ad: str) -> F.Column:
    return F.when(F.col(ad) > F.col(total), F.lit(0)).otherwise(F.col(total) - F.col(ad))


def with_organic(df: DataFrame) -> DataFrame:
    """Account-days with their organic sales, units and orders: total minus ad, floored at 0."""
    return df.withColumns({
        "OrganicSales": _organic("TotalSales", "AdSales").cast(MONEY_SUM),
        "OrganicUnits": _organic("Units", "AdUnits").cast("bigint"),
        "OrganicOrders": _organic("Orders", "AdOrders").cast("bigint"),
    })


def organic_split(sales_daily: DataFrame, ads_by_type: DataFrame, missing_ads_as_zero: bool = False) -> DataFrame:
    """Account-day sales, units and orders split into ad-attributed and organic parts.

    Organic is total minus ad, floored at 0. On a day without any ad row the
    ad parts are NULL and so are the organic ones, unless
    ``missing_ads_as_zero``, which counts such a day as all organic.
    """
    totals = ads_by_type.filter(F.col("ad_type") == TOTAL).select(
        *ACCOUNT, "AdSales", "AdUnits", "AdOrders")
    df = sales_daily.join(totals, on=list(ACCOUNT), how="left")
    if missing_ads_as_zero:
        df = df.fillna(0, subset=["AdSales", "AdUnits", "AdOrders"])
    return with_organic(df).select(
        *ACCOUNT, "TotalSales", "AdSales", "OrganicSales", "Units", "AdUnits", "OrganicUnits",
        "Orders", "AdOrders", "OrganicOrders")


def account_ratios(organic: DataFrame, ads_by_type: DataFrame) -> DataFrame:
    """Daily account ratios in double precision, 0 when undefined."""
    totals = ads_by_type.filter(F.col("ad_type") == TOTAL).select(
        *ACCOUNT, "AdSpend", "AdClicks", "AdImpressions")
    df = organic.join(totals, on=list(ACCOUNT), how="left")
    return df.select(
        *ACCOUNT,
        C.ratio_or_zero("AdSpend", "AdSales").alias("ACOS"),
        C.ratio_or_zero("AdSpend", "TotalSales").alias("TACOS"),
        C.ratio_or_zero("AdOrders", "AdClicks").alias("AdCR"),
        C.ratio_or_zero("AdClicks", "AdImpressions").alias("AdCTR"),
        C.ratio_or_zero("AdSales", "AdOrders").alias("AdAOV"),
        C.ratio_or_zero("OrganicSales", "OrganicOrders").alias("OrganicAOV"),
    )


CAMPAIGN_SERIES = ("client_name", "country_name", "campaign_id", "campaign_name", "ad_type")


def campaign_daily(product_fact: DataFrame) -> DataFrame:
    """Daily campaign KPIs over all of a campaign's products, money rounded to whole units."""
    agg = product_fact.groupBy("report_date", *CAMPAIGN_SERIES).agg(
        C.round_whole(_typed_sum("sales")).alias("AdSales"),
        C.round_whole(_typed_sum("spend")).alias("AdSpend"),
        _typed_sum("orders").cast("bigint").alias("AdOrders"),
        _typed_sum("clicks").cast("bigint").alias("AdClicks"),
        _typed_sum("impressions").cast("bigint").alias("AdImpressions"),
    )
    return agg.select(
        "report_date", *CAMPAIGN_SERIES,
        "AdSales", "AdSpend", "AdOrders", "AdClicks", "AdImpressions",
        C.ratio_with_fallback("AdSpend", "AdSales").alias("ACOS"),
        C.ratio_with_fallback("AdOrders", "AdClicks").alias("AdCR"),
        C.ratio_with_fallback("AdClicks", "AdImpressions").alias("AdCTR"),
    )


PRODUCT = ("report_date", "client_name", "country_name", "asin")


def product_ads_daily(product_fact: DataFrame) -> DataFrame:
    """Daily ad metrics per product and ad type over all campaigns; money rounded."""
    return product_fact.groupBy(*PRODUCT, "ad_type").agg(
        C.round_whole(_typed_sum("sales")).alias("AdSales"),
        C.round_whole(_typed_sum("spend")).alias("AdSpend"),
        _typed_sum("orders").cast("bigint").alias("AdOrders"),
        _typed_sum("clicks").cast("bigint").alias("AdClicks"),
        _typed_sum("impressions").cast("bigint").alias("AdImpressions"),
    )


def product_sales_daily(order_fact: DataFrame, versioned: bool = True) -> DataFrame:
    """Daily marketplace sales, orders and units per product name, with its image link.

    ``versioned`` as for ``account_sales_daily``.
    """
    cur = current_state(order_fact, ["row_key"]) if versioned else order_fact
    return cur.groupBy(F.col("order_date").alias("report_date"), "client_name", "country_name",
                       "asin", "product_name").agg(
        C.round_whole(_typed_sum("total_sales")).alias("TotalSales"),
        _typed_sum("orders").cast("bigint").alias("Orders"),
        _typed_sum("units").cast("bigint").alias("Units"),
        F.max("link").alias("Link"),
    )


def product_sessions_buybox(traffic: DataFrame) -> DataFrame:
    """Daily sessions and plain mean buy-box share per child ASIN (NULL counts as 0)."""
    return traffic.groupBy(*PRODUCT).agg(
        F.sum(F.coalesce(F.col("sessions"), F.lit(0))).cast("bigint").alias("Clicks"),
        F.avg(F.coalesce(F.col("buy_box_pct"), F.lit(0.0))).alias("BuyBoxPercent"),
    )


def product_returns_daily(returns: DataFrame) -> DataFrame:
    """Returned units per UTC return day and product."""
    df = returns.select(
        F.to_date("return_date").alias("report_date"),
        "client_name",
        C.marketplace_country("marketplaceName").alias("country_name"),
        "asin", "quantity",
    )
    return df.groupBy(*PRODUCT).agg(_typed_sum("quantity").cast("bigint").alias("ReturnedUnits"))


def product_stock_daily(inventory: DataFrame) -> DataFrame:
    """Fulfillable stock per Pacific day and product name, summed over SKUs."""
    return inventory.groupBy(F.col("date").alias("report_date"), "client_name", "country_name",
                             "asin", "product_name").agg(
        _typed_sum("afn_fulfillable_quantity").cast("bigint").alias("StockUnits"))


def sales_velocity_30d(order_fact: DataFrame, as_of: date) -> DataFrame:
    """Per product-day from 30 days before ``as_of`` (later days kept, ``as_of`` itself not):
    that day's units divided by 30."""
    start = F.date_sub(F.lit(as_of), 30)
    rows = order_fact.filter((F.col("order_date") >= start) & (F.col("order_date") != F.lit(as_of)))
    return rows.groupBy(F.col("order_date").alias("report_date"), "client_name", "country_name",
                        "asin", "product_name").agg(
        (F.sum(F.coalesce(F.col("units"), F.lit(0))).cast("double") / F.lit(30.0))
        .alias("AvgUnitsSold"))


def trailing_sales_velocity(sales: DataFrame, stock: DataFrame, days: int = 30) -> DataFrame:
    """Mean daily units over the ``days`` days before each product-day, and how long its stock would last.

    ``sales`` and ``stock`` are the daily product sales and stock; product names
    are summed. The day itself and later ones don't count, and the mean is
    always over all ``days``. Cover is NULL without stock or sales.
    """
    keys = ["report_date", "client_name", "country_name", "asin"]
    none = F.lit(None).cast("bigint")
    both = (sales.select(*keys, "Units", none.alias("StockUnits"))
            .unionByName(stock.select(*keys, none.alias("Units"), "StockUnits")).filter("report_date is not null"))
    daily = both.groupBy(*keys).agg(F.sum("Units").alias("Units"), F.sum("StockUnits").alias("StockUnits"))
    earlier = (Window.partitionBy(*keys[1:]).orderBy(F.unix_date("report_date")).rangeBetween(-days, -1))
    return (daily.withColumn(f"units_{days}d", F.coalesce(F.sum("Units").over(earlier), F.lit(0)))
            .withColumn("AvgUnitsSold", F.col(f"units_{days}d") / F.lit(float(days)))
            .select(*keys, f"units_{days}d", "AvgUnitsSold", "StockUnits",
                    F.when(F.col("AvgUnitsSold") != 0, F.col("StockUnits") / F.col("AvgUnitsSold")).alias("DaysCoverage")))


PRODUCT_DAILY_COLUMNS = (
    "report_date", "client_name", "country_name", "asin", "product_name", "ad_type", "Link",
    "TotalSales", "Units", "Orders", "Clicks", "AdSales", "AdSpend", "AdOrders", "AdClicks",
    "AdImpressions", "BuyBoxPercent", "ReturnedUnits", "StockUnits", "AvgUnitsSold",
    "ACOS", "AdCR", "AdCTR", "ReturnRate", "DaysCoverage",
)


def product_daily(sales: DataFrame, ads: DataFrame, sessions: DataFrame, returns: DataFrame,
                  velocity: DataFrame, stock: DataFrame) -> DataFrame:
    """Daily product KPIs: one row per product-sales row and ad type.

    Every input is already reduced to one row per product-day (per product
    name where named), so each left join matches at most one row, except the
    ad join, which fans out to one row per ad type by design.
    """
    keys = list(PRODUCT)
    named = keys + ["product_name"]
    df = (
        sales.join(ads, on=keys, how="left")
        .join(sessions, on=keys, how="left")
        .join(returns, on=keys, how="left")
        .join(velocity, on=named, how="left")
        .join(stock, on=named, how="left")
    )
    zero_long = ["AdOrders", "AdClicks", "AdImpressions", "Clicks", "ReturnedUnits", "StockUnits"]
    filled = df.select(
        *named, "ad_type", "Link", "TotalSales", "Units", "Orders",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["Clicks"]],
        F.coalesce(F.col("AdSales"), F.lit(0)).cast(WHOLE).alias("AdSales"),
        F.coalesce(F.col("AdSpend"), F.lit(0)).cast(WHOLE).alias("AdSpend"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in zero_long if c not in ("Clicks",)],
        F.coalesce(F.col("BuyBoxPercent"), F.lit(0.0)).alias("BuyBoxPercent"),
        F.coalesce(F.col("AvgUnitsSold"), F.lit(0.0)).alias("AvgUnitsSold"),
    )
    return filled.select(
        *[c for c in PRODUCT_DAILY_COLUMNS[:20]],
        C.ratio_with_fallback("AdSpend", "AdSales").alias("ACOS"),
        C.ratio_with_fallback("AdOrders", "AdClicks").alias("AdCR"),
        C.ratio_with_fallback("Clicks", "AdImpressions").alias("AdCTR"),
        C.ratio_with_fallback("ReturnedUnits", "Units").alias("ReturnRate"),
        C.ratio_with_fallback("StockUnits", "AvgUnitsSold", 100.0).alias("DaysCoverage"),
    )
