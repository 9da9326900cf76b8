"""History views, monthly rollups and approximate summaries over the marts.

Two-sided comparisons ("present in either") are built as a union of both
sides followed by one aggregation, instead of a full outer join: one shuffle,
and NULL keys group together as they should.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerpulse.functions import columns as C
from sellerpulse.operators import history as H
from sellerpulse.plans.facts import MONEY_SUM
from sellerpulse.plans.marts import CAMPAIGN_SERIES, TOTAL, WHOLE

CAMPAIGN_KEYS = ("report_date",) + CAMPAIGN_SERIES
ACCOUNT_SERIES = ("client_name", "country_name")


# ------------------------------------------------------------------ history views

def calendar_lags(daily: DataFrame, value: str = "AdSpend") -> DataFrame:
    """The series' value exactly 7, 14, 21, 28 and 364 calendar days earlier (NULL if absent)."""
    w = H.calendar_window(CAMPAIGN_SERIES)
    return daily.select(*CAMPAIGN_KEYS, value,
                        *[H.calendar_lag(value, w, n).alias(f"lag_{n}") for n in H.LAGS])


def _averages(daily: DataFrame, value: str, frame) -> DataFrame:
    w = H.calendar_window(CAMPAIGN_SERIES)
    cols: list[Column] = []
    for n in H.AVERAGE_DAYS:
        s, c = frame(value, w, n)
        cols += [H.mean_or_null(s, c).alias(f"avg_{n}"), c.cast("bigint").alias(f"rows_{n}")]
    return daily.select(*CAMPAIGN_KEYS, value, *cols)


def trailing_average(daily: DataFrame, value: str = "AdSpend") -> DataFrame:
    """Mean over the series' rows dated d-n .. d-1, dividing by rows present (n = 30, 90)."""
    return _averages(daily, value, H.trailing_sum_count)


def open_average(daily: DataFrame, value: str = "AdSpend") -> DataFrame:
    """Mean over rows dated on or after d-n except the row itself, later days included."""
    return _averages(daily, value, H.open_sum_count)


def row_lags(sales_daily: DataFrame, value: str = "TotalSales") -> DataFrame:
    """The value 7, 14, 21, 28 and 364 rows earlier in the account series; 0 if missing."""
    w = H.row_window(ACCOUNT_SERIES)
    return sales_daily.select(
        "report_date", *ACCOUNT_SERIES, value,
        *[H.row_lag(value, w, n).cast(WHOLE).alias(f"rowlag_{n}") for n in H.LAGS])


def row_average(sales_daily: DataFrame, value: str = "TotalSales") -> DataFrame:
    """Mean over the up to 30 and 90 rows before each account-day (NULL on the first)."""
    w = H.row_window(ACCOUNT_SERIES)
    return sales_daily.select(
        "report_date", *ACCOUNT_SERIES, value,
        *[H.row_average(value, w, n).alias(f"rowavg_{n}") for n in H.AVERAGE_DAYS])


# ------------------------------------------------------------------ monthly rollups

def return_rate_monthly(returns_daily: DataFrame, sales_daily: DataFrame) -> DataFrame:
    """Monthly returned and sold units and their ratio per product."""
    keys = ["client_name", "country_name", "month", "asin"]
    r = returns_daily.select("client_name", "country_name", C.month_start("report_date").alias("month"),
                             "asin", F.col("ReturnedUnits").alias("returned_units"),
                             F.lit(0).cast("bigint").alias("units"))
    s = sales_daily.select("client_name", "country_name", C.month_start("report_date").alias("month"),
                           "asin", F.lit(0).cast("bigint").alias("returned_units"),
                           F.col("Units").alias("units"))
    agg = r.unionByName(s).groupBy(*keys).agg(
        F.coalesce(F.sum("returned_units"), F.lit(0)).cast("bigint").alias("returned_units"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
    )
    return agg.withColumn("return_rate", C.safe_ratio("returned_units", "units"))


def days_of_cover(stock_daily: DataFrame, sales_daily: DataFrame, as_of: date) -> DataFrame:
    """Latest stock before ``as_of`` over the mean daily units of the 30 days before it."""
    keys = ["client_name", "country_name", "asin"]
    before = stock_daily.filter(F.col("report_date") < F.lit(as_of))
    newest = before.withColumn("__latest", F.max("report_date").over(Window.partitionBy(*keys)))
    stock = (newest.filter(F.col("report_date") == F.col("__latest"))
             .groupBy(*keys).agg(F.max("report_date").alias("stock_date"),
                                 F.sum("StockUnits").alias("stock_units")))
    window = (F.col("report_date") >= F.date_sub(F.lit(as_of), 30)) & (F.col("report_date") < F.lit(as_of))
    units = sales_daily.filter(window).select(
        *keys, F.lit(None).cast("date").alias("stock_date"),
        F.lit(None).cast("bigint").alias("stock_units"), F.col("Units").alias("units"))
    stock = stock.select(*keys, "stock_date", F.col("stock_units").cast("bigint"),
                         F.lit(None).cast("bigint").alias("units"))
    agg = stock.unionByName(units).groupBy(*keys).agg(
        F.max("stock_date").alias("stock_date"),
        F.max("stock_units").alias("stock_units"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units_30d"),
    ).filter(F.col("stock_date").isNotNull())
    avg = F.col("units_30d").cast("double") / F.lit(30.0)
    return agg.select(*keys, "stock_date", "stock_units", "units_30d",
                      avg.alias("avg_daily_units"),
                      F.when(avg != 0, F.col("stock_units").cast("double") / avg).alias("days_of_cover"))


def ad_type_mix(ads_by_type: DataFrame) -> DataFrame:
    """Monthly spend per ad type and its share of the account's monthly ad spend."""
    keys = ["client_name", "country_name", "month"]
    rows = ads_by_type.filter(F.col("ad_type") != TOTAL).withColumn("month", C.month_start("report_date"))
    agg = rows.groupBy(*keys, "ad_type").agg(F.sum("AdSpend").cast(MONEY_SUM).alias("spend"))
    total = F.sum("spend").over(Window.partitionBy(*keys))
    return agg.select(*keys, "ad_type", "spend", C.safe_ratio(F.col("spend"), total).alias("share"))


def tacos_monthly(ads_by_type: DataFrame, sales_daily: DataFrame) -> DataFrame:
    """Monthly ad spend over marketplace sales per account (NULL without sales)."""
    keys = ["client_name", "country_name", "month"]
    ads = ads_by_type.filter(F.col("ad_type") == TOTAL).select(
        "client_name", "country_name", C.month_start("report_date").alias("month"),
        F.col("AdSpend").alias("ad_spend"), F.lit(0).cast(WHOLE).alias("total_sales"))
    sales = sales_daily.select(
        "client_name", "country_name", C.month_start("report_date").alias("month"),
        F.lit(0).cast(MONEY_SUM).alias("ad_spend"), F.col("TotalSales").alias("total_sales"))
    agg = ads.unionByName(sales).groupBy(*keys).agg(
        F.coalesce(F.sum("ad_spend"), F.lit(0)).cast(MONEY_SUM).alias("ad_spend"),
        F.coalesce(F.sum("total_sales"), F.lit(0)).cast(WHOLE).alias("total_sales"),
    )
    return agg.withColumn("tacos", C.safe_ratio("ad_spend", "total_sales"))


TOP_CAMPAIGNS = 10


def top_campaigns_by_spend(campaign_fact: DataFrame, k: int = TOP_CAMPAIGNS) -> DataFrame:
    """The k campaigns (ad type, campaign id) with the highest monthly spend per tenant.

    Spend is reduced to one row per campaign and month before ranking, so the
    ranking window sees campaigns, not report rows; the ``<= k`` filter next
    to ``row_number`` becomes a group limit that also runs before the shuffle.
    """
    monthly = (campaign_fact.withColumn("month", C.month_start("report_date"))
               .groupBy("client_name", "month", "ad_type", "campaign_id")
               .agg(F.sum("spend").cast(MONEY_SUM).alias("spend"))
               .filter(F.col("spend").isNotNull()))
    w = Window.partitionBy("client_name", "month").orderBy(
        F.col("spend").desc(), F.col("ad_type").asc_nulls_last(), F.col("campaign_id").asc_nulls_last())
    ranked = monthly.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("client_name", "month", F.col("rank").cast("int"), "ad_type", "campaign_id",
                         "spend")


def spend_reconciliation(campaign_fact: DataFrame, product_fact: DataFrame) -> DataFrame:
    """Campaign-level against product-level spend and sales per account-day and ad type."""
    keys = ["report_date", "client_name", "country_name", "ad_type"]
    null_money = F.lit(None).cast(MONEY_SUM)
    c = campaign_fact.select(*keys, F.col("spend").alias("campaign_spend"), null_money.alias("product_spend"),
                             F.col("sales").alias("campaign_sales"), null_money.alias("product_sales"))
    p = product_fact.select(*keys, null_money.alias("campaign_spend"), F.col("spend").alias("product_spend"),
                            null_money.alias("campaign_sales"), F.col("sales").alias("product_sales"))
    sums = [F.sum(x).cast(MONEY_SUM).alias(x)
            for x in ("campaign_spend", "product_spend", "campaign_sales", "product_sales")]
    agg = c.unionByName(p).groupBy(*keys).agg(*sums)
    return agg.withColumn("spend_gap", (F.col("campaign_spend") - F.col("product_spend")).cast(MONEY_SUM))


# ------------------------------------------------------------------ approximate summaries

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the percentile sketch: rank error at most rows / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_orders(order_fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct orders per account and month from a mergeable sketch."""
    return (order_fact.withColumn("month", C.month_start("order_date"))
            .groupBy("client_name", "country_name", "month")
            .agg(F.approx_count_distinct("amazon_order_id", rsd).cast("double").alias("approx_orders")))


def approx_acos_percentiles(daily: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of daily campaign ACOS per tenant and ad type."""
    rows = daily.filter(F.col("AdSales") > 0)
    return rows.groupBy("client_name", "ad_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("ACOS", 0.5, accuracy).alias("p50_acos"),
        F.percentile_approx("ACOS", 0.9, accuracy).alias("p90_acos"),
    )

