"""What to change after looking at the marts: alert limits to set, ad spend to save."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerpulse.functions import columns as C
from sellerpulse.operators.scoring import attach_thresholds, change, status
from sellerpulse.plans.alerts import ACCOUNT_RATIOS, low_buy_box
from sellerpulse.plans.facts import MONEY_SUM, SD, SP
from sellerpulse.plans.marts import PRODUCT

# Threshold KPIs that get a proposal, and the account KPI that each limits.
PROPOSED = {k: k for k in ("AdSpend", "AdSales", "AdImpressions", "TotalSales", "Orders", "Units", "Clicks",
                           "ACOS", "TACOS", "AdCR", "AdCTR")} | {
    "AOV": "AdAOV", "UnitPrice": "AdUnitPrice", "UnitsPerOrder": "AdUnitsPerOrder"}


def _week_before(kpi: str) -> str:
    """SQL for an account KPI a week (seven rows) earlier; a ratio comes from its parts."""
    parts = {r.name: (r.num, r.den) for r in ACCOUNT_RATIOS}.get(kpi)
    if parts is None:
        return f"cast({kpi}_lag1w as double)"
    num, den = map(_week_before, parts)
    return f"case when {den} != 0 then {num} / {den} end"


def threshold_proposals(daily: DataFrame, thresholds: DataFrame, quiet: float = 0.9) -> DataFrame:
    """Limits per account, month of the year and KPI under which ``quiet`` of the days raise no alert.

    ``daily`` is the account mart, ``thresholds`` today's limits. Each proposed
    limit is the smallest move against the week before that the quiet days
    don't exceed. Days that can't be compared (no value, or none or zero a week
    before) are left out. ``alert_days_now`` is NULL where a limit is missing.
    A window holds one account's days of one month of the year.
    """
    entries = ", ".join(
        f"named_struct('kpi_name', '{name}', 'x', cast({kpi} as double), 'b', {_week_before(kpi)}, "
        f"'thv', thv_{name}, 'thp', thp_{name})" for name, kpi in PROPOSED.items())
    group = ["client_name", "country_name", "month", "kpi_name"]
    among = f"over (partition by {', '.join(group)})"
    dated = attach_thresholds(daily.filter("report_date is not null"), thresholds, "left")
    return (dated.select("client_name", "country_name", C.month_name("report_date").alias("month"),
                         F.expr(f"inline(array({entries}))"))
            .filter("x is not null and b != 0")
            .selectExpr("*", f"{change('x', 'b', 'zero')} as v", "abs(x - b) as gap")
            .selectExpr(*group, "abs(v) as move", "gap",
                        f"case when thv is not null and thp is not null then {status('x', 'b', 'v', 'thv', 'thp')} end as now")
            .selectExpr("*", f"percentile_disc({quiet}) within group (order by gap) {among} as threshold_value",
                        f"percentile_disc({quiet}) within group (order by move) {among} as threshold_percent")
            .groupBy(*group).agg(
                F.count(F.lit(1)).alias("days"),
                F.first("threshold_value").alias("threshold_value"),
                F.first("threshold_percent").alias("threshold_percent"),
                F.expr("sum(abs(now))").cast("bigint").alias("alert_days_now"),
                F.expr("count_if(move > threshold_percent and gap > threshold_value)").alias("alert_days_proposed")))


def wasted_ad_spend(product_fact: DataFrame, stock: DataFrame, sessions: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Monthly ad spend per product, and how much of it fell on days when the product could hardly sell.

    Such a day is one without stock or, with stock, one whose buy-box share is
    below the tenant's limit. Days without stock or traffic rows, or without a
    limit, aren't held against the product. Spend is summed per product-day
    first, and only the days to blame are joined to it.
    """
    day = list(PRODUCT)
    spend = (product_fact.filter(F.col("ad_type").isin(SP, SD) & F.col("report_date").isNotNull() & F.col("asin").isNotNull())
             .groupBy(*day).agg(F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY_SUM).alias("spend")))
    sold_out = stock.groupBy(*day).agg(F.sum("StockUnits").alias("units")).filter("units = 0")
    outbid = attach_thresholds(sessions, thresholds.select("client_name", "countryname", "month", "thp_BuyBoxPercent")).filter(low_buy_box())
    blamed = (spend.join(sold_out.select(*day, F.lit(True).alias("sold_out")), day, "left")
              .join(outbid.select(*day, F.lit(True).alias("outbid")), day, "left"))

    def total(when: str, name: str) -> F.Column:
        return F.expr(f"coalesce(sum(spend) filter (where {when}), 0)").cast(MONEY_SUM).alias(name)

    product = ["month", "client_name", "country_name", "asin"]
    return (blamed.withColumn("month", C.month_start("report_date")).groupBy(*product).agg(
        total("true", "ad_spend"), total("sold_out", "out_of_stock_spend"),
        total("sold_out is null and outbid", "buy_box_lost_spend"))
        .withColumn("wasted_share", C.safe_ratio(F.col("out_of_stock_spend") + F.col("buy_box_lost_spend"), "ad_spend")))
