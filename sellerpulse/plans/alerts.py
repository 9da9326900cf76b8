"""Baselines, change, status and alerts for the campaign, product and account grains.

All three grains run the same scorer (``operators.scoring``) with their own
spec: which metrics get baselines, how ratios and changes treat an undefined
division, how history is counted, and which statuses raise an alert.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerpulse.operators.scoring import (
    LAST_WEEK,
    Ratio,
    ScoreSpec,
    any_status,
    attach_thresholds,
    history_column,
    limits_as_doubles,
    score,
    stack_baselines,
    with_history,
)
from sellerpulse.plans.marts import ACCOUNT, CAMPAIGN_SERIES, WHOLE, with_organic

# ---------------------------------------------------------------- campaign

CAMPAIGN_SPEC = ScoreSpec(
    dims=CAMPAIGN_SERIES,
    metrics=("AdSales", "AdSpend", "AdOrders", "AdClicks", "AdImpressions"),
    ratios=(
        Ratio("ACOS", "AdSpend", "AdSales"),
        Ratio("AdCR", "AdOrders", "AdClicks"),
        Ratio("AdCTR", "AdClicks", "AdImpressions"),
    ),
    families={"AdSales": "AdSales", "AdSpend": "AdSpend", "AdOrders": "Orders",
              "AdClicks": "Clicks", "AdImpressions": "AdImpressions", "ACOS": "ACOS",
              "AdCR": "AdCR", "AdCTR": "AdCTR"},
    # AdCTR is reported but never raises an alert.
    triggers=("AdSales", "AdSpend", "AdOrders", "AdClicks", "AdImpressions", "ACOS", "AdCR"),
)

CAMPAIGN_KEYS = ("report_date",) + CAMPAIGN_SERIES


def _kpi_triplets(spec: ScoreSpec) -> list[str]:
    out = []
    for k in spec.kpis:
        out += [k, f"var_{k}", f"status_{k}"]
    return out


def campaign_baselines(daily: DataFrame) -> DataFrame:
    """Five baselines per campaign-day and KPI (ratios from baseline parts)."""
    spec = CAMPAIGN_SPEC
    stacked = stack_baselines(with_history(daily, spec), spec)
    return stacked.select(*CAMPAIGN_KEYS, "comparison_type",
                          *[f"base_{k}" for k in spec.kpis])


def campaign_change_status(daily: DataFrame, thresholds: DataFrame, how: str = "inner") -> DataFrame:
    """Change and status of every campaign KPI against every baseline.

    Thresholds are attached to the daily rows before the five-way stack, so
    the join sees a fifth of the rows.
    """
    spec = CAMPAIGN_SPEC
    df = attach_thresholds(with_history(daily, spec), limits_as_doubles(thresholds), how)
    scored = score(stack_baselines(df, spec), spec)
    return scored.select(*CAMPAIGN_KEYS, "comparison_type", *_kpi_triplets(spec))


def campaign_alerts(daily: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Campaign comparisons where a trigger KPI crossed its threshold."""
    return campaign_change_status(daily, thresholds).filter(any_status(CAMPAIGN_SPEC.triggers))


def campaign_alerts_of(daily: DataFrame, thresholds: DataFrame, wanted: str, apart: Sequence[str] = ()) -> DataFrame:
    """The same for the campaign-days where ``wanted`` is true; all of ``daily`` counts as history.

    Rows that differ in a column of ``apart`` are no history of each other.
    """
    spec = replace(CAMPAIGN_SPEC, dims=(*CAMPAIGN_SERIES, *apart))
    df = attach_thresholds(with_history(daily, spec).filter(wanted).drop(wanted), limits_as_doubles(thresholds))
    return score(stack_baselines(df, spec), spec).select(
        *CAMPAIGN_KEYS, *apart, "comparison_type", *_kpi_triplets(spec)).filter(any_status(spec.triggers))


def campaign_wow_alerts(daily: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Campaign alerts against the same day last week."""
    return campaign_alerts(daily, thresholds).filter(F.col("comparison_type") == LAST_WEEK)


# ---------------------------------------------------------------- product

PRODUCT_SERIES = ("client_name", "country_name", "asin", "product_name", "Link", "ad_type")
PRODUCT_KEYS = ("report_date",) + PRODUCT_SERIES
PRODUCT_PASS_THROUGH = ("ReturnedUnits", "StockUnits", "AvgUnitsSold", "ReturnRate", "DaysCoverage")

PRODUCT_SPEC = ScoreSpec(
    dims=PRODUCT_SERIES,
    metrics=("TotalSales", "Units", "Orders", "Clicks", "AdSales", "AdSpend", "AdOrders",
             "AdClicks", "AdImpressions", "BuyBoxPercent"),
    ratios=(
        Ratio("ACOS", "AdSpend", "AdSales"),
        Ratio("AdCR", "AdOrders", "AdClicks"),
        # Product click-through uses detail-page sessions over ad impressions.
        Ratio("AdCTR", "Clicks", "AdImpressions"),
    ),
    families={"TotalSales": "TotalSales", "Units": "Units", "Orders": "Orders",
              "Clicks": "Clicks", "AdSales": "AdSales", "AdSpend": "AdSpend",
              "AdOrders": "Orders", "AdClicks": "Clicks", "AdImpressions": "AdImpressions",
              "BuyBoxPercent": "BuyBoxPercent", "ACOS": "ACOS", "AdCR": "AdCR",
              "AdCTR": "AdCTR"},
    triggers=("AdSales", "AdOrders", "AdCR", "AdClicks", "AdImpressions", "ACOS", "AdSpend"),
)


def low_buy_box(buy_box: str = "BuyBoxPercent") -> F.Column:
    """Buy-box share (a fraction) below its 0-100 limit."""
    return F.col(buy_box) < F.col("thp_BuyBoxPercent").cast("double") / F.lit(100.0)


def level_alert(buy_box: str = "BuyBoxPercent", return_rate: str = "ReturnRate") -> F.Column:
    """Buy-box share below its limit, or return rate above its own."""
    high_returns = F.col(return_rate) > F.col("thp_ReturnRate").cast("double")
    return F.coalesce(low_buy_box(buy_box), F.lit(False)) | F.coalesce(high_returns, F.lit(False))


def product_level_alerts(daily: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Product-days whose buy-box share or return rate broke the tenant's monthly limit."""
    df = attach_thresholds(daily, thresholds.select(
        "client_name", "countryname", "month", "thp_BuyBoxPercent", "thp_ReturnRate"))
    return df.filter(level_alert()).select(
        "report_date", "client_name", "country_name", "asin", "product_name", "ad_type",
        "BuyBoxPercent", "ReturnRate",
        F.col("thp_BuyBoxPercent").cast("double").alias("thp_BuyBoxPercent"),
        F.col("thp_ReturnRate").cast("double").alias("thp_ReturnRate"),
    )


def product_alerts(daily: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Product comparisons where a trigger KPI crossed its threshold, plus level alerts.

    A series is (tenant, country, ASIN, product name, link, ad type); the
    sales, traffic and stock metrics repeat per ad type and must not be summed
    across ad types.
    """
    spec = PRODUCT_SPEC
    df = attach_thresholds(with_history(daily, spec), limits_as_doubles(thresholds))
    scored = score(stack_baselines(df, spec), spec)
    picked = scored.filter(any_status(spec.triggers) | level_alert())
    return picked.select(
        *PRODUCT_KEYS, "comparison_type", *_kpi_triplets(spec), *PRODUCT_PASS_THROUGH,
        (F.col("thp_BuyBoxPercent").cast("double") / F.lit(100.0)).alias("thp_BuyBoxPercent"),
        F.col("thp_ReturnRate").cast("double").alias("thp_ReturnRate"),
    )


# ---------------------------------------------------------------- account

AD_SUFFIXES = ("", "_SponsoredProduct", "_SponsoredBrands", "_SponsoredDisplay")
AD_BASE = ("AdSpend", "AdSales", "AdImpressions", "AdClicks", "AdOrders", "AdUnits")
ACCOUNT_METRICS = tuple(f"{m}{s}" for m in AD_BASE for s in AD_SUFFIXES) + (
    "TotalSales", "Units", "Orders", "Clicks", "OrganicSales", "OrganicUnits", "OrganicOrders")

# Ad ratios per ad type: (name, numerator, denominator).
AD_RATIOS = (
    ("ACOS", "AdSpend", "AdSales"),
    ("AdAOV", "AdSales", "AdOrders"),
    ("AdCR", "AdOrders", "AdClicks"),
    ("AdCTR", "AdClicks", "AdImpressions"),
    ("AdUnitPrice", "AdSales", "AdUnits"),
    ("AdUnitsPerOrder", "AdUnits", "AdOrders"),
)
ACCOUNT_RATIOS = tuple(Ratio(f"{n}{s}", f"{a}{s}", f"{b}{s}")
                       for n, a, b in AD_RATIOS for s in AD_SUFFIXES) + (
    Ratio("OrganicAOV", "OrganicSales", "OrganicOrders"),
    Ratio("OrganicUnitPrice", "OrganicSales", "OrganicUnits"),
    Ratio("OrganicUnitsPerOrder", "OrganicUnits", "OrganicOrders"),
    Ratio("TACOS", "AdSpend", "TotalSales"),
)

# Threshold family of each account KPI before its ad-type suffix.
ACCOUNT_FAMILY = {
    "AdSpend": "AdSpend", "AdSales": "AdSales", "AdImpressions": "AdImpressions",
    "AdClicks": "Clicks", "AdOrders": "Orders", "AdUnits": "Units",
    "TotalSales": "TotalSales", "Units": "Units", "Orders": "Orders", "Clicks": "Clicks",
    "OrganicSales": "AdSales", "OrganicUnits": "Units", "OrganicOrders": "Orders",
    "ACOS": "ACOS", "AdAOV": "AOV", "AdCR": "AdCR", "AdCTR": "AdCTR",
    "AdUnitPrice": "UnitPrice", "AdUnitsPerOrder": "UnitsPerOrder",
    "OrganicAOV": "AOV", "OrganicUnitPrice": "UnitPrice", "OrganicUnitsPerOrder": "UnitsPerOrder",
    "TACOS": "TACOS",
}

ACCOUNT_SPEC = ScoreSpec(
    dims=("client_name", "country_name"),
    metrics=ACCOUNT_METRICS,
    ratios=ACCOUNT_RATIOS,
    families={k: ACCOUNT_FAMILY[k.split("_")[0]] for k in
              ACCOUNT_METRICS + tuple(r.name for r in ACCOUNT_RATIOS)},
    history="rows",
    ratio_rule="safe",
    change="zero",
)


def account_base(sales: DataFrame, ads: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per account-day with sales: the 31 base metrics and 28 ratios.

    ``sales``, ``ads`` (in total and per ad type) and ``sessions`` have one row
    per account-day. Days with ads but no sales row are absent, as in the
    organic split. Ratios are 0 when undefined.
    """
    df = with_organic(sales.join(ads, on=list(ACCOUNT), how="left").join(sessions, on=list(ACCOUNT), how="left"))
    base = df.select(*ACCOUNT, *ACCOUNT_METRICS)
    return base.selectExpr("*", *[
        f"coalesce(case when {r.den} != 0 then cast({r.num} as double) / cast({r.den} as double) end, 0D) as {r.name}"
        for r in ACCOUNT_RATIOS])


HISTORY_SUFFIX = {"l7": "lag1w", "l14": "lag2w", "l21": "lag3w", "l28": "lag4w",
                  "l364": "lag52w", "a30": "30Avg", "a90": "90Avg"}


def account_daily(base: DataFrame) -> DataFrame:
    """The account mart: base metrics, ratios and row-based history of each base metric.

    Lags count rows of the account's own series (a missing day shifts them)
    and are 0 when missing; moving means cover the previous 30 and 90 rows.
    """
    hist = with_history(base, ACCOUNT_SPEC)
    renames = []
    for m in ACCOUNT_METRICS:
        for tag, suffix in HISTORY_SUFFIX.items():
            renames.append(F.col(history_column(m, tag)).alias(f"{m}_{suffix}"))
    return hist.select(*base.columns, *renames)


EPSILON = 1e-7


def _display(c: str) -> str:
    """Zero or NULL shown as a tiny positive value, so gauges never divide by zero."""
    return f"coalesce(nullif({c}, 0D), {EPSILON}D)"


# A gauge's scale and the span of its change, by status: an alert downwards, none, one upwards.
GAUGE_SCALE = {-1: 0.6, 0: 0.8, 1: 1.4}
CHANGE_SPAN = {-1: -0.4, 0: 0.2, 1: 0.4}


def _by_status(values: dict[int, float], state: str) -> str:
    return f"case {state} " + " ".join(f"when {n} then {x}D" for n, x in values.items()) + " end"


def gauge_columns(k: str) -> list[str]:
    """SQL for the display value, change, status and the two gauge targets of one KPI.

    Target1 is the displayed value over the gauge's scale. Target2 is the
    change, before a zero is replaced for display, over its span; without an
    alert its direction doesn't show.
    """
    shown, var, state = _display(f"cast({k} as double)"), f"var_{k}", f"coalesce(status_{k}, 0)"
    return [
        f"{shown} as {k}",
        f"{_display(var)} as {var}",
        f"{state} as status_{k}",
        f"{shown} / {_by_status(GAUGE_SCALE, state)} as Target1_{k}",
        f"if({state} = 0, abs({var}), {var}) / {_by_status(CHANGE_SPAN, state)} as Target2_{k}",
    ]


def account_kpi_tree(daily: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Every account-day against five baselines: 59 KPIs with value, change,
    status and two gauge targets. All rows are kept (no alert filter)."""
    spec = ACCOUNT_SPEC
    renamed = daily.select(*ACCOUNT, *spec.kpis, *[
        F.col(f"{m}_{suffix}").alias(history_column(m, tag))
        for m in spec.metrics for tag, suffix in HISTORY_SUFFIX.items()
    ])
    df = attach_thresholds(renamed, limits_as_doubles(thresholds))
    scored = score(stack_baselines(df, spec), spec)
    return scored.selectExpr(*ACCOUNT, "comparison_type", *[c for k in spec.kpis for c in gauge_columns(k)])


def account_gauge_targets(tree: DataFrame) -> DataFrame:
    """The KPI tree in long form: one row per account-day, comparison and KPI."""
    kpis = ACCOUNT_SPEC.kpis
    entries = ", ".join(
        f"named_struct('kpi', '{k}', 'value', {k}, 'var', var_{k}, 'status', status_{k}, "
        f"'target1', Target1_{k}, 'target2', Target2_{k})" for k in kpis)
    return tree.select(*ACCOUNT, "comparison_type", F.expr(f"inline(array({entries}))"))



# ---------------------------------------------------------------- digest

DIGEST_KEYS = ("grain", "report_date", "client_name", "country_name", "comparison_type", "kpi", "direction")


def _alert_counts(df: DataFrame, grain: str, kpis: tuple[str, ...]) -> DataFrame:
    counts = df.groupBy("report_date", "client_name", "country_name", "comparison_type").agg(*[
        F.count_if(F.expr(f"status_{k} {sign} 0")).alias(f"{direction}_{k}")
        for k in kpis for direction, sign in (("up", ">"), ("down", "<"))])
    entries = ", ".join(f"named_struct('kpi', '{k}', 'direction', '{direction}', 'alerts', {direction}_{k})"
                        for k in kpis for direction in ("up", "down"))
    return counts.select(F.lit(grain).alias("grain"), *counts.columns[:4], F.expr(f"inline(array({entries}))")).filter("alerts > 0")


def alert_digest(campaign_alerts_df: DataFrame, product_alerts_df: DataFrame) -> DataFrame:
    """Alert counts per grain, account-day, comparison, KPI and direction ('up' or 'down').

    Every non-zero KPI status of an alert row counts once; this is the shape
    of a daily notification digest. All KPIs of an alert row are counted together, and only
    the counts are unpivoted.
    """
    counts = _alert_counts(campaign_alerts_df, "campaign", CAMPAIGN_SPEC.kpis).unionByName(
        _alert_counts(product_alerts_df, "product", PRODUCT_SPEC.kpis))
    return counts.select(*DIGEST_KEYS, "alerts")


# ---------------------------------------------------------------- drivers

DRIVER_KPIS = ("AdSpend", "AdSales", "AdOrders")
ALERT = ("report_date", "client_name", "country_name", "kpi_name")


def account_alert_drivers(tree: DataFrame, campaigns: DataFrame) -> DataFrame:
    """The campaigns behind each account-level ad alert against last week, by how much they moved it.

    ``tree`` is the account KPI tree, ``campaigns`` the daily campaign KPIs. Each
    campaign-day counts once as a value and, seven days on, once as last week's
    value, so both meet in one aggregation without a self-join. Windows hold the
    campaigns of one account, day and KPI.
    """
    status = {k: f"status_{k}" for k in DRIVER_KPIS}
    alerts = (tree.filter(F.col("comparison_type") == LAST_WEEK).select(*ACCOUNT, *status.values())
              .filter(" or ".join(f"{c} != 0" for c in status.values())))
    sides = {"value": "report_date", "last_week": "date_add(report_date, 7)"}
    days = ", ".join(f"named_struct('report_date', {day}, " + ", ".join(
        f"'{s}_{k}', cast({k if s == side else 0} as decimal(28,0))" for k in DRIVER_KPIS for s in sides) + ")"
        for side, day in sides.items())
    moved = (campaigns.select(*CAMPAIGN_SERIES, F.expr(f"inline(array({days}))"))
             .groupBy("report_date", *CAMPAIGN_SERIES)
             .agg(*[F.sum(f"{s}_{k}").cast(WHOLE).alias(f"{s}_{k}") for k in DRIVER_KPIS for s in sides])
             .filter(" or ".join(f"value_{k} != last_week_{k}" for k in DRIVER_KPIS)))
    # The KPIs share a row until campaigns and alerts have met, so that each row is shuffled once and not per KPI.
    kpis = ", ".join(f"named_struct('kpi_name', '{k}', 'status', {c}, 'value', value_{k}, 'last_week', last_week_{k})"
                     for k, c in status.items())
    drivers = (moved.join(alerts, list(ACCOUNT)).select(*ACCOUNT, *CAMPAIGN_SERIES[2:], F.expr(f"inline(array({kpis}))"))
               .withColumn("change", (F.col("value") - F.col("last_week")).cast(WHOLE)).filter("status != 0 and change != 0"))
    alert = Window.partitionBy(*ALERT)
    total = F.sum("change").over(alert)
    return drivers.select(
        *ALERT, "status", "campaign_id", "campaign_name", "ad_type", "value", "last_week", "change",
        F.rank().over(alert.orderBy((F.col("change") * F.col("status")).desc())).cast("bigint").alias("driver_rank"),
        F.when(total != 0, F.col("change").cast("double") / total.cast("double")).alias("share"))


# ---------------------------------------------------------------- restatements

def alert_restatements(then: DataFrame, now: DataFrame, known_at: dt.datetime) -> DataFrame:
    """Campaign alerts that were added, withdrawn or changed since ``known_at``.

    ``then`` holds the alerts as they stood at that instant (UTC), ``now`` the
    current ones. Alerts of earlier days count, and only changes of status.
    """
    sides = [df.filter(F.col("report_date") < F.lit(known_at.date())).select(
        *CAMPAIGN_KEYS, "comparison_type", F.lit(now_side).alias("now"), *[f"status_{k}" for k in CAMPAIGN_SPEC.triggers])
        for df, now_side in ((then, False), (now, True))]
    return restated(sides[0].unionByName(sides[1]))


def restated(found: DataFrame) -> DataFrame:
    """The same for the alerts of both states in one table, where ``now`` marks the current ones."""
    keys = [*CAMPAIGN_KEYS, "comparison_type"]
    kpis = CAMPAIGN_SPEC.triggers
    sides = {"then": ~F.col("now"), "now": F.col("now")}
    both = found.groupBy(*keys).agg(
        *[F.max(of).alias(f"__{s}") for s, of in sides.items()],
        *[F.coalesce(F.max(F.when(sides[s], F.col(f"status_{k}"))), F.lit(0)).cast("int").alias(f"{s}_{k}") for k in kpis for s in sides])
    changed = " or ".join(f"then_{k} != now_{k}" for k in kpis)
    outcome = F.expr(f"case when not __then then 'added' when not __now then 'withdrawn' when {changed} then 'changed' end")
    return (both.withColumn("outcome", outcome).filter("outcome is not null")
            .select(*keys, "outcome", *[f"{s}_{k}" for k in kpis for s in ("then", "now")]))


# ---------------------------------------------------------------- streaks

STREAK_KEYS = CAMPAIGN_SERIES + ("kpi", "direction")


def campaign_alert_streaks(change_status: DataFrame, comparison: str = LAST_WEEK) -> DataFrame:
    """Runs of consecutive days on which a campaign KPI kept alerting in one direction.

    From the campaign change-and-status rows of one comparison, every non-zero
    KPI status is a (series, KPI, direction, day); consecutive days form one
    run (gaps and islands: day number minus the row's rank is constant within
    a run). A series has one row per day, so each window partition is bounded
    by the number of days.
    """
    spec = CAMPAIGN_SPEC
    entries = [F.struct(F.lit(k).alias("kpi"), F.col(f"status_{k}").alias("status")) for k in spec.kpis]
    hits = (change_status.filter(F.col("comparison_type") == comparison)
            .select("report_date", *CAMPAIGN_SERIES, F.inline(F.array(*entries)))
            .filter(F.col("status") != 0)
            .withColumn("direction", F.when(F.col("status") > 0, F.lit("up")).otherwise(F.lit("down"))))
    order = Window.partitionBy(*STREAK_KEYS).orderBy("report_date")
    island = F.unix_date("report_date") - F.row_number().over(order)
    runs = hits.withColumn("__island", island).groupBy(*STREAK_KEYS, "__island").agg(
        F.min("report_date").alias("start_date"),
        F.max("report_date").alias("end_date"),
        F.count(F.lit(1)).alias("days"),
    )
    return runs.drop("__island")
