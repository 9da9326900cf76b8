"""Baselines, change and threshold status: one scorer for every grain.

A ``ScoreSpec`` lists a grain's series dimensions, base metrics, ratios and
threshold families. The scorer adds history columns in one window pass,
attaches the tenant's monthly thresholds, stacks the five baseline comparisons with one generator instead
of five unions, and derives change and status for every KPI in one select.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerpulse.functions import columns as C
from sellerpulse.operators import history as H

# The 18 threshold KPI names of the long threshold table.
THRESHOLD_KPIS = (
    "ACOS", "AdSpend", "AOV", "AvgOfferCount", "AdCR", "AdCTR", "AdImpressions", "Orders",
    "UnitPrice", "ReturnRate", "ReturnedUnits", "BuyBoxPercent", "AdSales", "TotalSales",
    "TACOS", "Clicks", "Units", "UnitsPerOrder",
)

# Comparison labels, in output order.
LAST_4_WEEKS = "Last 4 SDLW Avg"
LAST_WEEK = "SDLW"
LAST_YEAR = "SDLY"
LAST_30 = "Last 30d Avg"
LAST_90 = "Last 90d Avg"
COMPARISONS = (LAST_4_WEEKS, LAST_WEEK, LAST_YEAR, LAST_30, LAST_90)


@dataclass(frozen=True)
class Ratio:
    """A ratio KPI: num * scale / den."""

    name: str
    num: str
    den: str
    scale: float = 1.0


@dataclass(frozen=True)
class ScoreSpec:
    """How one grain is scored.

    history:    'calendar' (lags by date, means over rows present in the last
                n days) or 'rows' (lags and means by row position).
    ratio_rule: 'fallback' (scale when den is 0 and num > 0, else 0) or
                'safe' (NULL when den is 0).
    change:     'one' (undefined change is 1 when x != 0) or 'zero'.
    """

    dims: tuple[str, ...]
    metrics: tuple[str, ...]
    ratios: tuple[Ratio, ...]
    families: Mapping[str, str]
    history: str = "calendar"
    ratio_rule: str = "fallback"
    change: str = "one"
    date_col: str = "report_date"
    triggers: tuple[str, ...] = field(default_factory=tuple)

    @property
    def kpis(self) -> tuple[str, ...]:
        return self.metrics + tuple(r.name for r in self.ratios)


def threshold_pivot(thresholds: DataFrame, kpis: Sequence[str] = THRESHOLD_KPIS) -> DataFrame:
    """One row per (tenant, country, month) with thv_<KPI> and thp_<KPI> limits.

    Repeated rows are summed; a KPI without rows gives NULL. One aggregation
    with conditional sums, so the long table is shuffled once.
    """
    aggs = []
    for k in kpis:
        hit = F.col("kpi_name") == F.lit(k)
        aggs.append(F.sum(F.when(hit, F.col("threshold_value"))).alias(f"thv_{k}"))
        aggs.append(F.sum(F.when(hit, F.col("threshold_percent"))).alias(f"thp_{k}"))
    return thresholds.groupBy("client_name", "countryname", "month").agg(*aggs)


def history_column(m: str, tag: str) -> str:
    """Name of a history column: tag is l<n> (lag) or a<n> (mean)."""
    return f"__h_{m}_{tag}"


_hist = history_column


def with_history(df: DataFrame, spec: ScoreSpec) -> DataFrame:
    """Add lag and mean columns for every base metric in one window pass.

    All metrics of an earlier day are fetched together, as one value. Day numbers are a column
    of their own, so that all windows share one shuffle and sort.
    """
    if spec.history not in ("calendar", "rows"):
        raise ValueError(f"unknown history kind {spec.history!r}")
    calendar, day = spec.history == "calendar", F.struct(*spec.metrics)
    columns, w = df.columns, H.row_window(spec.dims, spec.date_col)
    if calendar:
        number = F.unix_date(spec.date_col)
        df = df.withColumns({"__day": number, "__undated": number.isNull()})
        w = Window.partitionBy(*spec.dims, "__undated").orderBy("__day")
    lags = [(H.calendar_lag(day, w, n, spec.date_col) if calendar else F.lag(day, n).over(w)).alias(f"__lag{n}")
            for n in H.LAGS]
    # Sums of doubles depend on their order, so their means are taken directly.
    rough = [m for m in spec.metrics if isinstance(df.schema[m].dataType, (T.DoubleType, T.FloatType))]
    names = {(m, n): _hist(m, f"a{n}") for n in H.AVERAGE_DAYS for m in spec.metrics}
    direct = [(H.mean_or_null(*H.trailing_sum_count(m, w, n, spec.date_col)) if calendar else H.row_average(m, w, n)).alias(name)
              for (m, n), name in names.items() if m in rough]
    known = H.with_trailing_means(df.select("*", *lags, *direct), [m for m in spec.metrics if m not in rough], w,
                                  {k: name for k, name in names.items() if k[0] not in rough}, calendar, spec.date_col)
    return known.selectExpr(
        *columns, *[f"coalesce({name}, 0D) as {name}" if calendar else name for name in names.values()],
        *[f"coalesce(__lag{n}.{m}, 0) as {_hist(m, f'l{n}')}" for m in spec.metrics for n in H.LAGS])


def _baseline_value(m: str, label: str) -> str:
    """SQL for one metric's baseline."""
    tags = {LAST_4_WEEKS: ("l7", "l14", "l21", "l28"), LAST_WEEK: ("l7",), LAST_YEAR: ("l364",),
            LAST_30: ("a30",), LAST_90: ("a90",)}[label]
    parts = " + ".join(f"cast({_hist(m, tag)} as double)" for tag in tags)
    return f"({parts}) / {len(tags)}D"


def stack_baselines(df: DataFrame, spec: ScoreSpec) -> DataFrame:
    """Five rows per input row, one per comparison, with base_<metric> columns.

    Ratio baselines are computed from baseline numerator and denominator,
    never as means of daily ratios.
    """
    hist_cols = {_hist(m, t) for m in spec.metrics
                 for t in [f"l{n}" for n in H.LAGS] + [f"a{n}" for n in H.AVERAGE_DAYS]}
    keep = [c for c in df.columns if c not in hist_cols]
    # Values are computed before the rows are multiplied, so the generator only arranges them.
    values = df.selectExpr(*keep, *[f"{_baseline_value(m, label)} as __base{i}_{m}"
                                    for i, label in enumerate(COMPARISONS) for m in spec.metrics])
    structs = ", ".join(
        f"named_struct('comparison_type', '{label}', " + ", ".join(f"'base_{m}', __base{i}_{m}" for m in spec.metrics) + ")"
        for i, label in enumerate(COMPARISONS))
    stacked = values.select(*keep, F.expr(f"inline(array({structs}))"))
    return stacked.selectExpr("*", *[f"{_baseline_ratio(r, spec.ratio_rule)} as base_{r.name}" for r in spec.ratios])


def _baseline_ratio(r: Ratio, rule: str) -> str:
    """SQL for a ratio of two baselines, which are doubles."""
    num, den = f"base_{r.num}", f"base_{r.den}"
    undefined = f"coalesce({den}, 0) = 0"
    if rule == "safe":
        return f"case when not ({undefined}) then {num} / {den} * {r.scale}D end"
    return (f"case when {undefined} and {num} > 0 then {r.scale}D "
            f"when {undefined} or {num} is null then 0D else {num} * {r.scale}D / {den} end")


def limits_as_doubles(pivot: DataFrame) -> DataFrame:
    """The pivoted limits as scoring compares them, converted here once and not for every row they are joined to."""
    return pivot.selectExpr(*[f"cast({c} as double) as {c}" if c.startswith(("thv_", "thp_")) else c for c in pivot.columns])


def attach_thresholds(df: DataFrame, pivot: DataFrame, how: str = "inner",
                      date_col: str = "report_date") -> DataFrame:
    """Join each row with its tenant's limits for the row's month name.

    The pivot grows with tenants x countries x 12, not with report volume, so
    adaptive execution broadcasts it where its measured bytes allow.
    """
    p = pivot.withColumnRenamed("client_name", "__t_client")
    cond = (
        (F.col("client_name") == F.col("__t_client"))
        & (F.col("country_name") == F.col("countryname"))
        & (C.month_name(date_col) == F.col("month"))
    )
    return df.join(p, cond, how).drop("__t_client", "countryname", "month")


def change(x: str, b: str, rule: str) -> str:
    """SQL for the relative change of x against baseline b, both doubles."""
    if rule == "one":
        return f"case when {b} != 0 then ({x} - {b}) / {b} when {x} != 0 then 1D else 0D end"
    return f"coalesce(case when {b} != 0 then ({x} - {b}) / {b} end, 0D)"


def status(x: str, b: str, var: str, thv: str, thp: str) -> str:
    """SQL for -1 / +1 when the change passes the relative limit and the gap the absolute one, else 0."""
    gap = f"abs({x} - {b}) > cast({thv} as double)"
    return (f"case when {var} < -cast({thp} as double) and {gap} then -1 "
            f"when {var} > cast({thp} as double) and {gap} then 1 else 0 end")


def score(df: DataFrame, spec: ScoreSpec) -> DataFrame:
    """Add var_<KPI> and status_<KPI> for every KPI (needs base_ and thv_/thp_ columns).

    The formulas are SQL text: with dozens of KPIs, building each from column
    objects would take longer than running the query on a small table.
    """
    changes = df.selectExpr("*", *[
        f"{change(f'cast({k} as double)', f'base_{k}', spec.change)} as var_{k}" for k in spec.kpis])
    return changes.selectExpr("*", *[
        status(f"cast({k} as double)", f"base_{k}", f"var_{k}", f"thv_{spec.families[k]}", f"thp_{spec.families[k]}")
        + f" as status_{k}" for k in spec.kpis])


def any_status(kpis: Sequence[str]) -> Column:
    """True when one of the KPIs has a non-zero status."""
    return F.expr(" or ".join(f"status_{k} != 0" for k in kpis) or "false")
