"""Physical-plan checks: no Python UDFs, no Cartesian products, one shuffle per history pass."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import re

import pytest

from sellerpulse import jobs
from sellerpulse.plans import alerts, marts, monthly

PLANNED_JOBS = [
    "stage_orders", "stage_catalog", "order_fact", "product_ad_fact", "campaign_ad_fact",
    "traffic_fact", "campaign_daily", "calendar_lags", "trailing_average", "row_lags",
    "campaign_alerts", "product_daily", "product_alerts", "account_kpi_tree", "account_gauge_targets",
    "spend_reconciliation", "top_campaigns_by_spend", "return_rate_monthly", "days_of_cover",
    "threshold_coverage", "redelivery_changes", "load_time_ties", "alert_digest",
]


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def exchanges(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, flags=re.M))


@pytest.mark.parametrize("name", PLANNED_JOBS)
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, root, name):
    plan = physical_plan(getattr(jobs, name)(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_history_is_one_shuffle(spark, root):
    daily = jobs.campaign_daily(spark, root)
    base = exchanges(physical_plan(daily))
    assert exchanges(physical_plan(monthly.calendar_lags(daily))) == base + 1
    assert exchanges(physical_plan(alerts.campaign_baselines(daily))) == base + 1


def test_load_time_cutoff_is_pushed_into_the_scan(spark, root):
    from pyspark.sql import functions as F

    from sellerpulse.plans import staging
    from sellerpulse.sources.reports import read_table

    raw = read_table(spark, root, "sp_campaign_report")
    plan = physical_plan(staging.stage(raw.filter(F.col("load_ms") >= 1_700_000_000_000), staging.SP_CAMPAIGNS))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(load_ms,1700000000000\)", plan)


def test_shard_catalog_reads_two_columns(spark, root):
    plan = physical_plan(jobs.shard_catalog(spark, root))
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert schemas == {"struct<shard:string,load_ms:bigint>"}


def test_order_fact_shuffles_only_the_columns_it_needs(spark, root):
    plan = physical_plan(jobs.order_fact(spark, root))
    shuffled = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan, flags=re.M)
    assert shuffled and not any("buyer_company_name" in columns for columns in shuffled)


def test_sales_marts_are_the_same_from_order_days(spark):
    """Summed once per day and product, orders give every mart the values that single lines do."""
    lines = spark.range(200).selectExpr(
        "date_add(date'2024-05-01', cast(id % 5 as int)) as order_date", "if(id % 11 = 0, null, 'acme') as client_name",
        "'Canada' as country_name", "concat('A', id % 3) as asin", "if(id % 4 = 0, null, concat('n', id % 2)) as product_name",
        "if(id % 5 = 1, null, cast(id * 0.37 as decimal(28,4))) as total_sales", "if(id % 3 = 1, null, id) as units", "1L as orders",
        "if(id % 3 = 0, null, concat('l', id % 7)) as link")
    days = marts.order_days(lines)
    assert days.count() < lines.count()
    for mart in (lambda f: marts.account_sales_daily(f, versioned=False), lambda f: marts.product_sales_daily(f, versioned=False),
                 lambda f: marts.sales_velocity_30d(f, dt.date(2024, 5, 4))):
        one, other = mart(lines), mart(days)
        assert one.dtypes == other.dtypes
        assert sorted(map(str, one.collect())) == sorted(map(str, other.collect()))
