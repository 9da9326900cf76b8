"""Properties every run must keep, checked on the smallest tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sellerpulse import jobs
from sellerpulse.functions import columns as C
from sellerpulse.plans import alerts, facts, marts, staging
from sellerpulse.sources.reports import Reports


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def same_rows(a, b) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_input_partitioning_does_not_matter(spark, root):
    raw = Reports(spark, root)["order_report"]
    a = staging.stage(raw.repartition(17), staging.ORDERS)
    b = staging.stage(raw.coalesce(1), staging.ORDERS)
    assert same_rows(a, b)


def test_campaign_fact_keeps_total_spend(spark, root):
    feeds = jobs.ad_feeds(spark, root)
    fact = facts.campaign_ad_fact(feeds)
    assert fact.agg(F.sum("spend")).first()[0] == feeds.agg(F.sum("spend")).first()[0]


def test_brand_spend_reconciles(spark, root):
    rec = jobs.spend_reconciliation(spark, root)
    bad = rec.filter(F.col("ad_type").isin(facts.SB, facts.SBV) & (F.col("spend_gap") != 0))
    assert bad.isEmpty()


def test_total_row_is_the_sum_of_ad_types(spark, root):
    by_type = jobs.account_ads_by_type(spark, root)
    keys = ["report_date", "client_name", "country_name"]
    parts = by_type.filter(F.col("ad_type") != marts.TOTAL).groupBy(*keys).agg(
        F.sum("AdSpend").cast("decimal(28,4)").alias("AdSpend"), F.sum("AdClicks").alias("AdClicks"))
    totals = by_type.filter(F.col("ad_type") == marts.TOTAL).select(*keys, "AdSpend", "AdClicks")
    assert same_rows(parts, totals)


def test_ad_type_shares_add_up(spark, root):
    mix = jobs.ad_type_mix(spark, root).filter(F.col("share").isNotNull())
    sums = mix.groupBy("client_name", "country_name", "month").agg(F.sum("share").alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1) > 1e-9).isEmpty()


def test_late_corrections_count_every_row(spark, root):
    got = jobs.late_corrections(spark, root).groupBy("source_table").agg(F.sum("deliveries").alias("n"))
    for r in got.collect():
        assert r.n == spark.read.parquet(os.path.join(root, f"{r.source_table}.parquet")).count()


def test_flattened_images_count_inner_entries(spark, root):
    raw = spark.read.parquet(os.path.join(root, "catalog_report.parquet")).filter(~C.is_audit("shard"))
    inner = raw.select(F.explode("images").alias("o")).select(F.coalesce(F.size("o.images"), F.lit(0)).alias("n"))
    expected = inner.filter(F.col("n") > 0).agg(F.sum("n")).first()[0] or 0
    assert jobs.flatten_catalog_images(spark, root).count() == expected


def test_future_rows_never_change_a_baseline(spark, root):
    daily = jobs.campaign_daily(spark, root).cache()
    cut = daily.agg(F.percentile_approx(F.unix_date("report_date"), 0.5)).first()[0]
    day = dt.date(1970, 1, 1) + dt.timedelta(days=cut)
    early = alerts.campaign_baselines(daily.filter(F.col("report_date") <= F.lit(day)))
    full = alerts.campaign_baselines(daily).filter(F.col("report_date") <= F.lit(day))
    assert same_rows(early, full)


def test_one_tenant_never_affects_another(spark, root):
    rep = Reports(spark, root)
    tenant = rep["sp_product_ad_report"].select(C.tenant_of("shard").alias("t")).first().t

    def only(df):
        return df.filter(C.tenant_of("shard") == tenant)

    def campaign_alerts(select):
        fact = facts.product_ad_fact(*[staging.stage(select(rep[s.table]), s) for s in (
            staging.SP_PRODUCT_ADS, staging.SB_CAMPAIGNS, staging.SBV_CAMPAIGNS, staging.SD_PRODUCT_ADS)])
        return alerts.campaign_alerts(marts.campaign_daily(fact), jobs.threshold_pivot(spark, root))

    alone = campaign_alerts(only)
    together = campaign_alerts(lambda df: df).filter(F.col("client_name") == tenant)
    assert same_rows(alone, together)


def test_alert_digest_counts_every_nonzero_status(spark, root):
    """Brute force: count the non-zero statuses of the collected alert rows."""
    from collections import Counter

    pivot = jobs.threshold_pivot(spark, root)
    camp = alerts.campaign_alerts(jobs.campaign_daily(spark, root), pivot)
    prod = alerts.product_alerts(jobs.product_daily(spark, root), pivot)
    want = Counter()
    for grain, df, kpis in (("campaign", camp, alerts.CAMPAIGN_SPEC.kpis), ("product", prod, alerts.PRODUCT_SPEC.kpis)):
        for r in df.collect():
            for k in kpis:
                s = r[f"status_{k}"]
                if s:
                    want[(grain, r.report_date, r.client_name, r.country_name, r.comparison_type, k,
                          "up" if s > 0 else "down")] += 1
    got = {tuple(r[:7]): r.alerts for r in alerts.alert_digest(camp, prod).collect()}
    assert got == dict(want)


def test_one_pass_facts_hold_one_version_per_key(spark, root):
    """The marts may skip their current-version window for facts built in one pass."""
    orders = jobs.order_fact(spark, root)
    campaigns = jobs.campaign_ad_fact(spark, root)
    assert same_rows(marts.account_sales_daily(orders, versioned=True), marts.account_sales_daily(orders, versioned=False))
    assert same_rows(marts.product_sales_daily(orders, versioned=True), marts.product_sales_daily(orders, versioned=False))
    assert same_rows(marts.account_ads_by_type(campaigns, versioned=True),
                     marts.account_ads_by_type(campaigns, versioned=False))


def test_alert_streaks_match_brute_force(spark, root):
    """Brute force: walk each (series, KPI, direction)'s alert days in order."""
    status = jobs.campaign_change_status(spark, root).filter(F.col("comparison_type") == "SDLW")
    days = {}
    for r in status.collect():
        for k in alerts.CAMPAIGN_SPEC.kpis:
            s = r[f"status_{k}"]
            if s:
                key = (r.client_name, r.country_name, r.campaign_id, r.campaign_name, r.ad_type, k,
                       "up" if s > 0 else "down")
                days.setdefault(key, []).append(r.report_date)
    want = set()
    for key, ds in days.items():
        ds.sort()
        start = prev = ds[0]
        for d in ds[1:] + [None]:
            if d is not None and (d - prev).days == 1:
                prev = d
                continue
            want.add(key + (start, prev, (prev - start).days + 1))
            if d is not None:
                start = prev = d
    got = {tuple(r) for r in alerts.campaign_alert_streaks(jobs.campaign_change_status(spark, root)).collect()}
    assert got == want
