"""The daily run: stage every report, refresh facts, rebuild marts, publish outputs.

Layout below ``warehouse``:

* ``stage/<stage>``  - incremental stage tables (partitioned by load day)
* ``fact/<fact>``    - incremental facts (campaign ad fact, product ad fact, order fact)
* ``quarantine/orders`` - order rows that fail validation, kept out of the stage
* ``quarantine/traffic`` - traffic text values that can't be read, which count as missing
* ``final/<output>`` - the published account KPI tree, campaign alerts and
  product alerts, replaced in full on every run; read them with ``read_published``

Marts are rebuilt from the current facts on each run; the facts and stages
are written tables, which also cut the lineage of the mart plans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerpulse.operators.scoring import threshold_pivot
from sellerpulse.plans import alerts, audits, facts, incremental as inc, marts, staging
from sellerpulse.session import ensure_utc, written
from sellerpulse.sources.reports import Reports
from sellerpulse.sources.tables import PARTITION, publish_table, read_published

OUTPUTS = ("account_kpi_tree", "campaign_alerts", "product_alerts")


def _concurrently(jobs: dict[str, Callable[[], object]]) -> None:
    """Runs independent jobs side by side; the first failure is raised once all have ended."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        for done in [pool.submit(job) for job in jobs.values()]:
            done.result()


def written_together(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table written once, side by side, and read back."""
    with ThreadPoolExecutor(len(tables)) as pool:
        return dict(zip(tables, pool.map(written, tables.values(), tables), strict=True))


def run_daily(spark: SparkSession, root: str | Reports, warehouse: str, run_date: dt.date,
              as_of: dt.date | None = None, deny: Sequence[str] = (),
              sales_14d_tenants: Sequence[str] = ()) -> DataFrame:
    """Run one day and return one row per published output with its row count.

    ``root`` is the folder of the reports, or its ``Reports``. Tenants in ``deny`` appear in
    no stage, so in nothing built from them. A run without new loads publishes the same again.
    Only load days that the stages read are validated.
    """
    ensure_utc(spark)
    reports = root if isinstance(root, Reports) else Reports(spark, root)
    as_of = as_of or run_date
    raws = {s.name: reports[s.table] for s in staging.STAGES.values()}
    for spec, quarantine, name in ((staging.ORDERS, audits.quarantine_orders, "orders"),
                                   (staging.TRAFFIC, audits.quarantine_traffic_text, "traffic")):
        raws[spec.name] = quarantine(raws[spec.name], f"{warehouse}/quarantine/{name}",
                                     inc.unread_after(spark, f"{warehouse}/stage/{spec.name}"))
    parents = {s.name: inc.Parent(f"{warehouse}/stage/{s.name}", s, staging.stage(raws[s.name], s, deny).schema)
               for s in staging.STAGES.values()}

    def stage(p: inc.Parent) -> None:
        if p.spec is staging.RETURNS:
            inc.replace_stage(raws[p.spec.name], p.spec, p.path, deny)
        else:
            inc.refresh_stage(spark, raws[p.spec.name], p.spec, p.path, deny=deny)

    _concurrently({name: partial(stage, p) for name, p in parents.items()})

    def current(name: str) -> DataFrame:
        p = parents[name]
        return inc.read_current(spark, p.path, p.spec.keys, [f.name for f in p.schema.fields])

    def feeds(*names: str) -> dict[str, inc.Parent]:
        return {feed: parents[name] for feed, name in zip(("sp", "sb", "sbv", "sd"), names, strict=True)}

    brands = ("stage_sb_campaigns", "stage_sbv_campaigns")
    campaign_ads = feeds("stage_sp_campaigns", *brands, "stage_sd_campaigns")
    product_ads = feeds("stage_sp_product_ads", *brands, "stage_sd_product_ads")
    paths = {name: f"{warehouse}/fact/{name}" for name in ("campaign_ad_fact", "product_ad_fact", "order_fact")}
    _concurrently({
        "campaign_ad_fact": lambda: inc.refresh_campaign_ad_fact(spark, campaign_ads, paths["campaign_ad_fact"]),
        "product_ad_fact": lambda: inc.refresh_product_ad_fact(
            spark, product_ads, paths["product_ad_fact"], run_date, sales_14d_tenants, deny),
        "order_fact": lambda: inc.refresh_order_fact(
            spark, parents["stage_orders"], reports["catalog_report"], paths["order_fact"]),
    })
    # Facts read through their current state hold one version per key.
    campaign_fact = inc.read_campaign_fact(spark, paths["campaign_ad_fact"])
    # What several marts need is brought to its current state once and written.
    shared = written_together({
        "product-ads": inc.read_fact(spark, paths["product_ad_fact"], facts.PRODUCT_AD_KEYS).drop(PARTITION, "row_key"),
        "order-days": marts.order_days(inc.read_fact(spark, paths["order_fact"], ["row_key"])),
        "traffic": facts.traffic_fact(current("stage_traffic")).select(*marts.PRODUCT, "sessions", "buy_box_pct"),
    })
    product_fact, order_days, traffic = shared["product-ads"], shared["order-days"], shared["traffic"]
    pivot = threshold_pivot(reports.thresholds)

    base = alerts.account_base(marts.account_sales_daily(order_days, versioned=False),
                               marts.account_ads_wide(campaign_fact), marts.account_sessions_daily(traffic))
    product = marts.product_daily(
        marts.product_sales_daily(order_days, versioned=False),
        marts.product_ads_daily(product_fact),
        marts.product_sessions_buybox(traffic),
        marts.product_returns_daily(current("stage_returns")),
        marts.sales_velocity_30d(order_days, as_of),
        marts.product_stock_daily(current("stage_inventory")),
    )
    # The wide series are written before they are scored against five baselines.
    series = written_together({"account-base": base, "product-daily": product})
    published = {
        "account_kpi_tree": alerts.account_kpi_tree(alerts.account_daily(series["account-base"]), pivot),
        "campaign_alerts": alerts.campaign_alerts(marts.campaign_daily(product_fact), pivot),
        "product_alerts": alerts.product_alerts(series["product-daily"], pivot),
    }
    _concurrently({name: partial(publish_table, published[name], f"{warehouse}/final/{name}") for name in OUTPUTS})
    counts = [read_published(spark, f"{warehouse}/final/{name}").groupBy().count().select(
        F.lit(name).alias("output"), F.lit(run_date).alias("run_date"), F.col("count").alias("rows")) for name in OUTPUTS]
    return reduce(DataFrame.unionByName, counts)
