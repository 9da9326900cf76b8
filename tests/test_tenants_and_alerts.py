"""Deny lists, drifted shards, removals, alert drivers and restatements, on small tables.

Tenant and campaign names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sellerpulse import jobs
from sellerpulse.operators import placement
from sellerpulse.operators.scoring import LAST_WEEK
from sellerpulse.plans import alerts, offboarding, staging
from sellerpulse.sources.reports import Reports, scan_shards

DAY = dt.date(2024, 5, 8)


def test_drifted_shards_align_by_name(spark, tmp_path):
    spark.sql("select 1L as clicks, 2L as cost").write.parquet(str(tmp_path / "acme_Ads"))
    spark.sql("select 'x' as note, '3' as COST, 'many' as Clicks").write.parquet(str(tmp_path / "zeta_Ads"))
    wanted = spark.createDataFrame([], "shard string, clicks bigint, cost bigint, note string").schema
    df = scan_shards(spark, str(tmp_path), "%Ads", wanted)
    assert sorted(map(tuple, df.collect())) == [("acme_Ads", 1, 2, None), ("zeta_Ads", None, 3, "x")]
    assert sorted(map(tuple, scan_shards(spark, str(tmp_path), "%Ads").collect())) == [
        ("acme_Ads", "1", "2", None), ("zeta_Ads", "many", "3", "x")]


def test_a_column_takes_the_widest_type_of_its_shards(spark, tmp_path):
    spark.sql("select 1 as clicks, date'2024-05-01' as day, 2 as cost, array(1) as extra").write.parquet(str(tmp_path / "acme_Ads"))
    spark.sql("select 5000000000 as clicks, true as day, 2.75 as cost, 7 as extra").write.parquet(str(tmp_path / "zeta_Ads"))
    df = scan_shards(spark, str(tmp_path), "%Ads")
    assert dict(df.dtypes) == {"shard": "string", "clicks": "bigint", "day": "string", "cost": "decimal(12,2)", "extra": "string"}
    assert sorted((r.clicks, r.day, float(r.cost), r.extra) for r in df.collect()) == [
        (1, "2024-05-01", 2.0, "[1]"), (5000000000, "true", 2.75, "7")]


def test_denied_tenant_is_in_no_report(spark, tmp_path):
    spark.createDataFrame([("Acme_Orders", 1), ("acmeplus_Orders", 2), (None, 3)], "shard string, load_ms bigint").write.parquet(
        str(tmp_path / "order_report.parquet"))
    kept = Reports(spark, str(tmp_path), deny=["ACME"])["order_report"]
    assert sorted(r.load_ms for r in kept.collect()) == [2, 3]
    early = Reports(spark, str(tmp_path), loaded_before=dt.datetime(1970, 1, 1, 0, 0, 0, 2000))["order_report"]
    assert [r.load_ms for r in early.collect()] == [1]


def test_removed_tenant_leaves_others_whole(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([("Acme", 1), ("acme", 2), ("acmeplus", 3), (None, 4), ("", 5)], "client_name string, v int")
    offboarding.write_by_tenant(rows, path)
    for _ in range(2):
        offboarding.remove_tenant(spark, path, rows.schema, "ACME")
        left = offboarding.read_by_tenant(spark, path, rows.schema).collect()
        assert sorted((r.v, r.client_name) for r in left) == [(3, "acmeplus"), (4, None), (5, "")]


def test_staged_rows_are_shuffled_once_for_a_write_by_tenant(spark, tmp_path, monkeypatch):
    """Also where a tenant's rows are dealt out over several slices, and for unnamed tenants and keys."""
    monkeypatch.setattr(placement, "SLICE_ROWS", 5)
    raw = spark.range(60).selectExpr(
        "element_at(array('acme_Returns', 'Acme_Returns', null), cast(id % 3 as int) + 1) as shard", "cast(id % 7 as string) as order_id",
        "if(id % 2 = 0, 'a', null) as sku", "cast(null as string) as license_plate_number", "id div 20 as load_ms",
        "0L as load_batch_id", "id as quantity").localCheckpoint()
    staged = staging.stage(raw, staging.RETURNS, by_tenant=True)
    assert sorted(map(str, staged.collect())) == sorted(map(str, staging.stage(raw, staging.RETURNS).collect()))
    path = str(tmp_path / "returns")
    again = offboarding.write_by_tenant(staged, path, together=True)
    assert sorted(map(str, again.collect())) == sorted(map(str, staged.collect()))
    plan = staged._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    shuffles = [x for x in plan.splitlines() if "Exchange hashpartitioning" in x]
    # One of whole rows, and one of the tenants' row counts.
    assert len(shuffles) == 2 and sum("__slice#" in x for x in shuffles) == 1


def test_offboarding_covers_all_tables(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    tenant = jobs.stage_orders(spark, root).select("client_name").first().client_name
    rows = jobs.tenant_offboarding(spark, root, deny=[tenant.upper()]).collect()
    assert len({r.table_name for r in rows}) == 15
    assert all(r.rows_before > 0 and r.rows_after == (0 if r.client_name.lower() == tenant.lower() else r.rows_before)
               for r in rows)


def test_drivers_rank_campaigns_by_their_change(spark):
    tree = spark.createDataFrame(
        [(DAY, "acme", "Canada", LAST_WEEK, 1, 0, -1), (DAY, "acme", "Canada", "SDLY", 1, 1, 1)],
        "report_date date, client_name string, country_name string, comparison_type string, "
        "status_AdSpend int, status_AdSales int, status_AdOrders int")
    week = DAY - dt.timedelta(days=7)
    campaigns = spark.createDataFrame(
        [(DAY, "a", 30, 1), (week, "a", 10, 1), (DAY, "b", 20, 0), (week, None, 5, 4), (DAY, "same", 7, 2), (week, "same", 7, 2)],
        "report_date date, campaign_id string, AdSpend int, AdOrders int").select(
        "report_date", F.lit("acme").alias("client_name"), F.lit("Canada").alias("country_name"), "campaign_id",
        F.col("campaign_id").alias("campaign_name"), F.lit("SponsoredProduct").alias("ad_type"), "AdSpend",
        F.lit(0).alias("AdSales"), "AdOrders")
    found = alerts.account_alert_drivers(tree, campaigns)
    got = {(r.kpi_name, r.campaign_id): (int(r.change), r.driver_rank, r.share) for r in found.collect()}
    assert got == {("AdSpend", "a"): (20, 1, 20 / 35), ("AdSpend", "b"): (20, 1, 20 / 35), ("AdSpend", None): (-5, 3, -5 / 35),
                   ("AdOrders", None): (-4, 1, 1.0)}
    # A campaign-day is summed in one row, not in one per KPI.
    sums = [x for x in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in x]
    assert sums and not any("kpi_name" in x for x in sums)


def test_restatements_compare_statuses(spark):
    def alerted(rows):
        df = spark.createDataFrame(rows, "report_date date, campaign_id string, status int")
        return df.select("report_date", F.lit("acme").alias("client_name"), F.lit(None).cast("string").alias("country_name"),
                         "campaign_id", F.lit("n").alias("campaign_name"), F.lit("t").alias("ad_type"),
                         F.lit(LAST_WEEK).alias("comparison_type"),
                         *[F.col("status").alias(f"status_{k}") for k in alerts.CAMPAIGN_SPEC.triggers])

    then = alerted([(DAY, "gone", 1), (DAY, "same", 1), (DAY, "turned", 1)])
    now = alerted([(DAY, "same", 1), (DAY, "turned", -1), (DAY, "new", -1), (dt.date(2024, 6, 1), "later", 1)])
    got = alerts.alert_restatements(then, now, dt.datetime(2024, 6, 1)).collect()
    assert {r.campaign_id: (r.outcome, r.then_ACOS, r.now_ACOS) for r in got} == {
        "gone": ("withdrawn", 1, 0), "turned": ("changed", 1, -1), "new": ("added", 0, -1)}


def test_digest_counts_before_it_unpivots(spark):
    """Unpivoted alerts are one row per KPI, so they must not be what is shuffled."""
    def found(kpis, up, down):
        statuses = ", ".join(f"{up if k == 'AdSpend' else down if k == 'ACOS' else 0} as status_{k}" for k in kpis)
        return spark.sql(f"select date'2024-05-08' as report_date, 'acme' as client_name, 'Norway' as country_name, "
                         f"'{LAST_WEEK}' as comparison_type, {statuses} from range(3)")

    digest = alerts.alert_digest(found(alerts.CAMPAIGN_SPEC.kpis, 1, -1), found(alerts.PRODUCT_SPEC.kpis, 0, -1))
    assert sorted((r.grain, r.kpi, r.direction, r.alerts) for r in digest.collect()) == [
        ("campaign", "ACOS", "down", 3), ("campaign", "AdSpend", "up", 3), ("product", "ACOS", "down", 3)]
    plan = digest._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")
