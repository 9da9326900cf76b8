"""Staging: one current row per business key of every report.

A stage tags each row with its tenant (``client_name``), skips audit copies
where the report has them, parses text dates, keeps the newest delivery of
each key and adds ``part_key`` (the UTC day the kept row was loaded) and,
where the report has one, a ``row_key`` hash of its business columns.

The result of a stage is what a first (full) run writes; incremental runs
that keep a written stage table current live in ``plans.incremental``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerpulse.functions import columns as C
from sellerpulse.operators.dedup import delivery_order, latest_batch, latest_delivery, latest_row
from sellerpulse.operators.placement import SLICE, tenants_together


@dataclass(frozen=True)
class StageSpec:
    """How one report is staged."""

    name: str
    table: str
    keys: tuple[str, ...]
    skip_audit: bool
    row_key: tuple[str, ...] | None = None
    # Derived columns, added after client_name (name, expression builder).
    derived: tuple[tuple[str, Callable[[], Column]], ...] = field(default_factory=tuple)


SP_CAMPAIGNS = StageSpec(
    "stage_sp_campaigns", "sp_campaign_report",
    keys=("client_name", "campaignId", "campaignName", "reportDate"),
    skip_audit=False,
    row_key=("reportDate", "campaignName", "campaignId"),
)
SB_CAMPAIGNS = StageSpec(
    "stage_sb_campaigns", "sb_campaign_report",
    keys=("client_name", "campaignId", "reportDate"),
    skip_audit=True,
    row_key=("reportDate", "client_name", "countryName", "accountId", "campaignName", "campaignId"),
)
SBV_CAMPAIGNS = StageSpec(
    "stage_sbv_campaigns", "sbv_campaign_report",
    keys=("client_name", "campaignId", "reportDate"),
    skip_audit=False,
    row_key=("reportDate", "client_name", "countryName", "profileId", "accountId", "campaignId"),
)
SD_CAMPAIGNS = StageSpec(
    "stage_sd_campaigns", "sd_campaign_report",
    keys=("client_name", "campaignId", "reportDate"),
    skip_audit=False,
    row_key=("reportDate", "client_name", "countryName", "accountId", "profileId", "campaignId"),
)
SP_PRODUCT_ADS = StageSpec(
    "stage_sp_product_ads", "sp_product_ad_report",
    keys=("client_name", "reportDate", "campaignId", "adGroupId", "asin", "adId"),
    skip_audit=True,
    row_key=("client_name", "reportDate", "asin", "campaignId", "adGroupId", "adId"),
)
SD_PRODUCT_ADS = StageSpec(
    "stage_sd_product_ads", "sd_product_ad_report",
    keys=("client_name", "reportDate", "campaignId", "adGroupId", "adId", "asin", "sku"),
    skip_audit=True,
    row_key=("reportDate", "client_name", "countryName", "accountId", "profileId",
             "campaignId", "adId", "adGroupId", "asin", "sku"),
)
ORDERS = StageSpec(
    "stage_orders", "order_report",
    keys=("client_name", "amazon_order_id", "asin", "sku"),
    skip_audit=True,
    row_key=("client_name", "purchase_date", "amazon_order_id", "sku", "asin"),
    derived=(("country_name", lambda: C.channel_country("sales_channel")),),
)
TRAFFIC = StageSpec(
    "stage_traffic", "traffic_report",
    keys=("client_name", "marketplaceName", "date", "parentAsin", "childAsin"),
    skip_audit=True,
)
INVENTORY = StageSpec(
    "stage_inventory", "inventory_report",
    keys=("client_name", "marketplaceName", "date", "sku", "asin"),
    skip_audit=True,
    row_key=("date", "sku", "asin"),
    derived=(
        ("date", lambda: C.local_date("reportStartDate")),
        ("country_name", lambda: C.marketplace_country("marketplaceName")),
    ),
)
RETURNS = StageSpec(
    "stage_returns", "return_report",
    keys=("client_name", "order_id", "sku", "license_plate_number"),
    skip_audit=True,
)

STAGES = {s.name: s for s in (SP_CAMPAIGNS, SB_CAMPAIGNS, SBV_CAMPAIGNS, SD_CAMPAIGNS,
                              SP_PRODUCT_ADS, SD_PRODUCT_ADS, ORDERS, TRAFFIC, INVENTORY, RETURNS)}


def prepare(raw: DataFrame, spec: StageSpec, deny: Sequence[str] = ()) -> DataFrame:
    """Tag, filter and type the raw rows of a report, before dedup."""
    df = raw
    if spec.skip_audit:
        df = df.filter(~C.is_audit("shard"))
    df = df.withColumn("client_name", C.tenant_of("shard"))
    if deny:
        df = df.filter(C.allowed("client_name", deny))
    types = {f.name: f.dataType for f in raw.schema.fields}
    if "reportDate" in types and isinstance(types["reportDate"], T.StringType):
        df = df.withColumn("reportDate", C.parse_report_date("reportDate"))
    for name, build in spec.derived:
        df = df.withColumn(name, build())
    return df


def finish(df: DataFrame, raw_columns: Sequence[str], spec: StageSpec) -> DataFrame:
    """Output columns: report columns without shard, tenant, derived, part_key, row_key."""
    out = [c for c in raw_columns if c != "shard"] + ["client_name"]
    out += [name for name, _ in spec.derived if name not in out]
    df = df.withColumn("part_key", C.utc_day_of_ms("load_ms"))
    out.append("part_key")
    if spec.row_key:
        df = df.withColumn("row_key", C.row_key(df, spec.row_key))
        out.append("row_key")
    return df.select(*out)


def stage(raw: DataFrame, spec: StageSpec, deny: Sequence[str] = (), whole: bool = True, by_tenant: bool = False) -> DataFrame:
    """The newest delivery of every business key of one report.

    ``whole=False`` gives the same rows, and suits readers of few of a wide report's columns: the
    others are neither sorted nor shuffled. ``by_tenant`` leaves a tenant's rows in few tasks, so
    that they can be written by tenant without another shuffle.
    """
    df = prepare(raw, spec, deny)
    if by_tenant:
        df = tenants_together(df, spec.keys)
        df = latest_row(df, [*spec.keys, SLICE], delivery_order(raw.columns, spec.keys))
    elif whole:
        df = latest_row(df, spec.keys, delivery_order(raw.columns, spec.keys))
    else:
        df = latest_delivery(df, spec.keys, raw.columns)
    return finish(df, raw.columns, spec)


def stage_catalog(raw: DataFrame) -> DataFrame:
    """One image link per (tenant, marketplace, ASIN) from the newest loads with images.

    Among the rows of the newest load time that have a non-empty image list,
    every inner image entry competes; the 'MAIN' variant wins, then the
    smallest link. Both windows use the same partitioning, so the second one
    needs no further shuffle.
    """
    keys = ["client_name", "marketplaceName", "asin"]
    df = (
        raw.filter(~C.is_audit("shard"))
        .filter(F.size("images") > 0)
        .select(
            C.tenant_of("shard").alias("client_name"),
            "marketplaceName",
            F.col("ReferenceASIN").alias("asin"),
            "images",
            "load_ms",
        )
    )
    newest = latest_batch(df, keys, ["load_ms"])
    entries = (
        newest.select(*keys, "load_ms", F.explode("images").alias("outer"))
        .select(*keys, "load_ms", F.explode("outer.images").alias("img"))
    )
    pick = Window.partitionBy(*keys).orderBy(
        F.when(F.col("img.variant") == "MAIN", 0).otherwise(1),
        F.col("img.link").asc_nulls_last(),
    )
    best = entries.withColumn("__pick", F.row_number().over(pick)).filter("__pick = 1")
    return best.select(
        "client_name",
        "marketplaceName",
        C.marketplace_channel("marketplaceName").alias("sales_channel"),
        "asin",
        F.col("img.link").alias("link"),
        "load_ms",
        C.utc_day_of_ms("load_ms").alias("part_key"),
    )


def flatten_catalog_images(raw: DataFrame) -> DataFrame:
    """One row per inner image entry of every catalog delivery, with its positions."""
    outer = raw.filter(~C.is_audit("shard")).select(
        C.tenant_of("shard").alias("client_name"),
        "marketplaceName",
        F.col("ReferenceASIN").alias("asin"),
        "load_ms",
        "load_batch_id",
        F.posexplode("images").alias("outer_pos", "outer"),
    )
    inner = outer.select(
        "client_name", "marketplaceName", "asin", "load_ms", "load_batch_id", "outer_pos",
        F.posexplode("outer.images").alias("inner_pos", "img"),
    )
    return inner.select(
        "client_name", "marketplaceName", "asin", "load_ms", "load_batch_id",
        F.col("outer_pos").cast("int").alias("outer_pos"),
        F.col("inner_pos").cast("int").alias("inner_pos"),
        F.col("img.variant").alias("variant"),
        F.col("img.link").alias("link"),
        F.col("img.height").alias("height"),
        F.col("img.width").alias("width"),
    )
