"""Removing departed tenants from written tables.

Tables are written with one partition per tenant, named by a hash of the
tenant's lower-cased name. A removal replaces the tenant's partition by an empty
one: it reads nothing, touches no other tenant's files, and can be repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerpulse.operators.placement import SLICE, tenants_together
from sellerpulse.plans import facts, staging
from sellerpulse.sources.reports import Reports

TENANT = "tenant_key"
#: A catalog of up to this many product links, some 100 bytes each, is sent to every task.
FEW_LINKS = 500_000


def write_by_tenant(df: DataFrame, path: str, together: bool = False) -> DataFrame:
    """Writes a table with one partition per tenant and returns it as read back.

    Where a tenant's rows already lie ``together`` in few tasks, they are written without a shuffle.
    """
    keyed = df.withColumn(TENANT, F.md5(F.lower("client_name")))
    placed = keyed if together else keyed.hint("rebalance", TENANT)
    placed.write.partitionBy(TENANT).option("compression", "zstd").parquet(path)
    return read_by_tenant(df.sparkSession, path, df.schema)


def read_by_tenant(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def remove_tenant(spark: SparkSession, path: str, schema: T.StructType, name: str) -> None:
    """Empties the partition of the tenant with this name, in any case."""
    folder = f"{path}/{TENANT}={hashlib.md5(name.lower().encode()).hexdigest()}"
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(folder)


def write_tables(reports: Reports, folder: str) -> dict[str, T.StructType]:
    """Writes the eleven stages, and from them the four facts; returns the tables' schemas.

    Rows are shuffled once per table at most, unless a large catalog has to be joined to order lines.
    Facts that only rearrange staged rows are read by tenant and written as they lie.
    """
    written: dict[str, DataFrame] = {}

    def write(tables: Mapping[str, Callable[[], DataFrame]], shuffled: Sequence[str]) -> None:
        with ThreadPoolExecutor(4) as pool:
            written.update(zip(tables, pool.map(
                lambda name: write_by_tenant(tables[name](), f"{folder}/{name}", name not in shuffled), tables), strict=True))

    write({name: lambda spec=spec: staging.stage(reports[spec.table], spec, by_tenant=True) for name, spec in staging.STAGES.items()}
          | {"stage_catalog": lambda: staging.stage_catalog(reports["catalog_report"])}, shuffled=["stage_catalog"])
    sp, sb, sbv, sd, sp_ads, sd_ads = (written[f"stage_{name}"] for name in (
        "sp_campaigns", "sb_campaigns", "sbv_campaigns", "sd_campaigns", "sp_product_ads", "sd_product_ads"))
    few_links = written["stage_catalog"].count() <= FEW_LINKS
    write({
        "campaign_ad_fact": lambda: facts.campaign_ad_fact(facts.ad_feeds(sp, sb, sbv, sd)),
        "product_ad_fact": lambda: facts.aggregate_product_ads(
            tenants_together(facts.product_ad_rows(sp_ads, sb, sbv, sd_ads), facts.PRODUCT_AD_KEYS), [SLICE]),
        "order_fact": lambda: facts.order_fact(written["stage_orders"], written["stage_catalog"], few_links=few_links),
        "traffic_fact": lambda: facts.traffic_fact(written["stage_traffic"]),
    }, shuffled=[] if few_links else ["order_fact"])
    return {name: df.schema for name, df in written.items()}


def tenant_rows(spark: SparkSession, folder: str, tables: Mapping[str, T.StructType]) -> DataFrame:
    """Rows of each tenant in each written table."""
    return reduce(DataFrame.unionByName, [
        read_by_tenant(spark, f"{folder}/{name}", schema).groupBy("client_name").agg(F.count("*").alias("rows"))
        .select(F.lit(name).alias("table_name"), "client_name", "rows") for name, schema in tables.items()])


def remove_tenants(spark: SparkSession, folder: str, tables: Mapping[str, T.StructType], deny: Sequence[str]) -> None:
    """Removes the tenants on ``deny`` from all tables below ``folder``."""
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda x: remove_tenant(spark, f"{folder}/{x[0]}", tables[x[0]], x[1]),
                      [(table, name) for table in tables for name in deny]))


def removal_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each tenant's rows before and after a removal, per table."""
    none = F.lit(0).cast("bigint")
    both = before.select("table_name", "client_name", F.col("rows").alias("rows_before"), none.alias("rows_after")).unionByName(
        after.select("table_name", "client_name", none.alias("rows_before"), F.col("rows").alias("rows_after")))
    return both.groupBy("table_name", "client_name").agg(
        F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after"))
