"""Report readers.

Each report arrives as one Parquet table holding the rows of every tenant
shard, with the shard name in a ``shard`` column (``<tenant>_<report>``).
Readers are lazy: nothing is scanned until a job runs, and Catalyst pushes
each job's filters and column selection into the scan.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerpulse.functions import columns as C

# The eleven loader-delivered report tables.
REPORT_TABLES = (
    "sp_campaign_report",
    "sb_campaign_report",
    "sbv_campaign_report",
    "sd_campaign_report",
    "sp_product_ad_report",
    "sd_product_ad_report",
    "order_report",
    "traffic_report",
    "inventory_report",
    "return_report",
    "catalog_report",
)

THRESHOLD_TABLE = "kpi_thresholds"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one report (or the threshold table) below ``root``."""
    return spark.read.parquet(table_path(root, name))


class Reports:
    """Lazy access to the report tables of one data folder.

    Tenants on ``deny`` (whole names, any case) are in none of the reports, and
    with ``loaded_before`` only rows loaded before that instant are.
    """

    def __init__(self, spark: SparkSession, root: str, deny: Sequence[str] = (),
                 loaded_before: dt.datetime | None = None):
        self.spark = spark
        self.root = root
        self.deny = tuple(deny)
        self.loaded_before = loaded_before

    def __getitem__(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.root, name)
        if self.deny:
            df = df.filter(C.allowed(C.tenant_of("shard"), self.deny))
        if self.loaded_before:
            df = df.filter(F.col("load_ms") < C.utc_ms(self.loaded_before))
        return df

    @property
    def thresholds(self) -> DataFrame:
        return read_table(self.spark, self.root, THRESHOLD_TABLE)


# ---------------------------------------------------------------- per-shard layout

def like_to_glob(pattern: str) -> str:
    """A SQL LIKE pattern over table names as a path glob ('%' -> '*', '_' -> '?')."""
    return pattern.replace("%", "*").replace("_", "?")


def shard_tables(spark: SparkSession, folder: str, like: str) -> list[str]:
    """Paths of the shard tables below ``folder`` whose name matches ``like``."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{like_to_glob(like)}")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(found.getPath().toString() for found in files.globStatus(pattern))


def aligned(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with the columns of ``schema``, matched by name in any case.

    A missing column is NULL, and so is a value that the column's type can't hold.
    """
    have = {c.lower(): c for c in df.columns}
    return df.select(*[
        (F.col(f"`{have[f.name.lower()]}`").try_cast(f.dataType) if f.name.lower() in have
         else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema])


def widest_type(spark: SparkSession, types: Sequence[T.DataType]) -> T.DataType:
    """A type that holds the values of all given ones: the one Spark gives their union, else text."""
    different = list(dict.fromkeys(types))
    if len(different) == 1:
        return different[0]
    if T.StringType() in different:
        return T.StringType()
    try:
        return reduce(DataFrame.union, [spark.createDataFrame([], T.StructType([T.StructField("c", t)])) for t in different]).schema["c"].dataType
    except AnalysisException:
        return T.StringType()


def scan_shards(spark: SparkSession, folder: str, like: str, schema: T.StructType | None = None,
                exclude_audit: bool = False) -> DataFrame:
    """Scan every shard table ``<folder>/<tenant>_<report>`` whose name matches ``like`` as one table.

    Tables may differ in columns, types and order; each is aligned to ``schema``
    by column name. Without one, the columns of all tables are taken, each with
    a type that holds its values from every table. Tables of equal schema share
    a scan, so the plan grows with the number of schemas, not of tenants.
    ``shard`` is a table's own column where it has one, else its folder's name.
    A LIKE '_' matches any one character, as in SQL.
    """
    tables = shard_tables(spark, folder, like)
    if not tables:
        raise FileNotFoundError(f"no table below {folder} matches {like}")
    with ThreadPoolExecutor(8) as pool:
        schemas = list(pool.map(lambda table: spark.read.parquet(table).schema, tables))
    alike: dict[str, list[str]] = {}
    columns: dict[str, list[T.StructField]] = {}
    for table, found in zip(tables, schemas, strict=True):
        alike.setdefault(found.json(), []).append(table)
        for field in found:
            columns.setdefault(field.name.lower(), []).append(field)
    if schema is None:
        columns.pop("shard", None)
        schema = T.StructType([T.StructField("shard", T.StringType()), *[
            T.StructField(same[0].name, widest_type(spark, [f.dataType for f in same])) for same in columns.values()]])
    parts = []
    for found, paths in alike.items():
        df = spark.read.schema(T.StructType.fromJson(json.loads(found))).parquet(*paths)
        if "shard" not in [c.lower() for c in df.columns]:
            df = df.withColumn("shard", F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1))
        parts.append(aligned(df, schema))
    df = reduce(DataFrame.unionByName, parts)
    return df.filter(~C.is_audit("shard")) if exclude_audit else df


def publish_view(df: DataFrame, name: str) -> None:
    """Publish ``df`` as a view recomputed on every read."""
    df.createOrReplaceTempView(name)
