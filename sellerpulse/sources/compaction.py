"""Compaction of tables that keep one version of a key per partition.

Refreshed stages and streamed tables write a key's new version to a new
partition and leave the old one where it is. ``compact`` drops the versions that
later partitions have replaced, so that a table grows with its keys and not
with its runs.

Only partitions that hold a replaced version are rewritten. What stays of them
is first written to a folder of its own beside the table's partitions. Overwriting a
partition leaves it missing for a moment; a compaction stopped there leaves that
folder behind, and ``read_versions`` takes the missing rows from it. The next
compaction puts them back into the table; after it, the folder may be removed by hand.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerpulse.operators.dedup import latest_row
from sellerpulse.operators.joins import null_safe_join
from sellerpulse.session import written
from sellerpulse.sources.tables import PARTITION, overwrite_partitions, read_or_none

_ASIDE = "_kept-"
#: A row's file within its partition, and its number in that file.
_FILE, _ROW = "__file", "__row"
#: Rows that one of Spark's bitmaps covers.
_BITS = 32768


def read_versions(spark: SparkSession, path: str, keys: Sequence[str], version: str = PARTITION,
                  schema: T.StructType | None = None) -> DataFrame | None:
    """All versions in the table, also after a compaction was stopped; None without a table.

    A key has at most one row per partition. Of two copies the one loaded last counts,
    as its partition may have been refreshed since the stop.
    """
    table = read_or_none(spark, path, schema)
    if table is None:
        return None
    aside = _left_aside(spark, path, table.schema)
    if aside is None:
        return table
    newest_first = [c for c in ("load_ms", "load_batch_id") if c in table.columns]
    return latest_row(table.unionByName(aside), [*keys, version], newest_first or [version])


def _left_aside(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Rows that a stopped compaction may not have put back; None if none was stopped."""
    return read_or_none(spark, f"{path.rstrip('/')}/{_ASIDE}*", schema)


def compact(spark: SparkSession, path: str, keys: Sequence[str], version: str = PARTITION) -> int:
    """Drops every version of a key but the one with the greatest ``version``; returns how many were dropped.

    ``version`` is the table's partition column. Reads through the current state give the
    same rows before, during and after. No other run may write the table meanwhile.
    """
    table = read_versions(spark, path, keys, version)
    if table is None:
        return 0
    aside = _left_aside(spark, path, table.schema)
    # Rows are found again by their place in the table's files, or by key if some lie outside the table.
    place = [F.col("_metadata.file_name").alias(_FILE), F.col("_metadata.row_index").alias(_ROW)] if aside is None else []
    narrow = table.select(*keys, version, *place)
    newest = narrow.groupBy(*keys).agg(F.max(version).alias("__newest"))
    replaced = null_safe_join(narrow, newest, list(keys), "inner").filter(F.col(version) < F.col("__newest")).drop("__newest")
    replaced = written(replaced.select(version, _FILE, _ROW) if place else replaced, "replaced-versions")
    # One entry per partition: as many as there were load days or batches.
    found = {r[version]: r["count"] for r in replaced.groupBy(version).count().collect()}
    rewritten = set(found) | ({r[version] for r in aside.select(version).distinct().collect()} if aside is not None else set())
    if not rewritten:
        return 0
    kept = table.filter(F.col(version).isin(list(rewritten)))
    kept = _without(kept, replaced, version) if place else null_safe_join(kept, replaced, [*keys, version], "left_anti")
    folder = f"{path.rstrip('/')}/{_ASIDE}{uuid.uuid4().hex[:12]}"
    kept.write.parquet(folder)
    kept = spark.read.schema(table.schema).parquet(folder)
    overwrite_partitions(kept, path, version, together=bool(place))
    emptied = rewritten - {r[version] for r in kept.select(version).distinct().collect()}
    nothing = table.filter("false").drop(version).coalesce(1)
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda part: nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{version}={part}"), emptied))
    _remove_own(spark, folder)
    return sum(found.values())


def _without(table: DataFrame, replaced: DataFrame, version: str) -> DataFrame:
    """The table's rows but those at the ``replaced`` places, read in the order of its files and not shuffled.

    Every task gets the places as bitmaps: one bit per row, and at least 4 KB per file with such a row.
    """
    marks = replaced.groupBy(F.col(version).alias("__version"), F.col(_FILE).alias("__in"), F.expr(f"{_ROW} div {_BITS}").alias("__block")).agg(
        F.bitmap_construct_agg(F.expr(f"{_ROW} % {_BITS}")).alias("__marks"))
    placed = table.select("*", F.col("_metadata.file_name").alias(_FILE), F.col("_metadata.row_index").alias(_ROW))
    here = (F.col(version) == F.col("__version")) & (F.col(_FILE) == F.col("__in")) & (F.expr(f"{_ROW} div {_BITS}") == F.col("__block"))
    byte = f"cast(conv(hex(substring(__marks, cast({_ROW} % {_BITS} div 8 as int) + 1, 1)), 16, 10) as int)"
    marked = f"__marks is not null and getbit({byte}, cast({_ROW} % 8 as int)) = 1"
    return placed.join(F.broadcast(marks), here, "left").filter(f"not ({marked})").select(*table.columns)


def _remove_own(spark: SparkSession, folder: str) -> None:
    """Removes the folder that this compaction has written its kept rows to."""
    made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)
