"""Written tables: partition overwrite, full replace, and a small run-state record.

Tables are Parquet folders on the shared filesystem. Incremental jobs
replace only the ``part_key`` partitions present in their output (dynamic
partition overwrite); Spark stages each write and moves whole partitions into
place when the job commits, so a task or executor lost mid-write is simply
retried. A stopped job leaves either the old or the new version of each
partition, and rerunning the same run rewrites every partition it touches.

Each incremental target keeps a record of its finished runs in
``<target>/_state`` (folders starting with '_' are invisible to readers of the
table), one row per run. Every value in it only ever grows, so the greatest ones are
the state, and a run adds its row without touching earlier ones. A target without a
finished run counts as new, whatever a stopped run has left in it.

Published tables are replaced as a whole while others read them. Two folders take
turns: an output is written to the one that isn't in use, and a record then names
it as the current one. A publication stopped at any moment leaves the last output.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION = "part_key"


def read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or None when it does not exist yet."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def overwrite_partitions(df: DataFrame, path: str, partition_col: str = PARTITION, together: bool = False) -> None:
    """Replace the partitions present in ``df`` and leave all others.

    Rows of a partition are brought together first, a large one over several
    tasks, so that not every task writes a file to every partition. Where they
    already lie ``together``, they are written without a shuffle.
    """
    ((df if together else df.hint("rebalance", partition_col)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col)
     .parquet(path))


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the whole table, which can't be read meanwhile."""
    df.write.mode("overwrite").parquet(path)


_PUBLISHED = "folder string, number long"


def _last_published(spark: SparkSession, path: str) -> Row | None:
    """Folder and running number of the newest finished publication."""
    records = read_or_none(spark, f"{path.rstrip('/')}/_published", T.StructType.fromDDL(_PUBLISHED))
    return None if records is None else records.orderBy(F.desc("number")).first()


def publish_table(df: DataFrame, path: str) -> None:
    """Publish ``df`` as the table's new content; readers see the old one until it is complete.

    One publication of a table may run at a time. The content before the last
    stays in place until the next publication, for readers that have begun with it.
    """
    spark, last = df.sparkSession, _last_published(df.sparkSession, path)
    folder = "second" if last and last.folder == "first" else "first"
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")
    record = spark.range(1).select(F.lit(folder).alias("folder"), F.lit(last.number + 1 if last else 1).cast("long").alias("number"))
    record.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/_published")


def read_published(spark: SparkSession, path: str) -> DataFrame | None:
    """The content published last, or None if nothing has been published."""
    last = _last_published(spark, path)
    return None if last is None else spark.read.parquet(f"{path.rstrip('/')}/{last.folder}")


STATE_SCHEMA = T.StructType([
    T.StructField("max_load_ms", T.LongType()),
    T.StructField("latest_part", T.DateType()),
])


@dataclass(frozen=True)
class RunState:
    """Progress of an incremental target, written when a run finishes.

    max_load_ms: newest load time in the target.
    latest_part: newest part_key written (facts stamped by run day).

    A run that stops before finishing leaves the previous state, so its rerun
    computes the same cutoff and rewrites the same partitions.
    """

    max_load_ms: int | None = None
    latest_part: dt.date | None = None


def state_path(target: str) -> str:
    return f"{target.rstrip('/')}/_state"


def read_state(spark: SparkSession, target: str) -> RunState | None:
    df = read_or_none(spark, state_path(target), STATE_SCHEMA)
    if df is None:
        return None
    names = STATE_SCHEMA.fieldNames()
    row = df.agg(F.count("*").alias("runs"), *[F.max(c).alias(c) for c in names]).first()
    return RunState(*[row[c] for c in names]) if row.runs else None


def write_state(spark: SparkSession, target: str, state: RunState) -> None:
    df = spark.range(1).select(
        F.lit(state.max_load_ms).cast("long").alias("max_load_ms"),
        F.lit(state.latest_part).cast("date").alias("latest_part"),
    )
    df.coalesce(1).write.mode("append").parquet(state_path(target))
