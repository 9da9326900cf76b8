"""Session settings the jobs rely on, and the shared folder for written tables."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


#: The JVM compiles no method of more bytecode than this and interprets it instead.
COMPILED_BYTES = "8000"


def ensure_utc(spark: SparkSession) -> None:
    """Dates and row keys are defined in UTC; pin the session zone.

    Also has Spark split generated code that the JVM would not compile: scoring dozens of KPIs gives such long methods.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get("spark.sql.codegen.hugeMethodLimit", None) != COMPILED_BYTES:
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", COMPILED_BYTES)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Written tables and streaming checkpoints go below it, so that they survive
    the loss of any executor. A session that runs in this process alone
    (master ``local[...]``) gets a folder of its own where the setting is
    missing; on a cluster that is an error, as machine-local folders are not
    shared.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        folder = f"file://{tempfile.mkdtemp(prefix='sellerpulse-')}"
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder, removed when the session's JVM ends."""
    path = f"{shared_dir(spark)}/sellerpulse/{name}-{uuid.uuid4().hex[:12]}"
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: later steps neither
    recompute it nor depend on an executor that has been lost."""
    path = f"{scratch_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
