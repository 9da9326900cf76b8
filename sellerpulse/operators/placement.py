"""Placing rows so that one shuffle serves both a step by key and a write by tenant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Which part of its tenant a row belongs to; it follows from the row's key.
SLICE = "__slice"
#: Rows that a tenant's slice holds on average, at most.
SLICE_ROWS = 250_000


def tenants_together(df: DataFrame, keys: Sequence[str], tenant: str = "client_name") -> DataFrame:
    """Rows partitioned by tenant, and a large tenant's by slices of its keys, named in ``SLICE``.

    ``keys`` include the tenant. A window or aggregation by ``keys`` and ``SLICE`` needs no further
    shuffle. The table of slices has one row per tenant.
    """
    sizes = df.groupBy(F.col(tenant).alias("__tenant")).agg(F.expr(f"count(*) div {SLICE_ROWS} + 1").alias("__slices"))
    key = ", ".join(f"`{c}`" for c in keys)
    placed = df.join(F.broadcast(sizes), F.col(tenant).eqNullSafe(F.col("__tenant")))
    return (placed.withColumn(SLICE, F.expr(f"pmod(xxhash64({key}), __slices)")).drop("__tenant", "__slices")
            .repartition(tenant, SLICE))
