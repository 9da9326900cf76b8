"""Seller KPI monitoring on Spark.

Merges re-delivered marketplace seller reports (advertising, orders, traffic,
returns, inventory, catalog), rolls them up to daily account, campaign and
product KPIs, compares every KPI with five historical baselines and flags the
changes that cross per-tenant monthly thresholds.

Layout:

* ``functions`` - column expressions (keys, parsing, country maps, ratios).
* ``operators`` - reusable table operators (newest-delivery dedup, history
  windows, baseline scoring, null-safe joins).
* ``sources``   - report readers and partitioned table writers.
* ``plans``     - staging, facts, marts, alerts and audits built from them.
* ``streaming`` - Structured Streaming versions of the current-state jobs.
* ``jobs``      - one ``(spark, root) -> DataFrame`` function per job.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
