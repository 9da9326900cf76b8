"""Keeps published campaign alerts up to date, recomputing only what new loads can reach.

A run refreshes the staged ad reports and the product ad fact, and takes from the fact the
campaign-days that have changed. A changed day is part of the history of its campaign's
later days: of the next 90 through the averages and weekly lags, and of the day 364 days on. Only
those are scored again, and only report days with such campaign-days are rewritten.

Campaign days and alerts are tables with a partition per report day. A row that is gone stays as
``deleted``, so a day that has lost all its rows is still rewritten. Campaign days are stored last: a
run that was stopped finds the same changes when it is started again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerpulse.operators.history import AVERAGE_DAYS, WEEK_LAGS, YEAR_LAG, calendar_window
from sellerpulse.operators.joins import null_safe_join
from sellerpulse.plans import alerts, facts, incremental as inc, marts, staging
from sellerpulse.session import written
from sellerpulse.sources.reports import Reports
from sellerpulse.sources.tables import PARTITION, overwrite_partitions, read_or_none

FEEDS = {"sp": staging.SP_PRODUCT_ADS, "sb": staging.SB_CAMPAIGNS, "sbv": staging.SBV_CAMPAIGNS, "sd": staging.SD_PRODUCT_ADS}
DAY = "report_date"
KEYS = list(alerts.CAMPAIGN_KEYS)
#: How many days after a change averages and weekly lags still see it.
SEEN_DAYS = max(*AVERAGE_DAYS, *WEEK_LAGS)


def _merge_days(spark: SparkSession, path: str, fresh: DataFrame, keys: list[str]) -> None:
    """Puts rows into their report days in place of those with the same key, leaving other days alone."""
    stored = read_or_none(spark, path)
    if stored is not None:
        days = [r[DAY] for r in fresh.select(DAY).distinct().collect()]
        kept = null_safe_join(stored.filter(F.col(DAY).isin(days)), fresh.select(*keys), keys, "left_anti")
        fresh = fresh.unionByName(kept.select(fresh.columns))
    overwrite_partitions(fresh, path, DAY)


def _changed_days(spark: SparkSession, fact: str, run_date: dt.date, stored: DataFrame | None) -> DataFrame:
    """Campaign-days that have appeared, changed or gone (``deleted``) since they were stored."""
    table = spark.read.parquet(fact)
    if stored is not None:
        touched = written(table.filter(F.col(PARTITION) == F.lit(run_date)).select(*inc.COARSE_KEYS).distinct(), "touched")
        held = inc.partitions_with(spark, fact, touched, inc.CAMPAIGN_DAY)
        table = null_safe_join(table.filter(F.col(PARTITION).isin(held)), touched, inc.COARSE_KEYS, "left_semi")
    current = inc.current_state(table, facts.PRODUCT_AD_KEYS).filter(~F.col("deleted"))
    now = marts.campaign_daily(current).filter(F.col(DAY).isNotNull())
    if stored is None:
        return now.withColumn("deleted", F.lit(False))
    was = null_safe_join(stored.filter(~F.col("deleted")), touched, inc.COARSE_KEYS, "left_semi").select(now.columns)
    gone = null_safe_join(was, now.select(*KEYS), KEYS, "left_anti")
    return now.exceptAll(was).withColumn("deleted", F.lit(False)).unionByName(gone.withColumn("deleted", F.lit(True)))


def _with_reach(days: DataFrame) -> DataFrame:
    """Campaign-days with ``reached``: whether a ``changed`` one is in their history, or they are one."""
    series = calendar_window(alerts.CAMPAIGN_SERIES)
    seen = [F.max("changed").over(series.rangeBetween(-first, -last)) for first, last in ((SEEN_DAYS, 0), (YEAR_LAG, YEAR_LAG))]
    return days.withColumn("reached", F.coalesce(seen[0], F.lit(False)) | F.coalesce(seen[1], F.lit(False))).drop("changed")


def differing_days(then: DataFrame, now: DataFrame) -> DataFrame:
    """Two states of the campaign-days in one table, the current one marked ``now``.

    ``reached`` tells on which days their alerts may differ: where a difference is in the history, or is the day's own.
    """
    values = [c for c in now.columns if c not in KEYS]
    sides = {"then": "not now", "now": "now"}
    both = then.withColumn("now", F.lit(False)).unionByName(now.withColumn("now", F.lit(True)))
    days = both.groupBy(*KEYS).agg(
        *[F.max(F.expr(of)).alias(f"in_{s}") for s, of in sides.items()],
        *[F.max(F.expr(f"case when {of} then {c} end")).alias(f"{s}_{c}") for s, of in sides.items() for c in values])
    same = " and ".join(["in_then", "in_now", *[f"then_{c} <=> now_{c}" for c in values]])
    rows = ", ".join(f"named_struct('present', in_{s}, 'now', {s == 'now'}, " + ", ".join(f"'{c}', {s}_{c}" for c in values) + ")"
                     for s in sides)
    return (_with_reach(days.withColumn("changed", F.expr(f"not ({same})")))
            .select(*KEYS, "reached", F.expr(f"inline(array({rows}))")).filter("present").drop("present"))


def restatements(then: DataFrame, now: DataFrame, thresholds: DataFrame, known_at: dt.datetime) -> DataFrame:
    """``alerts.alert_restatements`` from the campaign-days of both states, scoring only days on which alerts may differ.

    History only reaches back, so days from ``known_at`` on play no part.
    """
    early = F.col(DAY) < F.lit(known_at.date())
    days = differing_days(then.filter(early), now.filter(early))
    return alerts.restated(alerts.campaign_alerts_of(days, thresholds, "reached", apart=["now"]))


def refresh_campaign_alerts(spark: SparkSession, reports: Reports, thresholds: DataFrame, folder: str,
                            run_date: dt.date) -> DataFrame:
    """One run over all loads in ``reports``; ``run_date`` is later than that of the run before.

    ``thresholds`` is the pivoted table of limits, taken to be the same as before. The first run
    publishes everything. Returns the keys of the campaign-days that were scored, and of those that are gone (``deleted``).
    """
    parents = {}
    for feed, spec in FEEDS.items():
        raw = reports[spec.table]
        parents[feed] = inc.Parent(f"{folder}/stage/{spec.name}", spec, staging.stage(raw, spec).schema)
        inc.refresh_stage(spark, raw, spec, parents[feed].path)
    inc.refresh_product_ad_fact(spark, parents, f"{folder}/fact", run_date)

    stored = read_or_none(spark, f"{folder}/campaign_days")
    changes = written(_changed_days(spark, f"{folder}/fact", run_date, stored), "changed-campaign-days")
    days = changes.withColumn("changed", F.lit(True))
    if stored is not None:
        series = list(alerts.CAMPAIGN_SERIES)
        others = null_safe_join(stored.filter(~F.col("deleted")), changes.select(*series).distinct(), series, "left_semi")
        others = null_safe_join(others, changes.select(*KEYS), KEYS, "left_anti").withColumn("changed", F.lit(False))
        days = days.unionByName(others.select(days.columns))
    days = written(_with_reach(days), "reached-campaign-days")
    reached = days.filter("reached").select(*KEYS, "deleted")

    keys = [*KEYS, "comparison_type"]
    found = written(alerts.campaign_alerts_of(days.filter(~F.col("deleted")).drop("deleted"), thresholds, "reached")
                    .withColumn("deleted", F.lit(False)), "alerts")
    published = read_or_none(spark, f"{folder}/alerts")
    if published is not None:
        before = null_safe_join(published.filter(~F.col("deleted")), reached, KEYS, "left_semi").select(found.columns)
        withdrawn = null_safe_join(before, found.select(*keys), keys, "left_anti").withColumn("deleted", F.lit(True))
        found = written(found.unionByName(withdrawn), "alerts")
    _merge_days(spark, f"{folder}/alerts", found, keys)
    _merge_days(spark, f"{folder}/campaign_days", changes, KEYS)
    return reached


def published(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """The current ``alerts`` or ``campaign_days``; None if there have never been any."""
    table = read_or_none(spark, f"{folder}/{name}")
    return None if table is None else table.filter(~F.col("deleted")).drop("deleted")


def _daily_count(rows: DataFrame | None, name: str, spark: SparkSession) -> DataFrame:
    if rows is None:
        return spark.createDataFrame([], f"client_name string, {DAY} date, kind string, n bigint")
    return rows.groupBy("client_name", DAY).agg(F.count("*").alias("n")).select("client_name", DAY, F.lit(name).alias("kind"), "n")


def refresh_report(spark: SparkSession, reports: Reports, thresholds: DataFrame, folder: str, known_at: dt.datetime) -> DataFrame:
    """Publishes alerts from loads before ``known_at``, brings them up to date with all loads, and reports both per account-day."""
    early = Reports(spark, reports.root, reports.deny, loaded_before=known_at)
    refresh_campaign_alerts(spark, early, thresholds, folder, known_at.date())
    counts = [_daily_count(published(spark, folder, "alerts"), "alerts_before", spark),
              _daily_count(published(spark, folder, "campaign_days"), "days_before", spark)]
    counts = [written(c, "counts") for c in counts]
    reached = refresh_campaign_alerts(spark, reports, thresholds, folder, known_at.date() + dt.timedelta(days=1))
    counts += [_daily_count(published(spark, folder, "alerts"), "alerts_after", spark),
               _daily_count(published(spark, folder, "campaign_days"), "campaign_days", spark),
               _daily_count(reached.filter(~F.col("deleted")), "recomputed", spark)]
    rows = counts[0]
    for other in counts[1:]:
        rows = rows.unionByName(other)
    return rows.groupBy("client_name", DAY).agg(*[
        F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).cast("bigint").alias(kind)
        for kind in ("campaign_days", "recomputed", "alerts_before", "alerts_after")])
