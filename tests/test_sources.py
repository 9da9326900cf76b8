"""Shard scans, partition overwrite and run state, on small tables built here.

Tenant and campaign names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sellerpulse.sources.reports import like_to_glob, publish_view, scan_shards
from sellerpulse.sources.tables import (
    RunState,
    overwrite_partitions,
    publish_table,
    read_published,
    read_state,
    replace_table,
    write_state,
)


def test_like_pattern_becomes_glob():
    assert like_to_glob("%_SponsoredProducts_CampaignsReport") == "*?SponsoredProducts?CampaignsReport"


def test_scan_shards_tags_each_row_with_its_table(spark, tmp_path):
    for shard, n in (("acme_SponsoredProducts_CampaignsReport", 2), ("zeta_SponsoredProducts_CampaignsReport", 1),
                     ("zeta_SponsoredProducts_CampaignsReport_audit", 1), ("acme_OtherReport", 5)):
        spark.range(n).withColumn("cost", F.lit(1)).write.parquet(str(tmp_path / shard))
    df = scan_shards(spark, str(tmp_path), "%_SponsoredProducts_CampaignsReport%", exclude_audit=True)
    got = sorted((r.shard, r["count"]) for r in df.groupBy("shard").count().collect())
    assert got == [("acme_SponsoredProducts_CampaignsReport", 2), ("zeta_SponsoredProducts_CampaignsReport", 1)]


def test_partition_overwrite_replaces_only_present_days(spark, tmp_path):
    path = str(tmp_path / "t")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    overwrite_partitions(spark.createDataFrame([(1, d1), (2, d2)], "v int, part_key date"), path)
    overwrite_partitions(spark.createDataFrame([(3, d2)], "v int, part_key date"), path)
    assert sorted((r.v, r.part_key) for r in spark.read.parquet(path).collect()) == [(1, d1), (3, d2)]
    replace_table(spark.createDataFrame([(9, d1)], "v int, part_key date"), path)
    assert [r.v for r in spark.read.parquet(path).collect()] == [9]


def test_stopped_publication_leaves_the_last_output(spark, tmp_path):
    path = str(tmp_path / "t")
    fails = spark.range(1).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish_table(fails, path)
    assert read_published(spark, path) is None
    for rows in (1, 2, 3):
        publish_table(spark.range(rows), path)
        with pytest.raises(Exception, match="stopped"):
            publish_table(fails, path)
        assert read_published(spark, path).count() == rows


def test_publication_may_read_the_table_it_replaces(spark, tmp_path):
    path = str(tmp_path / "t")
    publish_table(spark.range(2), path)
    publish_table(read_published(spark, path).union(spark.range(1)), path)
    assert sorted(r.id for r in read_published(spark, path).collect()) == [0, 0, 1]


def test_run_state_round_trip(spark, tmp_path):
    target = str(tmp_path / "t")
    assert read_state(spark, target) is None
    write_state(spark, target, RunState(5, dt.date(2024, 3, 1)))
    assert read_state(spark, target) == RunState(5, dt.date(2024, 3, 1))


def test_publish_view(spark):
    publish_view(spark.range(3), "three_rows")
    assert spark.table("three_rows").count() == 3
