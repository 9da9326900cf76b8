"""Compacted tables keep their current state, whenever the compaction stops."""

from __future__ import annotations

import datetime as dt

import pytest

from sellerpulse.operators.dedup import current_state
from sellerpulse.sources import compaction
from sellerpulse.sources.tables import overwrite_partitions

KEYS = ["client_name", "sku"]


def day(n: int) -> dt.date:
    return dt.date(2024, 5, n)


@pytest.fixture
def table(spark, tmp_path):
    """Day 1 is replaced in full, day 2 in part, day 3 not at all."""
    path = str(tmp_path / "orders")
    overwrite_partitions(spark.createDataFrame(
        [("acme", "a", 1, day(1)), (None, None, 2, day(1)), ("acme", "a", 3, day(2)), ("acme", "b", 4, day(2)),
         (None, None, 5, day(2)), ("acme", "a", 6, day(3)), ("acme", None, 7, day(3))],
        "client_name string, sku string, load_ms bigint, part_key date"), path)
    return path


CURRENT = [4, 5, 6, 7]


def current(spark, path):
    return sorted(r.load_ms for r in current_state(compaction.read_versions(spark, path, KEYS), KEYS).collect())


def test_only_current_versions_stay(spark, table):
    untouched = {f for f in spark.read.parquet(table).inputFiles() if "2024-05-03" in f}
    assert current(spark, table) == CURRENT
    assert compaction.compact(spark, table, KEYS) == 3
    assert sorted(r.load_ms for r in spark.read.parquet(table).collect()) == CURRENT
    assert untouched <= set(spark.read.parquet(table).inputFiles())
    assert compaction.compact(spark, table, KEYS) == 0
    assert current(spark, table) == CURRENT


def test_kept_rows_are_not_shuffled(spark, tmp_path):
    """Files longer than one bitmap, of which every third row is replaced."""
    path, n = str(tmp_path / "long"), 70_000
    rows = spark.range(n).selectExpr("id as sku", "id as load_ms", "date'2024-05-01' as part_key").coalesce(1)
    overwrite_partitions(rows.unionByName(rows.filter("sku % 3 = 0").selectExpr(
        "sku", f"load_ms + {n} as load_ms", "date'2024-05-02' as part_key")), path)
    table = spark.read.parquet(path)
    replaced = table.filter("part_key = '2024-05-01' and sku % 3 = 0").selectExpr(
        "part_key", "_metadata.file_name as __file", "_metadata.row_index as __row")
    kept = compaction._without(table, replaced.localCheckpoint(), "part_key")
    assert kept.count() == n
    assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    assert compaction.compact(spark, path, ["sku"]) == (n + 2) // 3
    assert spark.read.parquet(path).selectExpr("count(*)", "count(distinct sku)", "sum(if(sku % 3 = 0, load_ms - sku, 0))").first() == (
        n, n, n * ((n + 2) // 3))


def test_missing_table_has_nothing_to_drop(spark, tmp_path):
    assert compaction.compact(spark, str(tmp_path / "none"), KEYS) == 0


def test_a_stop_while_partitions_are_replaced_loses_nothing(spark, table, monkeypatch):
    """The stop comes when a partition's old rows are gone and its new ones not yet in place."""
    def stop(df, path, version, **_):
        df.filter("false").drop(version).write.mode("overwrite").parquet(f"{path}/{version}={day(2)}")
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(compaction, "overwrite_partitions", stop)
        with pytest.raises(KeyboardInterrupt):
            compaction.compact(spark, table, KEYS)
    assert 4 not in [r.load_ms for r in spark.read.parquet(table).collect()]
    assert current(spark, table) == CURRENT
    compaction.compact(spark, table, KEYS)
    assert sorted(r.load_ms for r in spark.read.parquet(table).collect()) == CURRENT
    assert current(spark, table) == CURRENT
