"""Hand-computed cases for the operators, on small rows built here.

All tenants, campaigns and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from sellerpulse.functions import columns as C
from sellerpulse import jobs
from sellerpulse.operators import history as H
from sellerpulse.operators.dedup import delivery_order, latest_batch, latest_delivery, latest_row
from sellerpulse.operators.scoring import change, status, threshold_pivot
from sellerpulse.plans import alerts, marts

D = dt.date


def test_newest_delivery_breaks_load_time_ties_by_batch(spark):
    df = spark.createDataFrame(
        [("k", 1, 9, "a"), ("k", 2, 1, "b"), ("k", 2, 2, "c")], "key string, load_ms long, load_batch_id long, v string")
    row = latest_row(df, ["key"], ["load_ms", "load_batch_id", "v"]).collect()
    assert [(r.load_ms, r.load_batch_id) for r in row] == [(2, 2)]
    tied = latest_batch(df, ["key"], ["load_ms"]).collect()
    assert sorted(r.load_batch_id for r in tied) == [1, 2]


def test_newest_delivery_for_few_columns_is_that_of_whole_rows(spark):
    columns = ["key", "first", "second", "load_ms", "load_batch_id"]
    df = spark.createDataFrame(
        [("a", "x", 9, 5, 1), ("a", "y", 1, 5, 1), ("a", "z", 1, 4, 2), ("b", None, 7, 5, 1), ("b", "", 1, 5, 1),
         ("c", "x", 1, 5, 1), ("c", "x", 1, 5, 1), (None, "x", 2, None, 1), (None, "x", None, None, 1), ("d", "x", 1, 3, 1)],
        "key string, first string, second long, load_ms long, load_batch_id long")
    found = latest_delivery(df, ["key"], columns)
    whole = latest_row(df, ["key"], delivery_order(columns, ["key"]))
    assert found.columns == columns
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in whole.collect()}
    assert found.count() == 5
    assert {r.key: r.second for r in found.select("key", "second").collect()} == {"a": 1, "b": 1, "c": 1, "d": 1, None: 2}


def test_newest_delivery_ranks_null_lowest_and_groups_null_keys(spark):
    df = spark.createDataFrame(
        [(None, 5, 1, None), (None, 5, 1, "x"), ("k", 1, 1, "y")], "key string, load_ms long, load_batch_id long, v string")
    rows = {r.key: r.v for r in latest_row(df, ["key"], ["load_ms", "load_batch_id", "v"]).collect()}
    assert rows == {None: "x", "k": "y"}


def test_row_key_hash(spark):
    df = spark.createDataFrame([("a", None, 1)], "a string, b string, c long")
    assert df.select(C.row_key(df, ["a", "b", "c"]).alias("k")).first().k == "77847c93ea2e3606ce0ad4cccd3d8437"


def test_text_parsing(spark):
    df = spark.createDataFrame([("1,234.5%", "$1,234.50"), ("N/A", None), ("87.25%", "$0.99")], "p string, m string")
    got = [(r.p, r.m) for r in df.select(C.parse_percent("p").alias("p"), C.parse_money("m").alias("m")).collect()]
    assert got[0] == (pytest.approx(12.345), pytest.approx(1234.5))
    assert got[1] == (None, None)
    assert got[2] == (pytest.approx(0.8725), pytest.approx(0.99))


def test_report_date_text(spark):
    df = spark.createDataFrame([("2023-09-18",), ("20230919",), ("18/09/2023",), (None,)], "t string")
    got = [r.d for r in df.select(C.parse_report_date("t").alias("d")).collect()]
    assert got == [D(2023, 9, 18), D(2023, 9, 19), None, None]


def test_pacific_day_follows_daylight_saving(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2023, 3, 12, 7, 59, 59),), (dt.datetime(2023, 3, 13, 7, 0, 0),)], "ts timestamp")
    got = [r.d for r in df.select(C.local_date("ts").alias("d")).collect()]
    assert got == [D(2023, 3, 11), D(2023, 3, 13)]


def test_utc_day_of_epoch_ms(spark):
    df = spark.createDataFrame([(1678449600000,), (1678406399999,)], "ms long")  # 2023-03-10 12:00, 2023-03-09 23:59:59.999
    assert [r.d for r in df.select(C.utc_day_of_ms("ms").alias("d")).collect()] == [D(2023, 3, 10), D(2023, 3, 9)]


def _series(spark, days):
    return spark.createDataFrame([("s", D(2023, 1, d), d) for d in days], "sid string, report_date date, v long")


def test_calendar_lag_versus_row_lag(spark):
    df = _series(spark, [d for d in range(1, 16) if d != 4])
    cw, rw = H.calendar_window(["sid"]), H.row_window(["sid"])
    got = {r.report_date.day: (r.cal, r.row) for r in df.select(
        "report_date", H.calendar_lag("v", cw, 7).alias("cal"), H.row_lag("v", rw, 7).alias("row")).collect()}
    assert got[9] == (2, 1)
    assert got[11] == (None, 3)


def test_trailing_and_open_means(spark):
    df = spark.createDataFrame([("s", D(2023, 1, 1), 10), ("s", D(2023, 1, 2), 20), ("s", D(2023, 1, 3), 90)],
                               "sid string, report_date date, v long")
    w = H.calendar_window(["sid"])
    ts, tc = H.trailing_sum_count("v", w, 30)
    os_, oc = H.open_sum_count("v", w, 30)
    got = {r.report_date.day: (r.t, r.o) for r in df.select(
        "report_date", H.mean_or_null(ts, tc).alias("t"), H.mean_or_null(os_, oc).alias("o")).collect()}
    assert got[2] == (10.0, 50.0)
    assert got[1][0] is None


def test_row_average_skips_nulls_and_starts_null(spark):
    df = spark.createDataFrame([("s", D(2023, 1, 1), 10), ("s", D(2023, 1, 2), None), ("s", D(2023, 1, 3), 30)],
                               "sid string, report_date date, v long")
    got = [r.a for r in df.select(H.row_average("v", H.row_window(["sid"]), 30).alias("a"))
           .orderBy(F.col("a").asc_nulls_first()).collect()]
    assert got == [None, 10.0, 10.0]


def test_ratio_rules(spark):
    df = spark.createDataFrame([(5, 0), (0, 0), (6, 3), (None, 2)], "n long, d long")
    got = df.select(C.ratio_or_zero("n", "d").alias("z"), C.ratio_with_fallback("n", "d").alias("f")).collect()
    assert [r.z for r in got] == [0.0, 0.0, 2.0, 0.0]
    assert [r.f for r in got] == [1.0, 0.0, 2.0, 0.0]


def test_organic_split_floors_at_zero_and_keeps_null(spark):
    sales = spark.createDataFrame(
        [(D(2023, 1, d), "t", "US", Decimal(100), 10, 5) for d in (1, 2, 3)],
        "report_date date, client_name string, country_name string, TotalSales decimal(28,0), Units long, Orders long")
    ads = spark.createDataFrame(
        [(D(2023, 1, 1), "t", "US", "Total", Decimal(30), 3, 1), (D(2023, 1, 2), "t", "US", "Total", Decimal(120), 20, 9)],
        "report_date date, client_name string, country_name string, ad_type string, AdSales decimal(28,4), "
        "AdUnits long, AdOrders long")
    got = {r.report_date.day: (r.OrganicSales, r.OrganicUnits)
           for r in marts.organic_split(sales, ads).collect()}
    assert got == {1: (Decimal("70.0000"), 7), 2: (Decimal("0.0000"), 0), 3: (None, None)}
    zero = {r.report_date.day: (r.OrganicSales, r.OrganicUnits)
            for r in marts.organic_split(sales, ads, missing_ads_as_zero=True).collect()}
    assert zero[3] == (Decimal("100.0000"), 10)


def test_change_and_status(spark):
    df = spark.createDataFrame([(125.0, 100.0), (126.0, 100.0), (74.0, 100.0), (8.0, 4.0), (5.0, 0.0)],
                               "x double, b double")
    out = df.selectExpr("*", change("x", "b", "one") + " as v", change("x", "b", "zero") + " as z").selectExpr(
        "v", "z", status("x", "b", "v", "10D", "0.25D") + " as s").collect()
    assert [r.s for r in out] == [0, 1, -1, 0, 0]
    assert (out[4].v, out[4].z) == (1.0, 0.0)


def test_threshold_pivot_sums_repeated_rows(spark):
    rows = [("t", "US", "ACOS", "March", Decimal("1"), Decimal("0.25"))] * 2 + [("t", "US", "Other", "March", Decimal(9), Decimal(9))]
    df = spark.createDataFrame(rows, "client_name string, countryname string, kpi_name string, month string, "
                                     "threshold_value decimal(18,4), threshold_percent decimal(18,4)")
    r = threshold_pivot(df).first()
    assert (r.thv_ACOS, r.thp_ACOS, r.thv_AdSpend) == (Decimal("2.0000"), Decimal("0.5000"), None)


def test_gauge_targets(spark):
    df = spark.createDataFrame([(140.0, 0.4, 1), (0.0, 0.0, 0), (60.0, -0.4, -1), (None, -0.1, 0)],
                               "K double, var_K double, status_K int")
    got = df.selectExpr(*alerts.gauge_columns("K")).collect()
    assert (got[2].Target1_K, got[2].Target2_K) == (pytest.approx(100.0), pytest.approx(1.0))
    assert (got[3].K, got[3].Target1_K, got[3].Target2_K) == (1e-7, pytest.approx(1.25e-7), pytest.approx(0.5))
    assert (got[0].Target1_K, got[0].Target2_K) == (pytest.approx(100.0), pytest.approx(1.0))
    assert (got[1].K, got[1].var_K) == (1e-7, 1e-7)
    assert (got[1].Target1_K, got[1].Target2_K) == (pytest.approx(1.25e-7), 0.0)


def test_level_alert_reads_buy_box_limit_on_0_to_100_scale(spark):
    df = spark.createDataFrame([(0.79, 0.0, Decimal(80), Decimal("0.5")), (0.81, 0.0, Decimal(80), Decimal("0.5")),
                                (0.9, None, None, None)],
                               "BuyBoxPercent double, ReturnRate double, thp_BuyBoxPercent decimal(28,4), "
                               "thp_ReturnRate decimal(28,4)")
    assert [r.a for r in df.select(alerts.level_alert().alias("a")).collect()] == [True, False, False]


def test_four_week_baseline_and_baseline_ratio(spark):
    """Weekly spend/sales (10, 100), (30, 100), (0, 0), (20, 400) before a day: baseline ACOS 0.1."""
    spec = alerts.CAMPAIGN_SPEC
    d0 = D(2023, 3, 1)
    weekly = [(28, 10, 100), (21, 30, 100), (14, 0, 0), (7, 20, 400)]
    rows = [(d0 - dt.timedelta(days=n), Decimal(s), Decimal(v)) for n, s, v in weekly] + [(d0, Decimal(5), Decimal(5))]
    df = spark.createDataFrame(
        [Row(report_date=d, client_name="t", country_name="US", campaign_id="1", campaign_name="c",
             ad_type="SponsoredProduct", AdSales=v, AdSpend=s, AdOrders=0, AdClicks=0, AdImpressions=0,
             ACOS=0.0, AdCR=0.0, AdCTR=0.0) for d, s, v in rows])
    base = alerts.campaign_baselines(df).filter(
        (F.col("report_date") == F.lit(d0)) & (F.col("comparison_type") == "Last 4 SDLW Avg")).first()
    assert base.base_AdSpend == pytest.approx(15.0)
    assert base.base_ACOS == pytest.approx(0.1)


def test_undated_rows_stay_out_of_history(spark):
    """Day n has value n; the undated row has 1000 and no calendar history."""
    rows = [("s", D(2024, 1, n), float(n)) for n in range(1, 10)] + [("s", None, 1000.0)]
    df = spark.createDataFrame(rows, "sid string, report_date date, v double")
    cw, rw = H.calendar_window(["sid"]), H.row_window(["sid"])
    got = {r.report_date: r for r in df.select(
        "report_date", H.calendar_lag("v", cw, 7).alias("lag"), H.row_lag("v", rw, 7).alias("row"),
        H.mean_or_null(*H.trailing_sum_count("v", cw, 30)).alias("trailing"),
        H.mean_or_null(*H.open_sum_count("v", cw, 30)).alias("open"),
        H.row_average("v", rw, 30).alias("mean")).collect()}
    assert tuple(got[None])[1:5:2] == (None, None) and got[None].open is None
    day = got[D(2024, 1, 9)]
    assert (day.lag, day.row, day.trailing, day.open, day.mean) == (2.0, 2.0, 4.5, 4.5, 4.5)
    assert got[D(2024, 1, 1)].open == 5.5


def test_building_a_job_runs_nothing(spark, data_dir):
    """Jobs are plans: no Spark job starts before the caller acts on one."""
    spark.sparkContext.setJobGroup("building", "building")
    for job in (jobs.order_fact, jobs.campaign_alerts, jobs.threshold_coverage):
        job(spark, f"{data_dir}/sf0.001")
    started = spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # Reading a Parquet table's schema is a job of one task.
    infos = [spark.sparkContext.statusTracker().getJobInfo(i) for i in started]
    stages = [spark.sparkContext.statusTracker().getStageInfo(s) for i in infos for s in i.stageIds]
    assert all("parquet" in s.name for s in stages)


def test_order_links_do_not_depend_on_the_join(spark, data_dir):
    """One product has a tenth of all order lines; the rows are the same if nothing is broadcast."""
    setting, found = "spark.sql.autoBroadcastJoinThreshold", []
    before = spark.conf.get(setting)
    for threshold in (before, "-1"):
        spark.conf.set(setting, threshold)
        found.append(sorted(jobs.order_fact(spark, f"{data_dir}/sf0.001").select("row_key", F.coalesce("link", F.lit(""))).collect()))
    spark.conf.set(setting, before)
    assert found[0] == found[1]


def test_trailing_velocity_and_cover(spark):
    """Three units on one day and 60 in stock the next: 0.1 a day, 600 days."""
    sales = spark.createDataFrame([(D(2024, 3, 1), "t", None, "A", 2), (D(2024, 3, 1), "t", None, "A", 1), (None, "t", None, "A", 99),
                                   (D(2024, 4, 1), "t", None, "A", 50)],
                                  "report_date date, client_name string, country_name string, asin string, Units long")
    stock = spark.createDataFrame([(D(2024, 3, 2), "t", None, "A", 60), (D(2024, 3, 31), "t", None, "A", 0)],
                                  "report_date date, client_name string, country_name string, asin string, StockUnits long")
    got = {r.report_date: (r.units_30d, r.AvgUnitsSold, r.StockUnits, r.DaysCoverage)
           for r in marts.trailing_sales_velocity(sales, stock).collect()}
    assert got == {D(2024, 3, 1): (0, 0.0, None, None), D(2024, 3, 2): (3, 0.1, 60, 600.0),
                   D(2024, 3, 31): (3, 0.1, 0, 0.0), D(2024, 4, 1): (0, 0.0, None, None)}


def test_report_gaps_match_the_calendar(spark, data_dir):
    """Delivered and missing days of each series fill its calendar."""
    root = f"{data_dir}/sf0.001"
    days = {}
    for r in spark.read.parquet(f"{root}/traffic_report.parquet").where("not lower(shard) like '%audit%'").collect():
        country = {"US": "United States", "CA": "Canada", "MX": "Mexico"}.get(r.marketplaceName, r.marketplaceName)
        days.setdefault((r.shard.split("_")[0], country), set()).add(r.date)
    want = {(*key, d) for key, found in days.items()
            for d in (min(found) + dt.timedelta(days=n) for n in range((max(found) - min(found)).days)) if d not in found}
    gaps = jobs.report_gaps(spark, root).where("source_table = 'traffic_report'").collect()
    got = [(r.client_name, r.country_name, r.first_missing + dt.timedelta(days=n)) for r in gaps for n in range(r.missing_days)]
    assert len(got) == len(set(got)) and set(got) == want
    assert all(r.last_missing == r.first_missing + dt.timedelta(days=r.missing_days - 1) for r in gaps)
