"""Published alerts after new loads equal those of a full run, and only reachable campaign-days are scored again."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from sellerpulse import jobs
from sellerpulse.plans import alert_refresh
from sellerpulse.session import scratch_dir
from sellerpulse.sources.reports import Reports


def test_refreshed_alerts_equal_a_full_run(spark, data_dir):
    root, known_at, folder = f"{data_dir}/sf0.001", dt.datetime(2024, 9, 20), scratch_dir(spark, "alerts")
    found = alert_refresh.refresh_report(spark, Reports(spark, root), jobs.threshold_pivot(spark, root), folder, known_at).collect()

    want = jobs.campaign_alerts(spark, root)
    got = alert_refresh.published(spark, folder, "alerts").select(want.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()

    early, late = ({tuple(r[:6]): tuple(r) for r in jobs.campaign_daily(spark, reports).where("report_date is not null").collect()}
                   for reports in (Reports(spark, root, loaded_before=known_at), root))
    changed = defaultdict(set)
    for key in early.keys() | late.keys():
        if early.get(key) != late.get(key):
            changed[key[1:]].add(key[0])
    reached = Counter((key[1], key[0]) for key in late if any(
        0 <= (key[0] - day).days <= 90 or (key[0] - day).days == 364 for day in changed[key[1:]]))
    assert 0 < sum(reached.values()) < len(late)
    assert {(r.client_name, r.report_date): r.recomputed for r in found if r.recomputed} == reached
    days = Counter((key[1], key[0]) for key in late)
    assert {(r.client_name, r.report_date): r.campaign_days for r in found} == {
        k: days[k] for k in {(key[1], key[0]) for key in early.keys() | late.keys()}}


def test_days_that_no_difference_reaches_are_not_scored_again(spark):
    """Campaign "a" differs on one day, "b" on none, and "c" is new."""
    def state(spend, new):
        return spark.sql(f"""select date_add(date'2024-01-01', cast(id * 50 as int)) as report_date, 'acme' as client_name, 'Norway' as country_name,
            c as campaign_id, c as campaign_name, 'SP' as ad_type, if(c = 'a' and id = 1, {spend}, 5) as AdSpend
            from range(5) lateral view explode(split('{new}', ',')) as c""")

    days = alert_refresh.differing_days(state(5, "a,b"), state(6, "a,b,c"))
    reached = {(r.campaign_id, (r.report_date - dt.date(2024, 1, 1)).days, r.now) for r in days.filter("reached").collect()}
    assert days.count() == 25
    assert reached == {("a", d, now) for d in (50, 100) for now in (False, True)} | {("c", d, True) for d in range(0, 250, 50)}
