"""History windows against a brute-force computation on random sparse series."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sellerpulse.operators import history as H
from sellerpulse.operators.scoring import ScoreSpec, with_history

BASE = dt.date(2023, 1, 1)

series = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(min_value=0, max_value=400),
              st.one_of(st.none(), st.integers(min_value=-50, max_value=500))),
    min_size=1, max_size=40,
    unique_by=lambda r: (r[0], r[1]),
)


def brute(rows):
    """Per (series, day): lags by calendar and by row, trailing and open means, row means."""
    out = {}
    by_series = {}
    for s, d, v in rows:
        by_series.setdefault(s, {})[d] = v
    for s, days in by_series.items():
        ordered = sorted(days)
        for i, d in enumerate(ordered):
            cal7 = days.get(d - 7)
            row7 = days[ordered[i - 7]] if i >= 7 else None
            trailing = [days[x] for x in ordered if d - 30 <= x <= d - 1]
            opened = [days[x] for x in ordered if x >= d - 30 and x != d]
            prev30 = [days[x] for x in ordered[max(0, i - 30):i] if days[x] is not None]

            def mean(vals):
                present = [v for v in vals if v is not None]
                return (sum(present) / len(vals)) if vals else None

            out[(s, d)] = (
                cal7,
                0 if row7 is None else row7,
                mean([v or 0 for v in trailing]) if trailing else None,
                mean([v or 0 for v in opened]) if opened else None,
                (sum(prev30) / len(prev30)) if prev30 else None,
            )
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=series)
def test_windows_match_brute_force(spark, rows):
    df = spark.createDataFrame(
        [(s, BASE + dt.timedelta(days=d), v) for s, d, v in rows], "sid string, report_date date, v long")
    filled = df.selectExpr("sid", "report_date", "v", "coalesce(v, 0) AS v0")
    cw, rw = H.calendar_window(["sid"]), H.row_window(["sid"])
    ts, tc = H.trailing_sum_count("v0", cw, 30)
    os_, oc = H.open_sum_count("v0", cw, 30)
    got = {
        (r.sid, (r.report_date - BASE).days): (r.cal7, r.row7, r.t30, r.o30, r.r30)
        for r in filled.select(
            "sid", "report_date",
            H.calendar_lag("v", cw, 7).alias("cal7"),
            H.row_lag("v", rw, 7).alias("row7"),
            H.mean_or_null(ts, tc).alias("t30"),
            H.mean_or_null(os_, oc).alias("o30"),
            H.row_average("v", rw, 30).alias("r30"),
        ).collect()
    }
    want = brute(rows)
    assert got.keys() == want.keys()
    for k, (a, b) in ((k, (got[k], want[k])) for k in want):
        assert a[0] == b[0] and a[1] == b[1], (k, a, b)
        for x, y in zip(a[2:], b[2:]):
            assert (x is None and y is None) or abs(x - y) < 1e-9, (k, a, b)


def test_means_cost_the_same_however_far_they_reach_back(spark):
    rows = [("a", BASE + dt.timedelta(days=d), None if d == 5 else d) for d in (0, 1, 5, 29, 30, 31, 95, 200)] + [("a", None, 7)]
    df = spark.createDataFrame(rows, "sid string, report_date date, v long")
    for kind, frame in (("calendar", "RangeFrame"), ("rows", "RowFrame")):
        known = with_history(df, ScoreSpec(("sid",), ("v",), (), {}, history=kind))
        plan = known._jdf.queryExecution().optimizedPlan().toString()
        assert f"{frame}, -30, -1" not in plan and f"{frame}, -90, -1" not in plan
        w = H.calendar_window(["sid"]) if kind == "calendar" else H.row_window(["sid"])
        direct = df.select("report_date", *[
            H.mean_or_null(*H.trailing_sum_count("v", w, n)) if kind == "calendar" else H.row_average("v", w, n) for n in (30, 90)])
        want = {r[0]: tuple((x or 0.0) if kind == "calendar" else x for x in r[1:]) for r in direct.collect()}
        assert {r.report_date: (r["__h_v_a30"], r["__h_v_a90"]) for r in known.collect()} == want
