"""History of a daily series as window frames instead of self-joins.

A series is the rows sharing its dimension columns, with at most one row per
day. "n calendar days earlier" is a range frame over ``unix_date`` bounded at
exactly -n; trailing means are range frames [-n, -1]. All frames share one
partitioning and ordering, so Spark evaluates every metric and offset in a
single window operator after one shuffle, where the equivalent self-joins
would shuffle and join once per offset.

A row without a date has no calendar history and is in no other row's. Where
rows are counted it comes last, so no dated row counts it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

WEEK_LAGS = (7, 14, 21, 28)
YEAR_LAG = 364
LAGS = WEEK_LAGS + (YEAR_LAG,)
AVERAGE_DAYS = (30, 90)


def calendar_window(dims: Sequence[str], date_col: str = "report_date") -> WindowSpec:
    """Series ordered by day number, for range frames in days."""
    day = F.unix_date(F.col(date_col))
    return Window.partitionBy(*dims, day.isNull()).orderBy(day)


def row_window(dims: Sequence[str], date_col: str = "report_date") -> WindowSpec:
    """Series ordered by day, for frames counted in rows."""
    return Window.partitionBy(*dims).orderBy(F.col(date_col).asc_nulls_last())


def _dated(value: str | Column, date_col: str) -> Column:
    """The value of a dated row, else NULL."""
    return F.when(F.col(date_col).isNotNull(), F.col(value) if isinstance(value, str) else value)


def calendar_lag(value: str | Column, w: WindowSpec, days: int, date_col: str = "report_date") -> Column:
    """The series' value exactly ``days`` calendar days earlier; NULL without a row that day."""
    return F.max(_dated(value, date_col)).over(w.rangeBetween(-days, -days))


def trailing_sum_count(value: str | Column, w: WindowSpec, days: int,
                       date_col: str = "report_date") -> tuple[Column, Column]:
    """Sum and row count over the rows dated d - days .. d - 1."""
    frame = w.rangeBetween(-days, -1)
    return F.sum(_dated(value, date_col)).over(frame), F.count(date_col).over(frame)


def open_sum_count(value: str | Column, w: WindowSpec, days: int,
                   date_col: str = "report_date") -> tuple[Column, Column]:
    """Sum and count over rows dated on or after d - days, except the row itself.

    This reproduces a baseline with no upper bound: later days are averaged in.
    """
    v = _dated(value, date_col)
    frame = w.rangeBetween(-days, Window.unboundedFollowing)
    return (F.sum(v).over(frame) - v), (F.count(date_col).over(frame) - F.lit(1))


def mean_or_null(total: Column, count: Column) -> Column:
    """total / count in double precision; NULL when count is 0."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def row_lag(value: str | Column, w: WindowSpec, rows: int) -> Column:
    """The value ``rows`` rows earlier in the series; 0 when missing or NULL."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.lag(v, rows).over(w), F.lit(0))


def row_average(value: str | Column, w: WindowSpec, rows: int) -> Column:
    """Mean over the up to ``rows`` rows before the row, skipping NULLs (double)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.avg(v.cast("double")).over(w.rowsBetween(-rows, -1))


def with_trailing_means(df: DataFrame, values: Sequence[str], w: WindowSpec, names: dict[tuple[str, int], str],
                        calendar: bool, date_col: str = "report_date") -> DataFrame:
    """Adds each value's mean over the n days (or rows) before the row, as ``names[value, n]``; NULL without any.

    A mean comes from two running totals, so a row costs the same however long the mean reaches
    back. That needs exact sums: ``values`` are whole or decimal numbers. Over days a NULL counts
    as 0, as in ``trailing_sum_count``; over rows it is skipped, as in ``row_average``.
    """
    frame = w.rangeBetween if calendar else w.rowsBetween
    so_far = frame(Window.unboundedPreceding, Window.currentRow)
    dated = {v: _dated(v, date_col) if calendar else F.col(v) for v in values}
    counts = [F.count(date_col).over(so_far).alias("days")] if calendar else [
        F.count(c).over(so_far).alias(f"n_{v}") for v, c in dated.items()]
    totals = df.withColumn("__totals", F.struct(*counts, *[F.sum(c).over(so_far).alias(v) for v, c in dated.items()]))
    spans = sorted({n for _, n in names})
    ends = [(F.last("__totals").over(frame(Window.unboundedPreceding, -n)) if calendar else F.lag("__totals", n).over(w))
            .alias(f"__until{n}") for n in (1, *[n + 1 for n in spans])]

    def within(field: str, n: int) -> str:
        return f"(coalesce(__until1.{field}, 0) - coalesce(__until{n + 1}.{field}, 0))"

    means = []
    for (v, n), name in names.items():
        count = within("days" if calendar else f"n_{v}", n)
        means.append(f"case when {count} > 0 then cast({within(v, n)} as double) / cast({count} as double) end as {name}")
    return totals.select(*df.columns, *ends).selectExpr(*df.columns, *means)
