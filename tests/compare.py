"""Row-multiset comparison of a Spark DataFrame with a DuckDB result."""

from __future__ import annotations

import datetime
import decimal
from collections import Counter

import duckdb

from sellerpulse.sources.reports import REPORT_TABLES, THRESHOLD_TABLE


def canon(v) -> str:
    """Engine-neutral text of a value; numbers to 9 significant digits."""
    if v is None:
        return "<null>"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return "0" if f == 0 else f"{f:.9g}"
    if isinstance(v, datetime.datetime):
        if v.tzinfo:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return str(v)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in list(REPORT_TABLES) + [THRESHOLD_TABLE]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def differences(df, con: duckdb.DuckDBPyConnection, sql: str) -> list[str]:
    """Empty when ``df`` and the statement return the same columns and rows."""
    cur = con.execute(sql)
    dcols = [d[0] for d in cur.description]
    drows = Counter(tuple(canon(x) for x in r) for r in cur.fetchall())
    srows = Counter(tuple(canon(x) for x in r) for r in df.collect())
    out = []
    if [c.lower() for c in df.columns] != [c.lower() for c in dcols]:
        out.append(f"columns {df.columns} != {dcols}")
    if srows != drows:
        a, b = srows - drows, drows - srows
        out.append(f"rows only in Spark: {sum(a.values())}, only in SQL: {sum(b.values())}")
        out += [f"  spark {r}" for r in list(a)[:3]] + [f"  sql   {r}" for r in list(b)[:3]]
    return out
