"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Date logic assumes the session time zone is UTC, which
``sellerpulse.session.ensure_utc`` sets.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MS_PER_DAY = 86_400_000
PACIFIC = "America/Los_Angeles"

# Marketplace code -> country name (traffic, inventory and return reports).
MARKETPLACE_COUNTRY = {"US": "United States", "CA": "Canada", "MX": "Mexico"}

# Order sales channel -> country name; other channels have no country.
CHANNEL_COUNTRY = {
    "Amazon.com": "United States",
    "Amazon.ca": "Canada",
    "Amazon.com.mx": "Mexico",
}

# Catalog marketplace -> order sales channel; other values pass through.
MARKETPLACE_CHANNEL = {
    "US": "Amazon.com",
    "CA": "Amazon.ca",
    "MX": "Amazon.com.mx",
    "Mexico": "Amazon.com.mx",
    "UK": "Amazon.co.uk",
    "Germany": "Amazon.de",
    "France": "Amazon.fr",
    "Italy": "Amazon.it",
    "Spain": "Amazon.es",
    "Sweden": "Amazon.se",
    "Poland": "Amazon.pl",
    "Turkey": "Amazon.com.tr",
}

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tenant_of(shard: str | Column = "shard") -> Column:
    """Tenant name: the shard name up to its first underscore."""
    return F.substring_index(col(shard), "_", 1)


def report_of(shard: str | Column = "shard") -> Column:
    """Report name: the shard text after the first underscore (whole name without one)."""
    s = col(shard)
    return F.when(s.contains("_"), F.regexp_extract(s, r"(?s)^[^_]*_(.*)$", 1)).otherwise(s)


def is_audit(shard: str | Column = "shard") -> Column:
    """Audit copies carry 'audit' (any case) in the shard name."""
    return F.lower(col(shard)).contains("audit")


def allowed(tenant: str | Column, deny: Sequence[str]) -> Column:
    """False for tenants whose whole name is on ``deny`` in any case."""
    return ~F.coalesce(F.lower(col(tenant)).isin([d.lower() for d in deny]), F.lit(False))


def utc_day_of_ms(ms: str | Column) -> Column:
    """UTC calendar day of an epoch-millisecond instant (independent of the session zone)."""
    return F.date_from_unix_date(F.floor(col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_ms(instant: dt.datetime) -> int:
    """Epoch milliseconds of an instant; one without a zone is in UTC."""
    return int((instant if instant.tzinfo else instant.replace(tzinfo=dt.timezone.utc)).timestamp() * 1000)


def local_date(ts: str | Column, zone: str = PACIFIC) -> Column:
    """Calendar day of an instant in ``zone``, daylight saving applied."""
    return F.to_date(F.from_utc_timestamp(col(ts), zone))


def parse_report_date(text: str | Column) -> Column:
    """Report date text in yyyy-MM-dd or yyyyMMdd form; anything else is NULL."""
    t = col(text)
    dashed = F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd")))
    compact = F.to_date(F.try_to_timestamp(t, F.lit("yyyyMMdd")))
    return (
        F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), dashed)
        .when(t.rlike(r"^[0-9]{8}$"), compact)
        .otherwise(F.lit(None).cast("date"))
    )


def as_date(c: str | Column, dtype: T.DataType) -> Column:
    """A date column, parsing report-date text where the source stores text."""
    return parse_report_date(c) if isinstance(dtype, T.StringType) else col(c)


def map_values(c: str | Column, mapping: Mapping[str, str], default: Column | None = None) -> Column:
    """Exact-text lookup as a CASE chain; unmatched values give ``default``."""
    c = col(c)
    out = None
    for k, v in mapping.items():
        out = F.when(c == F.lit(k), F.lit(v)) if out is None else out.when(c == F.lit(k), F.lit(v))
    return out.otherwise(default if default is not None else F.lit(None).cast("string"))


def marketplace_country(c: str | Column) -> Column:
    return map_values(c, MARKETPLACE_COUNTRY, default=col(c))


def channel_country(c: str | Column) -> Column:
    return map_values(c, CHANNEL_COUNTRY)


def marketplace_channel(c: str | Column) -> Column:
    return map_values(c, MARKETPLACE_CHANNEL, default=col(c))


def clean_number_text(c: str | Column, strip: str) -> Column:
    """Text with every character of ``strip`` removed and outer blanks trimmed."""
    return F.trim(F.translate(col(c), strip, ""))


def readable_number(c: str | Column, strip: str) -> Column:
    """True when the cleaned text is a plain decimal number."""
    return clean_number_text(c, strip).rlike(DECIMAL_TEXT)


def parse_percent(c: str | Column) -> Column:
    """'1,234.5%' -> 12.345; NULL or unreadable text -> NULL."""
    cleaned = clean_number_text(c, "%,")
    return F.when(cleaned.rlike(DECIMAL_TEXT), cleaned.cast("double") / F.lit(100.0))


def parse_money(c: str | Column) -> Column:
    """'$1,234.50' -> 1234.5; NULL or unreadable text -> NULL."""
    cleaned = clean_number_text(c, "$,")
    return F.when(cleaned.rlike(DECIMAL_TEXT), cleaned.cast("double"))


def month_name(d: str | Column) -> Column:
    """Full English month name ('March')."""
    return F.date_format(col(d), "MMMM")


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def round_whole(c: str | Column, precision: int = 28) -> Column:
    """Round half away from zero to a whole number, as decimal(precision, 0)."""
    return F.round(col(c), 0).cast(T.DecimalType(precision, 0))


def as_key_text(c: str, dtype: T.DataType) -> Column:
    """Text form of a value inside a row key: dates yyyy-MM-dd, timestamps in UTC seconds."""
    if isinstance(dtype, T.DateType):
        return F.date_format(F.col(c), "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss")
    return F.col(c).cast("string")


def row_key(df: DataFrame, cols: Sequence[str]) -> Column:
    """Lower-case hex MD5 of the columns as text joined by '-', NULL as empty text."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [F.coalesce(as_key_text(c, types[c]), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den in double precision; 0 when either is NULL or den is 0."""
    n = col(num).cast("double")
    d = col(den).cast("double")
    return F.when(d.isNull() | n.isNull() | (d == 0), F.lit(0.0)).otherwise(n / d)


def ratio_with_fallback(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """scale when den is 0 and num > 0; num * scale / den otherwise; 0 when undefined."""
    n = col(num).cast("double")
    d = col(den).cast("double")
    return (
        F.when(((d == 0) | d.isNull()) & (n > 0), F.lit(float(scale)))
        .when((d == 0) | d.isNull() | n.isNull(), F.lit(0.0))
        .otherwise(n * F.lit(float(scale)) / d)
    )


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den in double precision; NULL when den is 0 or either side is NULL."""
    n = col(num).cast("double")
    d = col(den).cast("double")
    return F.when(d != 0, n / d)
