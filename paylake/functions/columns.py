"""Column expressions shared by every job.

All helpers return ``Column`` objects built from Spark's own functions, so
they run inside whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space (tabs, line breaks, no-break and other spaces) at
# either end of a value.  Java's \p{IsWhite_Space} is the Unicode property.
EDGE_SPACE = r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$"

NULL_MARKER = "<null>"

# Value tier bounds on amount_paid; both comparisons are strict.
HIGH_TIER_ABOVE = 100000
MEDIUM_TIER_ABOVE = 10000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: str | Column) -> Column:
    """Remove white space of any kind at both ends; inner spaces stay."""
    return F.regexp_replace(col_(c), EDGE_SPACE, "")


def normalize_format(c: str | Column) -> Column:
    """Payment format as staged: trimmed of any edge white space, upper-cased."""
    return F.upper(trim_unicode(c))


def is_number(c: str | Column) -> Column:
    """True for a non-NULL value that is not NaN."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c)


def finite_or_null(c: str | Column) -> Column:
    """The value, or NULL when it is NULL or NaN (for sums that skip NaN)."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def sum_skip_nan(c: str | Column, zero_when_empty: bool = True) -> Column:
    """Sum skipping NULL and NaN; 0 instead of NULL when nothing remains."""
    s = F.sum(finite_or_null(c))
    return F.coalesce(s, F.lit(0.0)) if zero_when_empty else s


def pct_half_up(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole rounded half up (away from zero) to two places.

    Computed exactly in integer arithmetic from the two counts, so the
    result does not depend on floating-point addition order.  NULL when
    ``whole`` is not positive.
    """
    p = col_(part).cast("long")
    n = col_(whole).cast("long")
    hundredths = F.floor((F.abs(p) * F.lit(20000) + n) / (n * 2)).cast("long")
    return F.when(n > 0, F.signum(p) * hundredths / F.lit(100.0))


def utc_date(ts: str | Column) -> Column:
    return F.to_date(col_(ts))


def utc_hour(ts: str | Column) -> Column:
    return F.hour(col_(ts)).cast("long")


def day_of_week(ts: str | Column) -> Column:
    """1 for Sunday to 7 for Saturday."""
    return F.dayofweek(col_(ts)).cast("long")


def week_start(d: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", col_(d)).cast("date")


def value_tier(amount: str | Column) -> Column:
    """'High' above 100,000 paid, 'Medium' above 10,000, else 'Standard'.

    NaN compares greater than every number in Spark, so it is guarded to
    land in 'Standard' like NULL.
    """
    a = col_(amount)
    ok = ~F.isnan(a)
    return (
        F.when(ok & (a > HIGH_TIER_ABOVE), F.lit("High"))
        .when(ok & (a > MEDIUM_TIER_ABOVE), F.lit("Medium"))
        .otherwise(F.lit("Standard"))
    )


def _key_part(c: Column) -> Column:
    return F.coalesce(c, F.lit(NULL_MARKER))


def surrogate_key(ts: str | Column, from_account: str | Column,
                  to_account: str | Column, amount_paid: str | Column) -> Column:
    """Payment key: lower-case hex MD5 of ``T-F-A-P``.

    T is the event time in epoch microseconds, F and A the two accounts, and
    P the paid amount with exactly six decimals; a NULL part is written
    ``<null>``.  Banks and currencies are not part of the key.
    """
    t = F.unix_micros(col_(ts)).cast("string")
    p = F.format_string("%.6f", col_(amount_paid))
    parts = [_key_part(t), _key_part(col_(from_account)),
             _key_part(col_(to_account)), _key_part(F.when(col_(amount_paid).isNotNull(), p))]
    return F.md5(F.concat_ws("-", *parts))


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ; NULL equals NULL and NaN equals NaN."""
    return ~a.eqNullSafe(b)


def row_digest(columns: list[str], salt: int = 0) -> Column:
    """64-bit digest of a row: equal for equal rows, where NULL equals NULL and NaN equals NaN.

    Spark's hash passes over NULL, so which columns are NULL is hashed too.
    """
    missing = F.concat(*[F.when(F.col(name).isNull(), "1").otherwise("0") for name in columns])
    return F.xxhash64(F.lit(salt), missing, *columns)
