"""Column expressions built only from Spark's built-in functions, so they run
inside whole-stage code generation with no Python in the loop."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_key(c: str | Column, case_sensitive: bool = False) -> Column:
    """Matching key of an organisation code.

    Codes in the feeds and lookups differ in case and carry trailing spaces;
    they are equal when they agree after removing trailing spaces and, unless
    ``case_sensitive``, ignoring case.  Plain string functions keep equi-joins
    on this key eligible for broadcast hash joins (a collated comparison would
    not be).
    """
    trimmed = F.rtrim(_col(c))
    return trimmed if case_sensitive else F.upper(trimmed)


def cast_double(c: str | Column) -> Column:
    """A measure as an 8-byte floating point number."""
    return _col(c).cast("double")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is NULL or 0 (never an error or infinity)."""
    n, d = _col(num), _col(den)
    return F.when(d.isNotNull() & (d != 0), n / d)


def sigma(p: str | Column, n: str | Column) -> Column:
    """Standard error of a proportion p over a denominator n:
    sqrt(p * (1 - p) / n); NULL when p or n is NULL, n <= 0, or p(1-p) < 0."""
    p, n = _col(p), _col(n)
    var = p * (F.lit(1.0) - p)
    return F.when(n.isNotNull() & (n > 0) & p.isNotNull() & (var >= 0), F.sqrt(var / n))


def control_limits_cols(
    p: str | Column, n: str | Column, sigmas: float = 3.0
) -> tuple[Column, Column]:
    """Upper and lower p-chart limits p +/- sigmas * sigma(p, n), never clipped."""
    p_ = _col(p)
    width = F.lit(float(sigmas)) * sigma(p_, n)
    return p_ + width, p_ - width


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def is_month_end(d: str | Column) -> Column:
    """True when the date is the last day of its month."""
    d = _col(d)
    return d == F.last_day(d)


def months_between_whole(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from earlier's month to later's month."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")
