"""Calendar labels used by the KPI tables.

All labels are computed from UTC dates with built-in expressions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-letter English month names, January first.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a zone-less UTC timestamp."""
    return F.to_date(_c(ts))


def day_text(d: Column | str) -> Column:
    """'YYYY-MM-DD' of a date."""
    return F.date_format(_c(d), "yyyy-MM-dd")


def month_text(d: Column | str) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(_c(d), "yyyy-MM")


def week_text(d: Column | str) -> Column:
    """'YYYY-WW' calendar week with Monday as first day.

    Days before the first Monday of a year are week 00, so a week spanning
    New Year gives two labels (2024-12-30 is 2024-53, 2025-01-01 is
    2025-00).  This is not the ISO week: ``weekofyear`` differs on about
    four days in ten.  ``weekday`` is 0 for Monday.
    """
    d = _c(d)
    week = F.floor((F.dayofyear(d) + F.lit(6) - F.weekday(d)) / F.lit(7))
    return F.when(d.isNotNull(), F.format_string("%04d-%02d", F.year(d), week.cast("int")))


def month_name(month: Column | str) -> Column:
    """Month abbreviation for a 'YYYY-MM' label; other text passes through.

    The label must split at '-' into exactly two parts whose second part is
    all digits with a value from 1 to 12.
    """
    m = _c(month)
    parts = F.split(m, "-", -1)
    second = F.try_element_at(parts, F.lit(2))
    number = second.try_cast("int")
    valid = (F.size(parts) == 2) & second.rlike("^[0-9]+$") & number.between(1, 12)
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    # Shared subexpressions may be evaluated before the guard, so the index
    # is kept inside 1..12 for every row.
    index = F.least(F.greatest(F.coalesce(number, F.lit(1)), F.lit(1)), F.lit(12))
    return F.when(valid, F.element_at(names, index)).otherwise(m)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less UTC timestamp."""
    return F.unix_micros(_c(ts).cast("timestamp"))
