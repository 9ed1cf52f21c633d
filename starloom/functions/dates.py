"""Date column functions: integer dates, clock cut-offs and calendar differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_date_text(c: Column) -> Column:
    """Decimal text of an integer date when it can be a ``yyyyMMdd`` value, else NULL.

    NULL, 0 and values whose text is not 8 characters long give NULL.
    """
    s = c.cast("string")
    return F.when((c != 0) & (F.length(s) == 8), s)


def _calendar_date(c: Column) -> Column:
    """The date of a positive 8-digit ``yyyyMMdd`` integer, or NULL when it is not a real date.

    Plain integer arithmetic: the month must be 1 to 12 and the day must fit the
    month (``last_day`` handles leap years), so no text is formatted or parsed.
    """
    shaped = (c >= 10_000_000) & (c <= 99_999_999)
    year = F.floor(c / 10_000).cast("int")
    month = (F.floor(c / 100) % 100).cast("int")
    day = (c % 100).cast("int")
    first = F.when(shaped & (month >= 1) & (month <= 12), F.make_date(year, month, F.lit(1)))
    fits = (day >= 1) & (day <= F.dayofmonth(F.last_day(first)))
    return F.when(fits, F.date_add(first, day - 1))


def parse_int_date(c: Column, strict: bool = False) -> Column:
    """Turn a ``yyyyMMdd`` integer into a date.

    Zero, NULL or a length other than 8 gives NULL. An 8-digit value that is not
    a real date gives NULL in lenient mode and raises in strict mode.
    """
    if strict:
        return F.to_date(int_date_text(c), "yyyyMMdd")
    return _calendar_date(c)


def invalid_int_date(c: Column) -> Column:
    """True when the value has 8 characters but is not a real ``yyyyMMdd`` date."""
    return int_date_text(c).isNotNull() & _calendar_date(c).isNull()


def timestamp_to_date(c: Column) -> Column:
    """Drop the time of day."""
    return c.cast("date")


def null_future_dates(c: Column, as_of: Column) -> Column:
    """NULL for dates after the date of ``as_of``; earlier dates stay, with no lower bound."""
    return F.when(c <= as_of.cast("date"), c)


def month_start(c: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(c, "month")


def calendar_months(start: Column, end: Column) -> Column:
    """12 times the year difference plus the month difference; days are ignored."""
    return ((F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))).cast("int")


def completed_years(birth: Column, as_of: Column) -> Column:
    """Completed years of age from ``birth`` to ``as_of``."""
    years = F.year(as_of) - F.year(birth)
    before_birthday = (F.month(as_of) < F.month(birth)) | (
        (F.month(as_of) == F.month(birth)) & (F.dayofmonth(as_of) < F.dayofmonth(birth)))
    return (years - F.when(before_birthday, 1).otherwise(0)).cast("int")
