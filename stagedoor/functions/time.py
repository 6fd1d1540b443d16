"""Times of day and ages.

Performance times are times of day in microseconds since midnight. An act's
length counts the minute boundaries crossed between its start and end, so
10:00:59 to 10:01:00 is one minute and an act past midnight is negative.

Ages add years to the birth date rather than subtracting them from the
reference date: a 29 February birthday plus n years falls on 28 February in a
non-leap year, and the birthday itself is old enough.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_US = 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_boundaries(start_us: Column | str, end_us: Column | str) -> Column:
    """Minute boundaries crossed from ``start_us`` to ``end_us``; NULL if either is NULL."""
    return F.floor(_col(end_us) / MINUTE_US).cast("bigint") - F.floor(_col(start_us) / MINUTE_US).cast("bigint")


def utc_date(moment: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(moment)) / (1440 * MINUTE_US)).cast("int"))


def today_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def _date(as_of: dt.date | str | Column | None) -> Column:
    """The date to measure ages on, by default today's in UTC."""
    if as_of is None:
        return F.lit(today_utc())
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def reaches_age(dob: Column | str, years: int, as_of: dt.date | str | Column | None = None) -> Column:
    """True when the birth date plus ``years`` is on or before ``as_of``; NULL for a NULL birth date."""
    return F.add_months(_col(dob), 12 * years) <= _date(as_of)


def under_age(dob: Column | str, years: int, as_of: dt.date | str | Column | None = None) -> Column:
    """True when the birth date plus ``years`` is after ``as_of``; NULL birth dates give NULL, never true."""
    return F.add_months(_col(dob), 12 * years) > _date(as_of)


def age_years(dob: Column | str, as_of: dt.date | str | Column | None = None) -> Column:
    """Largest n with birth date plus n years on or before ``as_of``; NULL for a NULL birth date."""
    birth = _col(dob)
    on = _date(as_of)
    whole = (F.year(on) - F.year(birth)).cast("int")
    # add_months clamps 29 February to 28 February, so this test matches the
    # add-years definition exactly; step back one year where it is not reached yet.
    return F.when(birth.isNull(), F.lit(None).cast("int")).otherwise(
        F.when(F.add_months(birth, 12 * whole) <= on, whole).otherwise(whole - 1)
    )
