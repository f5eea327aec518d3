"""Flight-date parsing and calendar attributes."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightdeck.functions._util import as_col

# The two text layouts of FL_DATE in the exports: "6/18/2025 12:00:00 AM"
# (month and day with one or two digits) and ISO "2025-06-18".
US_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AP]M$"
US_DATE_FORMAT = "M/d/yyyy h:mm:ss a"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
ISO_DATE_FORMAT = "yyyy-MM-dd"

# Month abbreviations used as labels, January first.
MONTH_LABELS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Fixed-date holidays (month, day) that mark a flight as near a holiday:
# Jan 1, Jan 15, Feb 19, May 27, Jul 4, Sep 2, Nov 11, Nov 28, Dec 25, Dec 31.
HOLIDAYS = [(1, 1), (1, 15), (2, 19), (5, 27), (7, 4), (9, 2), (11, 11), (11, 28), (12, 25), (12, 31)]

# Peak travel months: June, July, August, December.
PEAK_MONTHS = [6, 7, 8, 12]


def parse_flight_date(c: Column | str) -> Column:
    """Text in either export layout to a date; anything else gives null.

    The time part of the US layout is discarded.  Impossible days such as
    2025-02-30 give null rather than an error.
    """
    text = as_col(c)
    us = F.when(
        text.rlike(US_DATE_PATTERN), F.try_to_timestamp(text, F.lit(US_DATE_FORMAT))
    )
    iso = F.when(
        text.rlike(ISO_DATE_PATTERN), F.try_to_timestamp(text, F.lit(ISO_DATE_FORMAT))
    )
    return F.coalesce(us, iso).cast("date")


def day_of_week(date: Column | str) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(as_col(date))


def month_label(month: Column | str) -> Column:
    """1 -> Jan ... 12 -> Dec; null outside 1-12."""
    labels = F.array(*[F.lit(m) for m in MONTH_LABELS])
    return F.try_element_at(labels, as_col(month).cast("int"))


def season(month: Column | str) -> Column:
    """Meteorological season of a month number."""
    m = as_col(month)
    return (
        F.when(m.isin(12, 1, 2), F.lit("Winter"))
        .when(m.isin(3, 4, 5), F.lit("Spring"))
        .when(m.isin(6, 7, 8), F.lit("Summer"))
        .when(m.isin(9, 10, 11), F.lit("Fall"))
    )


def near_holiday(date: Column | str, window: int = 2) -> Column:
    """1 when the date lies within ``window`` days (inclusive) of a holiday of
    the same year, else 0 (also 0 for a null date)."""
    d = as_col(date)
    year = F.year(d)
    hits = [
        F.abs(F.datediff(d, F.make_date(year, F.lit(m), F.lit(day)))) <= window
        for m, day in HOLIDAYS
    ]
    cond = hits[0]
    for h in hits[1:]:
        cond = cond | h
    return F.when(d.isNotNull() & cond, 1).otherwise(0)


def is_peak_month(month: Column | str) -> Column:
    return F.when(as_col(month).isin(*PEAK_MONTHS), 1).otherwise(0)


def cyclical_sin(c: Column | str, period: int) -> Column:
    return F.sin(F.lit(2.0 * math.pi) * as_col(c) / F.lit(float(period)))


def cyclical_cos(c: Column | str, period: int) -> Column:
    return F.cos(F.lit(2.0 * math.pi) * as_col(c) / F.lit(float(period)))
