"""HHMM clock values: validation, HH:MM:SS text and departure-hour features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightdeck.functions._util import as_col


def _whole(c: Column) -> Column:
    """Drop any fraction (1430.0 -> 1430), keeping the sign."""
    return F.when(c.isNotNull(), c.cast("double").cast("long"))


def hhmm_is_valid(c: Column | str) -> Column:
    """True for a clock value whose hour is 0-23 and minute 0-59 once 2400 is
    read as midnight; false for negative or out-of-range values; null for null."""
    v = _whole(as_col(c))
    v = F.when(v == 2400, F.lit(0).cast("long")).otherwise(v)
    return (v >= 0) & (F.floor(v / 100) <= 23) & (v % 100 <= 59)


def clock_text(c: Column | str, null_as_zero: bool = False) -> Column:
    """HHMM number to ``HH:MM:00`` text with no day rollover.

    5 -> 00:05:00, 1430.0 -> 14:30:00, 2400 -> 00:00:00.  Invalid values
    (1260, 2500, 975, negatives) give null.  With ``null_as_zero`` a missing
    value is read as 0, as the cleaner fills nulls before formatting.
    """
    raw = as_col(c)
    if null_as_zero:
        raw = F.coalesce(raw.cast("double"), F.lit(0.0))
    v = _whole(raw)
    v = F.when(v == 2400, F.lit(0).cast("long")).otherwise(v)
    ok = (v >= 0) & (F.floor(v / 100) <= 23) & (v % 100 <= 59)
    # lpad and concat stay in generated code; format_string would run Java's
    # Formatter once per value.
    hours = F.lpad(F.floor(v / 100).cast("string"), 2, "0")
    minutes = F.lpad((v % 100).cast("string"), 2, "0")
    return F.when(ok, F.concat(hours, F.lit(":"), minutes, F.lit(":00")))


def minute_of_day(c: Column | str) -> Column:
    """Minutes since midnight of an HHMM value (2400 as 0); null when the value is invalid."""
    v = _whole(as_col(c)) % 2400
    return F.when(hhmm_is_valid(c), F.floor(v / 100) * 60 + v % 100).cast("int")


def dep_hour_from_hhmm(c: Column | str) -> Column:
    """Hour of an HHMM value (2400 as 0); null when the value is invalid."""
    v = _whole(as_col(c))
    v = F.when(v == 2400, F.lit(0).cast("long")).otherwise(v)
    ok = (v >= 0) & (F.floor(v / 100) <= 23) & (v % 100 <= 59)
    return F.when(ok, F.floor(v / 100).cast("int"))


def dep_hour_from_text(c: Column | str) -> Column:
    """Hour of ``H:MM:SS`` or ``HH:MM:SS`` text, null when it is not a valid
    time of day."""
    t = as_col(c)
    m = r"^([01]?\d|2[0-3]):([0-5]\d):([0-5]\d)$"
    return F.when(t.rlike(m), F.regexp_extract(t, m, 1).cast("int"))


def dep_hour_lenient(c: Column | str) -> Column:
    """Text before the first colon, trimmed, read as a number and clipped to
    0-23; null when it is not a number."""
    t = F.trim(F.substring_index(as_col(c), ":", 1))
    n = F.when(t.rlike(r"^[+-]?\d+(\.\d+)?$"), t.cast("double"))
    return F.when(n.isNotNull(), F.least(F.greatest(n, F.lit(0.0)), F.lit(23.0)).cast("int"))


def dep_period(hour: Column | str) -> Column:
    """Part of the day: 0-5 -> 0, 6-11 -> 1, 12-16 -> 2, 17-20 -> 3, 21-23 -> 4.
    A null or out-of-range hour falls in the afternoon bucket 2."""
    h = as_col(hour)
    return (
        F.when((h >= 0) & (h <= 5), 0)
        .when((h >= 6) & (h <= 11), 1)
        .when((h >= 12) & (h <= 16), 2)
        .when((h >= 17) & (h <= 20), 3)
        .when((h >= 21) & (h <= 23), 4)
        .otherwise(2)
    )


def is_early_morning(hour: Column | str) -> Column:
    """1 for departures before 06:00, 0 otherwise (0 when unknown)."""
    h = as_col(hour)
    return F.when(h.isNotNull() & (h < 6), 1).otherwise(0)
