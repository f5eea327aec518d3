"""Numeric helpers: rounding the way the reports print, null handling, flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightdeck.functions._util import as_col


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round on the binary double, halves to even: ``rint(x * 10^d) / 10^d``.

    0.125 gives 0.12 and 1.015 (stored as 1.01499...) gives 1.01, the way the
    report tables are printed.  ``bround`` rounds the decimal text instead, so
    it would give 1.02 for the second case.
    """
    scale = float(10**digits)
    return F.rint(as_col(c) * F.lit(scale)) / F.lit(scale)


def zero_if_null(c: Column | str) -> Column:
    """Null measures count as 0, as the cleaner fills them."""
    return F.coalesce(as_col(c), F.lit(0.0))


def flag(c: Column | str) -> Column:
    """A 0/1 flag stored as a double, as an integer with null read as 0."""
    return F.coalesce(as_col(c), F.lit(0.0)).cast("int")
