"""Flight codes and the keys derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightdeck.functions._util import as_col

# Carrier = two upper-case letters at the start of the flight code; the flight
# number is the run of digits right after them.
LETTER_CARRIER_PATTERN = r"^([A-Z]{2})"
LETTER_NUMBER_PATTERN = r"^[A-Z]{2}(\d+)"


def flight_code(carrier: Column | str, number: Column | str) -> Column:
    """Carrier code followed by the flight number in decimal (``RW`` and 12
    give ``RW12``); a missing part is written ``0``."""
    return F.concat(
        F.coalesce(as_col(carrier), F.lit("0")),
        F.coalesce(as_col(number).cast("long").cast("string"), F.lit("0")),
    )


def letter_carrier(code: Column | str) -> Column:
    """Leading two letters A-Z of a flight code, else null (``Q7``, ``8V`` and
    a missing carrier give null)."""
    return F.nullif(F.regexp_extract(as_col(code), LETTER_CARRIER_PATTERN, 1), F.lit(""))


def letter_flight_number(code: Column | str) -> Column:
    """Digits right after the two leading letters, else null."""
    return F.nullif(F.regexp_extract(as_col(code), LETTER_NUMBER_PATTERN, 1), F.lit(""))


def airline_code(code: Column | str) -> Column:
    """First two characters of the flight code; keeps letter-digit carriers."""
    return F.substring(as_col(code), 1, 2)


def flight_id(carrier: Column, number: Column, date: Column) -> Column:
    """``AA_1_2025-01-01``; a missing part is written ``nan``.  Not unique: one
    flight number may fly several legs a day."""
    return F.concat_ws(
        "_",
        F.coalesce(carrier, F.lit("nan")),
        F.coalesce(number, F.lit("nan")),
        F.coalesce(F.date_format(date, "yyyy-MM-dd"), F.lit("nan")),
    )
