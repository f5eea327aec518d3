"""Derived per-flight columns shared by the reports and the warehouse.

The helpers only add column expressions; columns a job never uses are pruned
by Catalyst before the scan, so adding them costs nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import (
    airline_code,
    flight_code,
    letter_carrier,
    letter_flight_number,
    parse_flight_date,
)

CAUSE_COLUMNS = [
    "CARRIER_DELAY",
    "WEATHER_DELAY",
    "NAS_DELAY",
    "SECURITY_DELAY",
    "LATE_AIRCRAFT_DELAY",
]


def fl_code() -> Column:
    return flight_code(F.col("OP_UNIQUE_CARRIER"), F.col("OP_CARRIER_FL_NUM"))


def with_flight_keys(raw: DataFrame) -> DataFrame:
    """Add ``flight_date``, ``month``, ``fl_code``, ``airline_code`` (first two
    characters of the flight code), ``carrier`` (two leading letters or null),
    ``flight_num`` and ``is_cancelled`` (0/1, null read as 0)."""
    code = fl_code()
    date = parse_flight_date(F.col("FL_DATE"))
    return raw.select(
        "*",
        date.alias("flight_date"),
        F.month(date).alias("month"),
        code.alias("fl_code"),
        airline_code(code).alias("airline_code"),
        letter_carrier(code).alias("carrier"),
        letter_flight_number(code).alias("flight_num"),
        F.coalesce(F.col("CANCELLED"), F.lit(0.0)).cast("int").alias("is_cancelled"),
    )


def operated(flights: DataFrame) -> DataFrame:
    """Flights that were not cancelled (a missing flag counts as operated).
    Written as ``= 0 OR IS NULL`` so the predicate reaches the Parquet scan."""
    return flights.filter((F.col("CANCELLED") == 0) | F.col("CANCELLED").isNull())
