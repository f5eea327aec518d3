"""The five-table flight warehouse: airline and airport dimensions, flight,
delay and cancellation facts, plus the modelling extract read from it.

The facts are single projections of the cleaned rows (no shuffle).  The two
dimensions need one ``distinct`` each over a handful of key columns.  Joins
to the airport lookup are left equi-joins to a dimension of a few thousand
rows; the planner broadcasts it after checking its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import clock_text, flight_id, letter_carrier, letter_flight_number, parse_flight_date
from flightdeck.operators.airports import filter_us_airports, us_airport_attributes
from flightdeck.operators.cleaning import clean_flights

FLIGHT_COLUMNS = [
    "flight_id",
    "flight_date",
    "carrier",
    "flight_num",
    "fl_unique_num",
    "origin",
    "dest",
    "crs_dep_time",
    "dep_time",
    "dep_delay",
    "dep_del15",
    "crs_arr_time",
    "arr_time",
    "arr_delay",
    "arr_del15",
    "air_time",
    "distance",
    "flights",
]

DELAY_COLUMNS = [
    "flight_id",
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
    "total_add_gtime",
]

# Cleaned-table names to warehouse names; the rest are just lower-cased.
WAREHOUSE_RENAMES = {
    "FL_DATE": "flight_date",
    "DEP_DELAY_NEW": "dep_delay",
    "ARR_DELAY_NEW": "arr_delay",
    "FL_CODE": "fl_unique_num",
    "FL_UNIQUE_NUM": "fl_unique_num",
}


def to_warehouse_names(cleaned: DataFrame) -> DataFrame:
    """Rename cleaned columns to the warehouse's lower-case names."""
    return cleaned.withColumnsRenamed({c: WAREHOUSE_RENAMES.get(c, c.lower()) for c in cleaned.columns})


def warehouse_rows(raw: DataFrame, fill: str = "all", keep: list[str] | None = None) -> DataFrame:
    """Cleaned rows under warehouse names with carrier, flight number and the
    composite flight id derived from the flight code."""
    w = to_warehouse_names(clean_flights(raw, fill=fill, keep=keep))
    code = F.col("fl_unique_num")
    carrier = letter_carrier(code)
    number = letter_flight_number(code)
    return w.select(
        flight_id(carrier, number, F.col("flight_date")).alias("flight_id"),
        carrier.alias("carrier"),
        number.alias("flight_num"),
        "*",
    )


def flight_fact(rows: DataFrame) -> DataFrame:
    return rows.select(*FLIGHT_COLUMNS)


def delay_fact(rows: DataFrame) -> DataFrame:
    return rows.select(*DELAY_COLUMNS)


def cancellation_fact(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("cancelled") == 1).select("flight_id", F.col("cancelled").cast("int"))


def airline_dim(rows: DataFrame) -> DataFrame:
    """Distinct carriers, with one null row when any code lacked two letters."""
    return rows.select(F.col("carrier").alias("carrier_code")).distinct()


def airport_codes(raw: DataFrame) -> DataFrame:
    """Distinct airport codes used as origin or destination, in one scan."""
    return raw.select(F.explode(F.array("ORIGIN", "DEST")).alias("iata_code")).distinct()


def airport_dim(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every code used in flights with city, state and name from the US
    lookup; codes without a US lookup row keep null attributes."""
    return airport_codes(raw).join(us_airport_attributes(lookup), "iata_code", "left").select(
        "iata_code", "city", "state", "airport_name"
    )


def unmatched_airports(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Codes used in flights with no US lookup row, and how often they occur
    as origin plus as destination.  Counts are pre-aggregated per code before
    the anti join, so only one row per code crosses the shuffle."""
    uses = raw.select(F.explode(F.array("ORIGIN", "DEST")).alias("iata_code")).filter(
        F.col("iata_code").isNotNull()
    )
    counts = uses.groupBy("iata_code").agg(F.count(F.lit(1)).alias("n_flights"))
    us = filter_us_airports(lookup).select(F.col("Code").alias("iata_code"))
    return counts.join(us, "iata_code", "left_anti")


def modelling_extract(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Flights with a known arrival outcome and the pre-departure fields the
    delay models use, plus the origin's state from the US lookup."""
    states = us_airport_attributes(lookup).select(
        F.col("iata_code").alias("ORIGIN"), F.col("state").alias("origin_state")
    )
    code = F.concat(
        F.coalesce(F.col("OP_UNIQUE_CARRIER"), F.lit("0")),
        F.coalesce(F.col("OP_CARRIER_FL_NUM").cast("string"), F.lit("0")),
    )
    rows = raw.filter(F.col("ARR_DEL15").isNotNull()).select(
        parse_flight_date("FL_DATE").alias("flight_date"),
        F.col("ORIGIN"),
        F.col("DEST").alias("dest"),
        F.col("DISTANCE").alias("distance"),
        clock_text("CRS_DEP_TIME").alias("crs_dep_time"),
        letter_carrier(code).alias("carrier"),
        F.col("DEP_DEL15").cast("int").alias("dep_del15"),
        F.col("ARR_DEL15").cast("int").alias("arr_del15"),
    )
    return rows.join(states, "ORIGIN", "left").select(
        "flight_date",
        F.col("ORIGIN").alias("origin"),
        "dest",
        "distance",
        "crs_dep_time",
        "carrier",
        "dep_del15",
        "arr_del15",
        "origin_state",
    )


def build_warehouse(raw: DataFrame, lookup: DataFrame) -> dict[str, DataFrame]:
    """The five warehouse tables as lazy frames over the same cleaned rows."""
    rows = warehouse_rows(raw)
    return {
        "airline": airline_dim(rows),
        "airport": airport_dim(raw, lookup),
        "flight": flight_fact(rows),
        "delay": delay_fact(rows),
        "cancellation": cancellation_fact(rows),
    }
