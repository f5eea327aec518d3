"""Airport lookup preparation: US filter, US airport table, parsed lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import (
    is_us_description,
    lookup_airport_name,
    lookup_city,
    lookup_state,
    us_place_city,
    us_place_state,
)


def filter_us_airports(lookup: DataFrame) -> DataFrame:
    """Lookup rows whose description names one of the 50 states or DC right
    after the first comma; territories, foreign places and malformed or
    missing text drop out."""
    return lookup.filter(is_us_description("Description")).select("Code", "Description")


def us_airport_table(lookup: DataFrame) -> DataFrame:
    """The US rows split into ``airport_id, city, state`` (untrimmed)."""
    return filter_us_airports(lookup).select(
        F.col("Code").alias("airport_id"),
        us_place_city("Description").alias("city"),
        us_place_state("Description").alias("state"),
    )


def parse_airport_lookup(lookup: DataFrame) -> DataFrame:
    """Every lookup row as ``iata_code, city, state, airport_name``: split at the
    first colon, then the place at its last comma."""
    d = F.col("Description")
    return lookup.select(
        F.col("Code").alias("iata_code"),
        lookup_city(d).alias("city"),
        lookup_state(d).alias("state"),
        lookup_airport_name(d).alias("airport_name"),
    )


def us_airport_attributes(lookup: DataFrame) -> DataFrame:
    """Parsed attributes of the US lookup rows only."""
    return parse_airport_lookup(filter_us_airports(lookup))
