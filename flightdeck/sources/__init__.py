"""Readers and writers: export layouts, CSV files and the Parquet warehouse."""

from flightdeck.sources.tables import (
    FLIGHT_TABLES,
    RAW_FLIGHT_COLUMNS,
    RAW_FLIGHT_SCHEMA,
    align_layouts,
    read_airport_lookup,
    read_raw_flights,
    read_table,
    table_path,
)

__all__ = [
    "FLIGHT_TABLES",
    "RAW_FLIGHT_COLUMNS",
    "RAW_FLIGHT_SCHEMA",
    "align_layouts",
    "read_airport_lookup",
    "read_raw_flights",
    "read_table",
    "table_path",
]
