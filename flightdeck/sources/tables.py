"""The on-time export tables and their common raw layout.

Monthly exports arrive in two layouts: the current one and an older one with
columns in another order, three gate-return columns missing and scheduled
clock times stored as doubles.  ``align_layouts`` appends any number of such
frames by column name into one raw flight table with a fixed schema.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FLIGHT_TABLES = ("ontime_monthly", "ontime_legacy")
AIRPORT_LOOKUP = "airport_lookup"

_S, _I, _D, _T = StringType(), IntegerType(), DoubleType(), TimestampType()

# Raw flight columns in export order with the types of the aligned table.
# Scheduled clock times are doubles because the older layout stores them so.
RAW_FLIGHT_COLUMNS: list[tuple[str, DataType]] = [
    ("FL_DATE", _S),
    ("OP_UNIQUE_CARRIER", _S),
    ("OP_CARRIER_FL_NUM", _I),
    ("ORIGIN", _S),
    ("ORIGIN_CITY_NAME", _S),
    ("ORIGIN_STATE_ABR", _S),
    ("DEST", _S),
    ("DEST_CITY_NAME", _S),
    ("DEST_STATE_ABR", _S),
    ("CRS_DEP_TIME", _D),
    ("DEP_TIME", _D),
    ("DEP_DELAY_NEW", _D),
    ("DEP_DEL15", _D),
    ("CRS_ARR_TIME", _D),
    ("ARR_TIME", _D),
    ("ARR_DELAY_NEW", _D),
    ("ARR_DEL15", _D),
    ("CANCELLED", _D),
    ("CRS_ELAPSED_TIME", _D),
    ("ACTUAL_ELAPSED_TIME", _D),
    ("AIR_TIME", _D),
    ("FLIGHTS", _D),
    ("DISTANCE", _D),
    ("DISTANCE_GROUP", _D),
    ("CARRIER_DELAY", _D),
    ("WEATHER_DELAY", _D),
    ("NAS_DELAY", _D),
    ("SECURITY_DELAY", _D),
    ("LATE_AIRCRAFT_DELAY", _D),
    ("FIRST_DEP_TIME", _D),
    ("TOTAL_ADD_GTIME", _D),
    ("LONGEST_ADD_GTIME", _D),
    ("source_file", _S),
    ("received_at", _T),
]

RAW_FLIGHT_SCHEMA = StructType([StructField(n, t, True) for n, t in RAW_FLIGHT_COLUMNS])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def align_layouts(frames: Iterable[DataFrame]) -> DataFrame:
    """Append frames by column name into the raw flight schema.

    Known columns are cast to their aligned type; a column a layout lacks is
    null in its rows; columns outside the schema are dropped.  The result does
    not depend on the column order of any input.  Catalyst prunes unused
    columns through the union down to each scan.
    """
    parts = []
    for df in frames:
        present = {c.upper(): c for c in df.columns}
        exprs = []
        for name, dtype in RAW_FLIGHT_COLUMNS:
            src = present.get(name.upper())
            value = F.col(f"`{src}`").cast(dtype) if src is not None else F.lit(None).cast(dtype)
            exprs.append(value.alias(name))
        parts.append(df.select(*exprs))
    if not parts:
        raise ValueError("align_layouts needs at least one frame")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_raw_flights(spark: SparkSession, base: str, tables: Iterable[str] = FLIGHT_TABLES) -> DataFrame:
    """Both export tables under ``base`` aligned into one raw flight table."""
    return align_layouts(read_table(spark, base, t) for t in tables)


def read_airport_lookup(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, AIRPORT_LOOKUP).select("Code", "Description")
