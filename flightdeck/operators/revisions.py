"""Current-state flight legs from redelivered rows.

A leg (flight date, carrier, flight number, origin, scheduled departure) may be
delivered again in a later file with revised delay figures.  ``merge_revisions``
folds new deliveries into a current-state table: per leg it keeps the version
with the latest ``received_at`` (ties to the larger arrival delay, nulls
lowest) and the set of distinct delivery times seen.  Because the result only
depends on the union of all rows ever merged, applying a delivery twice or in
any order gives the same table.  Each merge is one aggregate keyed by leg; a
leg's versions are a handful of rows, so no group is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import parse_flight_date

LEG_KEY = ["flight_date", "carrier", "flight_num", "origin", "crs_dep_hhmm"]
VALUE_COLUMNS = [
    "dest",
    "dep_delay",
    "dep_del15",
    "arr_delay",
    "arr_del15",
    "cancelled",
    "source_file",
    "received_at",
]
STATE_COLUMNS = LEG_KEY + VALUE_COLUMNS + ["received_versions"]


def leg_rows(raw: DataFrame, *more: Column | str) -> DataFrame:
    """Raw rows by leg key, with the values that a later delivery may revise, and ``more`` columns."""
    return raw.select(
        parse_flight_date("FL_DATE").alias("flight_date"),
        F.col("OP_UNIQUE_CARRIER").alias("carrier"),
        F.col("OP_CARRIER_FL_NUM").alias("flight_num"),
        F.col("ORIGIN").alias("origin"),
        F.col("CRS_DEP_TIME").cast("long").cast("int").alias("crs_dep_hhmm"),
        F.col("DEST").alias("dest"),
        F.col("DEP_DELAY_NEW").alias("dep_delay"),
        F.col("DEP_DEL15").cast("int").alias("dep_del15"),
        F.col("ARR_DELAY_NEW").alias("arr_delay"),
        F.col("ARR_DEL15").cast("int").alias("arr_del15"),
        F.col("CANCELLED").cast("int").alias("cancelled"),
        "source_file",
        "received_at",
        *more,
    )


def leg_versions(raw: DataFrame) -> DataFrame:
    """Raw rows as leg versions in the state layout (rows with a missing key
    part are left out)."""
    return leg_rows(raw).dropna(subset=LEG_KEY).withColumn("received_versions", F.array("received_at"))


def version_order() -> Column:
    """Latest delivery first, then the larger arrival delay (nulls lowest),
    then the remaining values so that the choice is always deterministic."""
    return F.struct(
        F.col("received_at"),
        F.col("arr_delay").isNotNull(),
        F.coalesce(F.col("arr_delay"), F.lit(0.0)),
        F.coalesce(F.col("dep_delay"), F.lit(-1.0)),
        F.coalesce(F.col("cancelled"), F.lit(-1)),
        F.coalesce(F.col("arr_del15"), F.lit(-1)),
        F.coalesce(F.col("dep_del15"), F.lit(-1)),
        F.coalesce(F.col("dest"), F.lit("")),
        F.coalesce(F.col("source_file"), F.lit("")),
    )


def merge_revisions(current: DataFrame | None, incoming_raw: DataFrame) -> DataFrame:
    """Fold raw rows into a current-state table (``None`` for an empty one)."""
    candidates = leg_versions(incoming_raw)
    if current is not None:
        candidates = current.select(*STATE_COLUMNS).unionByName(candidates)
    values = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    merged = candidates.groupBy(*LEG_KEY).agg(
        F.max_by(values, version_order()).alias("_v"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("received_versions")))).alias("received_versions"),
    )
    return merged.select(*LEG_KEY, *[F.col(f"_v.{c}").alias(c) for c in VALUE_COLUMNS], "received_versions")


def current_legs(state: DataFrame) -> DataFrame:
    """The state table as reported: one row per leg with its version count."""
    return state.select(*LEG_KEY, *VALUE_COLUMNS, F.size("received_versions").cast("long").alias("n_versions"))
