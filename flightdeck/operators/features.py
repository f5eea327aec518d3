"""Pre-departure features for the late-arrival models.

Everything is a column expression over one row, so the whole feature table is
a single projection of the modelling rows (plus one join to the small airport
dimension for the origin's state).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import (
    clock_text,
    cyclical_cos,
    cyclical_sin,
    day_of_week,
    dep_hour_from_hhmm,
    dep_hour_from_text,
    dep_period,
    is_early_morning,
    is_peak_month,
    month_label,
    near_holiday,
    parse_flight_date,
    season,
)
from flightdeck.functions.clock import hhmm_is_valid
from flightdeck.operators.airports import us_airport_attributes

NUMERIC_FEATURES = [
    "month",
    "day_of_week",
    "is_weekend",
    "dep_hour",
    "dep_period",
    "log_distance",
    "hour_sin",
    "hour_cos",
    "month_sin",
    "month_cos",
    "dow_sin",
    "dow_cos",
    "near_holiday",
    "is_peak",
    "is_early_morning",
]

# Categorical keys with the smoothing strength of their target encoding.
TARGET_ENCODED = {
    "dest": 20,
    "carrier": 20,
    "route": 50,
    "carrier_origin": 50,
    "carrier_month": 30,
    "route_dep_period": 80,
}

# Raw categorical keys of the categorical boosting model.
CATEGORICAL_KEYS = ["dest", "carrier", "route", "carrier_origin", "origin_state", "carrier_month", "route_dep_period"]

# Keys given zero-based codes in sorted order.
LABEL_ENCODED = ["dest", "origin_state", "carrier", "route", "carrier_origin", "carrier_month", "route_dep_period"]

FEATURE_COLUMNS = [
    "carrier",
    "origin",
    "dest",
    *NUMERIC_FEATURES[:5],
    "log_distance",
    "hour_sin",
    "hour_cos",
    "month_sin",
    "month_cos",
    "dow_sin",
    "dow_cos",
    "near_holiday",
    "is_peak",
    "is_early_morning",
    "route",
    "carrier_origin",
    "carrier_month",
    "route_dep_period",
    "origin_state",
    "arr_del15",
]


def calendar_columns(date_col: str = "flight_date") -> list:
    d = F.col(date_col)
    m = F.month(d)
    dow = day_of_week(d)
    return [
        m.alias("month"),
        dow.alias("day_of_week"),
        F.when(dow >= 5, 1).otherwise(0).alias("is_weekend"),
        near_holiday(d).alias("near_holiday"),
        is_peak_month(m).alias("is_peak"),
        cyclical_sin(m, 12).alias("month_sin"),
        cyclical_cos(m, 12).alias("month_cos"),
        cyclical_sin(dow, 7).alias("dow_sin"),
        cyclical_cos(dow, 7).alias("dow_cos"),
    ]


def calendar_features(raw: DataFrame) -> DataFrame:
    """Calendar attributes per distinct readable flight date, with the number
    of rows on that date.  Rows are counted per date first, so the features
    are computed once per day."""
    days = (
        raw.select(parse_flight_date("FL_DATE").alias("flight_date"))
        .filter(F.col("flight_date").isNotNull())
        .groupBy("flight_date")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    feat = days.select("flight_date", "n_rows", *calendar_columns())
    return feat.select(
        "flight_date",
        "month",
        "day_of_week",
        "is_weekend",
        season("month").alias("season"),
        month_label("month").alias("month_label"),
        "near_holiday",
        "is_peak",
        "month_sin",
        "month_cos",
        "dow_sin",
        "dow_cos",
        "n_rows",
    )


def hour_columns(hour_col: str = "dep_hour") -> list:
    h = F.col(hour_col)
    return [
        dep_period(h).alias("dep_period"),
        is_early_morning(h).alias("is_early_morning"),
        cyclical_sin(h, 24).alias("hour_sin"),
        cyclical_cos(h, 24).alias("hour_cos"),
    ]


def departure_hour_features(raw: DataFrame) -> DataFrame:
    """Hour features per distinct scheduled departure clock value."""
    values = raw.groupBy(F.col("CRS_DEP_TIME").cast("double").cast("long").cast("int").alias("crs_dep_hhmm")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    with_hour = values.withColumn("dep_hour", dep_hour_from_hhmm("crs_dep_hhmm"))
    return with_hour.select("crs_dep_hhmm", "dep_hour", *hour_columns(), "n_rows").select(
        "crs_dep_hhmm", "dep_hour", "dep_period", "is_early_morning", "hour_sin", "hour_cos", "n_rows"
    )


def modelling_rows(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rows a model can learn from: a known arrival outcome, a readable date,
    a valid scheduled departure and a two-letter carrier.  Carries the
    modelling-extract columns (dates parsed, times as text, flags as ints)
    and the origin's US state."""
    states = us_airport_attributes(lookup).select(
        F.col("iata_code").alias("ORIGIN"), F.col("state").alias("origin_state")
    )
    date = parse_flight_date("FL_DATE")
    kept = raw.filter(
        F.col("ARR_DEL15").isNotNull()
        & date.isNotNull()
        & F.coalesce(hhmm_is_valid("CRS_DEP_TIME"), F.lit(False))
        & F.col("OP_UNIQUE_CARRIER").rlike("^[A-Z]{2}$")
    )
    rows = kept.select(
        date.alias("flight_date"),
        F.col("ORIGIN"),
        F.col("DEST").alias("dest"),
        F.col("DISTANCE").alias("distance"),
        clock_text("CRS_DEP_TIME").alias("crs_dep_time"),
        F.col("OP_UNIQUE_CARRIER").alias("carrier"),
        F.col("DEP_DEL15").cast("int").alias("dep_del15"),
        F.col("ARR_DEL15").cast("int").alias("arr_del15"),
        dep_hour_from_hhmm("CRS_DEP_TIME").alias("dep_hour"),
    )
    return rows.join(states, "ORIGIN", "left").withColumnRenamed("ORIGIN", "origin")


EXTRACT_COLUMNS = [
    "flight_date",
    "origin",
    "dest",
    "distance",
    "crs_dep_time",
    "carrier",
    "dep_del15",
    "arr_del15",
    "origin_state",
]


def engineer_features(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Feature table from modelling rows: numeric calendar, hour and distance
    features, the interaction keys and the label.  ``keep`` carries extra
    input columns (such as a row key or split) through."""
    state = F.coalesce(F.col("origin_state"), F.lit("UNKNOWN"))
    if "dep_hour" not in rows.columns:
        rows = rows.withColumn("dep_hour", dep_hour_from_text("crs_dep_time"))
    base = rows.select(
        "*",
        *calendar_columns(),
        *hour_columns(),
        F.log1p(F.col("distance")).alias("log_distance"),
    )
    route = F.concat_ws("_", F.col("origin"), F.col("dest"))
    return base.select(
        "carrier",
        "origin",
        "dest",
        "month",
        "day_of_week",
        "is_weekend",
        "dep_hour",
        "dep_period",
        "log_distance",
        "hour_sin",
        "hour_cos",
        "month_sin",
        "month_cos",
        "dow_sin",
        "dow_cos",
        "near_holiday",
        "is_peak",
        "is_early_morning",
        route.alias("route"),
        F.concat_ws("_", "carrier", "origin").alias("carrier_origin"),
        F.concat_ws("_", F.col("carrier"), F.col("month").cast("string")).alias("carrier_month"),
        F.concat_ws("_", route, F.col("dep_period").cast("string")).alias("route_dep_period"),
        state.alias("origin_state"),
        "arr_del15",
        *(keep or []),
    )
