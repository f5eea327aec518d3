"""Profiling and data-quality audits of the raw and warehouse flight tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import clock_text, parse_flight_date
from flightdeck.operators.cleaning import CLOCK_COLUMNS
from flightdeck.operators.flights import with_flight_keys


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name, n_rows``."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def dataset_profile(raw: DataFrame) -> DataFrame:
    """Total and operated rows, distinct two-letter carriers and origins, and
    the sorted carrier list.  The list is bounded: a carrier is two letters, so
    at most 676 values can ever be collected."""
    f = with_flight_keys(raw)
    return f.agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.count_if(F.col("is_cancelled") == 0).alias("operated_flights"),
        F.count_distinct("carrier").alias("n_carriers"),
        F.count_distinct("ORIGIN").alias("n_origins"),
        F.sort_array(F.collect_set("carrier")).alias("carriers"),
    )


def parse_flight_dates(raw: DataFrame) -> DataFrame:
    """Each distinct FL_DATE text with the date it names (null when
    unreadable) and how many rows carry it."""
    per_text = raw.groupBy(F.col("FL_DATE").alias("fl_date_text")).agg(F.count(F.lit(1)).alias("n_rows"))
    return per_text.select("fl_date_text", parse_flight_date("fl_date_text").alias("flight_date"), "n_rows")


def format_clock_times(raw: DataFrame) -> DataFrame:
    """Each clock column and distinct non-null HHMM value with its HH:MM:SS
    text (null when invalid) and row count.  Values are counted first and
    formatted after, so the formatting runs once per distinct value."""
    entries = F.array(*[F.struct(F.lit(c).alias("clock_column"), F.col(c).cast("double").alias("raw_value"))
                        for c in CLOCK_COLUMNS])
    long = raw.select(F.inline(entries)).filter(F.col("raw_value").isNotNull())
    counts = long.groupBy("clock_column", "raw_value").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("clock_column", "raw_value", clock_text("raw_value").alias("clock_text"), "n_rows")


def late_delivery_audit(raw: DataFrame) -> DataFrame:
    """Rows per delivering file and flight month, and how many months after the
    flight month the file was delivered."""
    date = parse_flight_date("FL_DATE")
    grouped = raw.groupBy(
        "source_file",
        F.date_format(date, "yyyy-MM").alias("flight_month"),
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    file_month = F.regexp_replace(F.substring("source_file", 1, 7), "_", "-")
    file_index = F.substring(file_month, 1, 4).cast("int") * 12 + F.substring(file_month, 6, 2).cast("int")
    flight_index = F.substring("flight_month", 1, 4).cast("int") * 12 + F.substring("flight_month", 6, 2).cast("int")
    months_late = F.when(F.col("flight_month").isNotNull(), file_index - flight_index)
    return grouped.select(
        "source_file",
        file_month.alias("file_month"),
        "flight_month",
        "n_rows",
        (months_late > 0).alias("is_late"),
        months_late.cast("int").alias("months_late"),
    )


def repeated_row_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and delivering file: rows, distinct whole rows (nulls equal)
    and the surplus left by loading a file twice.  Whole rows are grouped on
    every column first, so the per-file count reads one row per distinct row.
    As most rows occur once, they are dealt out before they are grouped: a task
    that reads a large piece of a file need not keep all its rows."""
    parts = []
    for name, df in tables.items():
        distinct_rows = df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        per_file = distinct_rows.groupBy("source_file").agg(
            F.sum("copies").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
        )
        parts.append(
            per_file.select(
                F.lit(name).alias("table_name"),
                "source_file",
                "n_rows",
                "n_distinct",
                (F.col("n_rows") - F.col("n_distinct")).alias("n_extra"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def check_constraints(raw: DataFrame, flights: DataFrame, lookup: DataFrame) -> DataFrame:
    """Violations per schema rule of the warehouse flight table.

    ``flights`` holds the warehouse flight rows (one per raw row) and ``raw``
    the aligned raw rows behind them.  Rules: the composite key (flight code,
    date, scheduled departure) and whole-row duplicates, not-null columns,
    the id length limit of 10 and airport codes missing from the lookup.
    """
    codes = lookup.select(F.col("Code")).distinct()
    o = codes.select(F.col("Code").alias("origin"), F.lit(True).alias("origin_known"))
    d = codes.select(F.col("Code").alias("dest"), F.lit(True).alias("dest_known"))
    checked = flights.join(o, "origin", "left").join(d, "dest", "left")
    row_rules = ["null_flight_date", "null_crs_dep_time", "null_crs_arr_time", "flight_id_too_long",
                 "origin_not_in_lookup", "dest_not_in_lookup"]
    counts = checked.agg(
        F.count_if(F.col("flight_date").isNull()).alias("null_flight_date"),
        F.count_if(F.col("crs_dep_time").isNull()).alias("null_crs_dep_time"),
        F.count_if(F.col("crs_arr_time").isNull()).alias("null_crs_arr_time"),
        F.count_if(F.length("flight_id") > 10).alias("flight_id_too_long"),
        F.count_if(F.col("origin_known").isNull()).alias("origin_not_in_lookup"),
        F.count_if(F.col("dest_known").isNull()).alias("dest_not_in_lookup"),
    ).select(F.inline(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("violations"))
                                for n in row_rules])))

    def surplus(df: DataFrame, key: list[str], rule: str) -> DataFrame:
        # Rows minus distinct keys (nulls equal): group once, then count groups.
        groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
        return groups.agg((F.sum("copies") - F.count(F.lit(1))).alias("violations")).select(
            F.lit(rule).alias("rule"), F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations")
        )

    keys = surplus(flights, ["fl_unique_num", "flight_date", "crs_dep_time"], "pk_flight_key")
    whole = surplus(raw, raw.columns, "duplicate_rows")
    return keys.unionByName(whole).unionByName(counts)


def preview(df: DataFrame, order_by: list[str], n: int = 3) -> DataFrame:
    """First ``n`` rows under a fixed ordering (nulls first); a top-k, not a
    full sort."""
    return df.orderBy(*[F.asc_nulls_first(c) for c in order_by]).limit(n)
