"""Delay tables for comparing months, carriers and airports with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions.clock import dep_hour_from_hhmm, dep_period
from flightdeck.operators.revisions import LEG_KEY, leg_rows

CUBE = ["flight_month", "carrier", "origin"]


def delay_cube(raw: DataFrame) -> DataFrame:
    """Flights, cancellations and late arrivals by month, carrier and origin, with every subtotal.

    Each leg counts once, in its newest version.  A dimension that a row sums over is null.
    Legs are totalled by all three dimensions first, so that the eight groupings expand
    these totals and not the legs."""
    version = F.struct("received_at", "arr_delay", "arr_del15", "cancelled")  # nulls sort lowest
    legs = leg_rows(raw).dropna(subset=LEG_KEY).groupBy(*LEG_KEY).agg(F.max(version).alias("v")).select(*LEG_KEY, "v.*")
    late = F.coalesce((F.col("cancelled") == 0) & (F.col("arr_del15") == 1), F.lit(False))
    totals = legs.groupBy(F.date_format("flight_date", "yyyy-MM").alias("flight_month"), "carrier", "origin").agg(
        F.count("*").alias("flights"),
        F.count_if(F.col("cancelled") == 1).alias("cancelled"),
        F.count_if(late).alias("late"),
        F.sum(F.when(late, F.col("arr_delay"))).alias("minutes"),
    )
    cube = totals.cube(*CUBE).agg(
        F.sum("flights").alias("n_flights"),
        F.sum("cancelled").alias("n_cancelled"),
        F.sum("late").alias("n_late"),
        F.coalesce(F.sum("minutes"), F.lit(0.0)).alias("late_minutes"),
    )
    return cube.withColumn("late_rate", F.try_divide(F.col("n_late") * 100.0, F.col("n_flights") - F.col("n_cancelled")))


def adjusted_carrier_delays(raw: DataFrame) -> DataFrame:
    """Late arrivals of each carrier against those expected where and when it departs.

    All carriers' flights from one airport in one part of the day form a cell.  A carrier is
    expected to be late as often as its cells are; ``late_ratio`` tells by what factor it
    differs, and ``adjusted_rate`` is its late rate if all flew the same departures.  The
    flights are read once, and everything follows from their totals by carrier and cell."""
    period = dep_period(dep_hour_from_hhmm("CRS_DEP_TIME"))
    rows = raw.where("CANCELLED = 0 AND OP_UNIQUE_CARRIER IS NOT NULL")
    cells = rows.groupBy(F.col("OP_UNIQUE_CARRIER").alias("carrier"), "ORIGIN", period.alias("period")).agg(
        F.count("*").alias("n"), F.count_if(F.col("ARR_DEL15") == 1).alias("late")
    )
    cell = Window.partitionBy("ORIGIN", "period")
    expected = F.col("n") * F.sum("late").over(cell) / F.sum("n").over(cell)
    carriers = cells.withColumn("expected", expected).groupBy("carrier").agg(
        F.sum("n").alias("n_flights"), F.sum("late").alias("n_late"), F.sum("expected").alias("expected_late")
    )
    everyone = Window.partitionBy(F.lit(0))  # over one row per carrier
    return carriers.select(
        "*",
        F.try_divide(F.col("n_late") * 100.0, "n_flights").alias("delay_rate"),
        F.try_divide("n_late", "expected_late").alias("late_ratio"),
        (F.sum("n_late").over(everyone) * 100.0 / F.sum("n_flights").over(everyone)).alias("overall"),
    ).select(
        "carrier", "n_flights", "n_late", "delay_rate", "expected_late", "late_ratio", (F.col("late_ratio") * F.col("overall")).alias("adjusted_rate")
    )
