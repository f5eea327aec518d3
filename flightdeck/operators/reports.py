"""Delay and cancellation reports over the raw flight table.

All reports take the aligned raw flights (``sources.read_raw_flights``) and
run as one pruned scan, a partial aggregate, one shuffle on the group key and
a final aggregate.  Steps after the aggregate (windows for "mean of the group
rates", ranks, top-k) run over the few aggregated rows only.  Hot keys (a hub
airport, a large carrier) are absorbed by the map-side partial aggregation, so
no task ever sees more than one partial row per key and input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions import (
    dep_period,
    is_us_description,
    month_label,
    region_of_state,
    round_half_even,
    season,
    us_place_state,
)
from flightdeck.functions.clock import dep_hour_from_hhmm
from flightdeck.operators.flights import CAUSE_COLUMNS, operated, with_flight_keys

# Labels of the delay causes in chart order.
CAUSE_LABELS = [
    ("CARRIER_DELAY", 1, "Carrier"),
    ("WEATHER_DELAY", 2, "Weather"),
    ("NAS_DELAY", 3, "NAS (Air Traffic)"),
    ("SECURITY_DELAY", 4, "Security"),
    ("LATE_AIRCRAFT_DELAY", 5, "Late Aircraft"),
]

# Variables of the delay correlation matrix, in order, with their labels.
CORRELATION_VARIABLES = [
    ("DEP_DELAY_NEW", "Dep Delay"),
    ("ARR_DELAY_NEW", "Arr Delay"),
    ("CARRIER_DELAY", "Carrier"),
    ("WEATHER_DELAY", "Weather"),
    ("NAS_DELAY", "NAS"),
    ("SECURITY_DELAY", "Security"),
    ("LATE_AIRCRAFT_DELAY", "Late Aircraft"),
]


def _z(name: str):
    return F.coalesce(F.col(name), F.lit(0.0))


# --------------------------------------------------------------------------
# Departure delay over all flights
# --------------------------------------------------------------------------


def _departure_rate(flights: DataFrame, key: str) -> DataFrame:
    return flights.groupBy(key).agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(_z("DEP_DEL15")).cast("long").alias("delayed"),
    ).withColumn("delay_rate", F.col("delayed") / F.col("total") * 100.0)


def monthly_departure_delays(raw: DataFrame) -> DataFrame:
    """Per calendar month (years pooled): flights, flights 15+ minutes late
    leaving, and that share in percent.  Cancelled flights count as on time."""
    f = with_flight_keys(raw).filter(F.col("month").isNotNull())
    return _departure_rate(f, "month").select("month", "total", "delayed", "delay_rate").orderBy("month")


def seasonal_departure_delays(raw: DataFrame) -> DataFrame:
    """The monthly departure rate pooled by meteorological season."""
    f = with_flight_keys(raw).filter(F.col("month").isNotNull()).withColumn("season", season("month"))
    return _departure_rate(f, "season").select("season", "total", "delayed", "delay_rate").orderBy("season")


def us_origin_states(lookup: DataFrame) -> DataFrame:
    """Code and state of every US airport in the lookup (50 states and DC)."""
    return lookup.filter(is_us_description("Description")).select(
        F.col("Code").alias("ORIGIN"), us_place_state("Description").alias("state")
    )


def regional_departure_delays(raw: DataFrame, lookup: DataFrame, k: int = 15) -> DataFrame:
    """Departure delay counts per census region of the origin airport, most
    delayed flights first.  Origins outside the US lookup drop out.

    The lookup is a dimension of airports; the planner broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    regions = us_origin_states(lookup).select("ORIGIN", region_of_state("state").alias("region")).filter(
        F.col("region").isNotNull()
    )
    f = raw.select("ORIGIN", "DEP_DEL15").join(regions, "ORIGIN", "inner")
    out = _departure_rate(f, "region").withColumn("delay_rate", round_half_even("delay_rate", 2))
    return out.orderBy(F.desc("delayed"), F.asc("region")).limit(k).select("region", "total", "delayed", "delay_rate")


# --------------------------------------------------------------------------
# Departure delay minutes per airport / airline
# --------------------------------------------------------------------------


def _delay_minutes_stats(flights: DataFrame, key: str, with_max: bool = True) -> DataFrame:
    d = _z("DEP_DELAY_NEW")
    aggs = [
        F.count(F.lit(1)).alias("total_flights"),
        round_half_even(F.avg(d), 2).alias("avg_delay_minutes"),
        round_half_even(F.median(d), 2).alias("median_delay"),
    ]
    if with_max:
        aggs.append(round_half_even(F.max(d), 2).alias("max_delay"))
    return flights.groupBy(key).agg(*aggs)


def airport_delay_stats(raw: DataFrame) -> DataFrame:
    """Per origin: flights and mean, exact median and maximum departure delay
    minutes (missing delays count as 0), rounded to 2 decimals."""
    return _delay_minutes_stats(raw, "ORIGIN").withColumnRenamed("ORIGIN", "origin").orderBy("origin")


def airline_delay_stats(raw: DataFrame) -> DataFrame:
    """The same statistics per airline code (first two characters of the flight
    code, letter-digit carriers kept)."""
    return _delay_minutes_stats(with_flight_keys(raw), "airline_code").orderBy("airline_code")


def rank_by_delay(stats: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Top and bottom ``k`` rows of a delay-statistics table by rounded mean,
    ties to the smaller key.  Each side is a top-k, never a full sort."""
    cols = ["position", key, "total_flights", "avg_delay_minutes", "median_delay"]
    sides = []
    for side, order in (("top", F.desc("avg_delay_minutes")), ("bottom", F.asc("avg_delay_minutes"))):
        picked = stats.orderBy(order, F.asc(key)).limit(k)
        ranked = picked.withColumn("position", F.row_number().over(Window.orderBy(order, F.asc(key))))
        sides.append(ranked.select(F.lit(side).alias("side"), *cols))
    return sides[0].unionByName(sides[1])


def rank_airports_by_delay(raw: DataFrame, k: int = 10) -> DataFrame:
    stats = _delay_minutes_stats(raw, "ORIGIN", with_max=False).withColumnRenamed("ORIGIN", "origin")
    return rank_by_delay(stats, "origin", k)


def rank_airlines_by_delay(raw: DataFrame, k: int = 10) -> DataFrame:
    stats = _delay_minutes_stats(with_flight_keys(raw), "airline_code", with_max=False)
    return rank_by_delay(stats, "airline_code", k)


# --------------------------------------------------------------------------
# The busiest airport
# --------------------------------------------------------------------------


def busiest_airport(raw: DataFrame) -> DataFrame:
    """Origin with the most rows (ties to the smaller code) and its count."""
    counts = raw.groupBy(F.col("ORIGIN").alias("origin")).agg(F.count(F.lit(1)).alias("total_flights"))
    return counts.orderBy(F.desc("total_flights"), F.asc("origin")).limit(1)


def _at_busiest(raw: DataFrame) -> DataFrame:
    # A one-row table, so the semi join always broadcasts it.
    top = F.broadcast(busiest_airport(raw).select(F.col("origin").alias("ORIGIN")))
    return with_flight_keys(raw).join(top, "ORIGIN", "left_semi")


def airlines_at_busiest_airport(raw: DataFrame) -> DataFrame:
    """Per airline code leaving the busiest origin: flights, mean and median
    departure delay (2 decimals) and the rank by volume."""
    stats = _delay_minutes_stats(_at_busiest(raw), "airline_code", with_max=False)
    rank = F.row_number().over(Window.orderBy(F.desc("total_flights"), F.asc("airline_code")))
    return stats.withColumn("volume_rank", rank).select(
        "airline_code", "total_flights", "avg_delay_minutes", "median_delay", "volume_rank"
    )


def busiest_airport_summary(raw: DataFrame) -> DataFrame:
    """One row for the busiest origin: flights, airline codes, flight-weighted
    mean delay and the most and least reliable airline by rounded mean (ties to
    more flights, then the smaller code)."""
    per_airline = (
        _at_busiest(raw)
        .groupBy("ORIGIN", "airline_code")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(_z("DEP_DELAY_NEW")).alias("minutes"))
        .withColumn("avg", round_half_even(F.col("minutes") / F.col("n"), 2))
    )
    best_key = F.struct(F.col("avg"), -F.col("n"), F.col("airline_code"))
    worst_key = F.struct(-F.col("avg"), -F.col("n"), F.col("airline_code"))
    pick = F.struct(F.col("airline_code").alias("code"), F.col("avg").alias("avg"))
    return per_airline.groupBy(F.col("ORIGIN").alias("origin")).agg(
        F.sum("n").alias("total_flights"),
        F.count(F.lit(1)).alias("n_airlines"),
        round_half_even(F.sum("minutes") / F.sum("n"), 2).alias("avg_delay_minutes"),
        F.min_by(pick, best_key).alias("best"),
        F.min_by(pick, worst_key).alias("worst"),
    ).select(
        "origin",
        "total_flights",
        "n_airlines",
        "avg_delay_minutes",
        F.col("best.code").alias("best_airline"),
        F.col("best.avg").alias("best_avg"),
        F.col("worst.code").alias("worst_airline"),
        F.col("worst.avg").alias("worst_avg"),
    )


# --------------------------------------------------------------------------
# Arrival delay over operated flights
# --------------------------------------------------------------------------


def _flag_against_mean(df: DataFrame, rate: str) -> DataFrame:
    """Add the plain (unweighted) mean of ``rate`` over all rows and whether each
    row lies strictly above it.  Runs over aggregated rows only."""
    return df.withColumn("avg_rate", F.avg(rate).over(Window.partitionBy())).withColumn(
        "above_average", F.col(rate) > F.col("avg_rate")
    )


def monthly_arrival_delays(raw: DataFrame) -> DataFrame:
    """Arrival delay rate per month over operated flights, and whether each
    month is above the unweighted mean of the monthly rates."""
    f = operated(with_flight_keys(raw)).filter(F.col("month").isNotNull())
    per_month = f.groupBy("month").agg((F.avg(_z("ARR_DEL15")) * 100.0).alias("delay_rate"))
    out = _flag_against_mean(per_month, "delay_rate").withColumn("month_label", month_label("month"))
    return out.select("month", "month_label", "delay_rate", "avg_rate", "above_average").orderBy("month")


def hourly_delay_ripple(raw: DataFrame, min_flights: int = 100) -> DataFrame:
    """Arrival delay rate per scheduled departure hour, for hours with more
    than ``min_flights`` operated flights."""
    f = operated(raw).withColumn("dep_hour", dep_hour_from_hhmm("CRS_DEP_TIME")).filter(
        F.col("dep_hour").isNotNull()
    )
    out = f.groupBy("dep_hour").agg(
        (F.avg(_z("ARR_DEL15")) * 100.0).alias("delay_rate"),
        F.count(F.lit(1)).alias("flight_count"),
    )
    return out.filter(F.col("flight_count") > min_flights).orderBy("dep_hour")


def airline_performance(raw: DataFrame, min_flights: int = 500) -> DataFrame:
    """Arrival delay rate per two-letter carrier over operated flights, for
    carriers with more than ``min_flights`` flights, flagged against the plain
    mean of the kept carriers' rates."""
    f = operated(with_flight_keys(raw)).filter(F.col("carrier").isNotNull())
    per = f.groupBy("carrier").agg(
        (F.avg(_z("ARR_DEL15")) * 100.0).alias("delay_rate"),
        F.count(F.lit(1)).alias("flight_count"),
    ).filter(F.col("flight_count") > min_flights)
    out = _flag_against_mean(per, "delay_rate")
    return out.select("carrier", "delay_rate", "flight_count", "avg_rate", "above_average").orderBy(
        "delay_rate", "carrier"
    )


def cancellation_rates(raw: DataFrame, min_flights: int = 500) -> DataFrame:
    """Cancellation rate per two-letter carrier over all flights, for carriers
    with more than ``min_flights`` flights, flagged against the plain mean."""
    f = with_flight_keys(raw).filter(F.col("carrier").isNotNull())
    per = f.groupBy("carrier").agg(
        (F.avg(_z("CANCELLED")) * 100.0).alias("cancel_rate"),
        F.count(F.lit(1)).alias("total_flights"),
    ).filter(F.col("total_flights") > min_flights)
    out = _flag_against_mean(per, "cancel_rate")
    return out.select("carrier", "cancel_rate", "total_flights", "avg_rate", "above_average").orderBy(
        "cancel_rate", "carrier"
    )


def delay_causes_by_month(raw: DataFrame) -> DataFrame:
    """Mean minutes of each delay cause per month over operated flights (a
    missing cause is 0 minutes), with the running total across causes."""
    f = operated(with_flight_keys(raw)).filter(F.col("month").isNotNull())
    wide = f.groupBy("month").agg(*[F.avg(_z(c)).alias(c) for c in CAUSE_COLUMNS])
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("cause"),
                F.lit(label).alias("cause_label"),
                F.lit(pos).alias("cause_position"),
                F.col(c).alias("avg_minutes"),
            )
            for c, pos, label in CAUSE_LABELS
        ]
    )
    long = wide.select("month", F.inline(entries))
    running = Window.partitionBy("month").orderBy("cause_position").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return long.select(
        "month",
        month_label("month").alias("month_label"),
        "cause",
        "cause_label",
        "cause_position",
        "avg_minutes",
        F.sum("avg_minutes").over(running).alias("cumulative_minutes"),
    ).orderBy("month", "cause_position")


def worst_airports(raw: DataFrame, min_flights: int = 1000, k: int = 15) -> DataFrame:
    """The ``k`` origins with the highest mean arrival delay among those with at
    least ``min_flights`` operated flights."""
    per = operated(raw).groupBy(F.col("ORIGIN").alias("origin")).agg(
        F.avg(_z("ARR_DELAY_NEW")).alias("avg_delay"), F.count(F.lit(1)).alias("flight_count")
    ).filter(F.col("flight_count") >= min_flights)
    order = [F.desc("avg_delay"), F.asc("origin")]
    top = per.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order))).select(
        "position", "origin", "avg_delay", "flight_count"
    )


def delay_correlations(raw: DataFrame) -> DataFrame:
    """Pearson correlations among departure delay, arrival delay and the five
    causes over operated flights (missing values as 0), lower triangle with
    the diagonal.  A constant variable gives null instead of an error.  One pass:
    all 28 coefficients are computed in a single aggregate."""
    f = operated(raw).select(*[_z(c).alias(c) for c, _ in CORRELATION_VARIABLES])
    aggs = []
    for c, _ in CORRELATION_VARIABLES:
        aggs.append(F.var_pop(c).alias(f"var__{c}"))
    for i, (ci, _) in enumerate(CORRELATION_VARIABLES):
        for j, (cj, _) in enumerate(CORRELATION_VARIABLES[: i + 1]):
            if i != j:
                # try_divide: a constant variable has zero variance, which must
                # give null rather than a division error under ANSI mode.
                r = F.try_divide(F.covar_pop(ci, cj), F.sqrt(F.var_pop(ci) * F.var_pop(cj)))
                # Rounding can carry a perfect correlation just past 1.
                r = F.when(r > 1, 1.0).when(r < -1, -1.0).otherwise(r)
                aggs.append(r.alias(f"corr__{i}__{j}"))
    row = f.agg(*aggs)
    cells = []
    for i, (ci, li) in enumerate(CORRELATION_VARIABLES):
        for j, (cj, lj) in enumerate(CORRELATION_VARIABLES[: i + 1]):
            varying = (F.col(f"var__{ci}") > 0) & (F.col(f"var__{cj}") > 0)
            value = F.lit(1.0) if i == j else F.col(f"corr__{i}__{j}")
            cells.append(
                F.struct(
                    F.lit(li).alias("row_var"),
                    F.lit(lj).alias("col_var"),
                    F.when(varying, value).cast("double").alias("correlation"),
                )
            )
    return row.select(F.inline(F.array(*cells)))


# --------------------------------------------------------------------------
# Combined views
# --------------------------------------------------------------------------


def carrier_scorecard(raw: DataFrame, min_flights: int = 500) -> DataFrame:
    """One row per two-letter carrier with more than ``min_flights`` flights:
    volume, cancellation rate, operated flights, arrival delay rate over
    operated flights, mean departure delay and the rank by arrival rate."""
    f = with_flight_keys(raw).filter(F.col("carrier").isNotNull())
    op = F.col("is_cancelled") == 0
    per = f.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("total_flights"),
        (F.avg(F.col("is_cancelled").cast("double")) * 100.0).alias("cancel_rate"),
        F.count_if(op).alias("operated_flights"),
        (F.avg(F.when(op, _z("ARR_DEL15"))) * 100.0).alias("arr_delay_rate"),
        round_half_even(F.avg(_z("DEP_DELAY_NEW")), 2).alias("avg_dep_delay"),
    ).filter(F.col("total_flights") > min_flights)
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("arr_delay_rate"), F.asc("carrier")))
    return per.withColumn("arr_rank", rank).select(
        "carrier",
        "total_flights",
        "cancel_rate",
        "operated_flights",
        "arr_delay_rate",
        "avg_dep_delay",
        "arr_rank",
    )


def monthly_delay_dashboard(raw: DataFrame) -> DataFrame:
    """One row per month: flights, departure delay rate, cancellation rate,
    arrival delay rate over operated flights and the cause with the most
    delay minutes (earlier cause on ties)."""
    f = with_flight_keys(raw).filter(F.col("month").isNotNull())
    op = F.col("is_cancelled") == 0
    per = f.groupBy("month").agg(
        F.count(F.lit(1)).alias("total_flights"),
        (F.avg(_z("DEP_DEL15")) * 100.0).alias("dep_delay_rate"),
        (F.avg(F.col("is_cancelled").cast("double")) * 100.0).alias("cancel_rate"),
        (F.avg(F.when(op, _z("ARR_DEL15"))) * 100.0).alias("arr_delay_rate"),
        *[F.sum(F.when(op, _z(c)).otherwise(0.0)).alias(c) for c in CAUSE_COLUMNS],
    )
    top = F.greatest(*[F.col(c) for c in CAUSE_COLUMNS])
    name = F.when(F.col(CAUSE_COLUMNS[0]) == top, F.lit(CAUSE_COLUMNS[0]))
    for c in CAUSE_COLUMNS[1:]:
        name = name.when(F.col(c) == top, F.lit(c))
    return per.select(
        "month",
        month_label("month").alias("month_label"),
        "total_flights",
        "dep_delay_rate",
        "cancel_rate",
        "arr_delay_rate",
        name.alias("top_cause"),
        top.alias("top_cause_minutes"),
    ).orderBy("month")


# --------------------------------------------------------------------------
# Further views
# --------------------------------------------------------------------------


def route_delay_ranking(raw: DataFrame, min_flights: int = 100, k: int = 20) -> DataFrame:
    """The ``k`` directed routes with the highest arrival delay rate among those
    with at least ``min_flights`` operated flights (ties to the smaller
    route), with their mean arrival delay minutes."""
    f = operated(raw).withColumn("route", F.concat_ws("_", "ORIGIN", "DEST"))
    per = f.groupBy("route").agg(
        F.count(F.lit(1)).alias("flight_count"),
        (F.avg(_z("ARR_DEL15")) * 100.0).alias("delay_rate"),
        F.avg(_z("ARR_DELAY_NEW")).alias("avg_arr_delay"),
    ).filter(F.col("flight_count") >= min_flights)
    order = [F.desc("delay_rate"), F.asc("route")]
    top = per.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order))).select(
        "position", "route", "flight_count", "delay_rate", "avg_arr_delay"
    )


def delay_by_weekday_hour(raw: DataFrame) -> DataFrame:
    """Arrival delay rate per weekday (Monday 0) and scheduled departure hour
    over operated flights with a readable date and a valid clock value."""
    f = operated(with_flight_keys(raw)).select(
        F.weekday("flight_date").alias("day_of_week"), dep_hour_from_hhmm("CRS_DEP_TIME").alias("dep_hour"),
        _z("ARR_DEL15").alias("late"),
    ).filter(F.col("day_of_week").isNotNull() & F.col("dep_hour").isNotNull())
    return f.groupBy("day_of_week", "dep_hour").agg(
        F.count(F.lit(1)).alias("flight_count"), (F.avg("late") * 100.0).alias("delay_rate")
    )


def carrier_month_trend(raw: DataFrame) -> DataFrame:
    """Per two-letter carrier and flight month (``yyyy-MM``): operated flights,
    arrival delay rate, and the change from the carrier's previous month
    present.  The window runs over the aggregated carrier-month rows."""
    f = operated(with_flight_keys(raw)).filter(F.col("carrier").isNotNull() & F.col("flight_date").isNotNull())
    per = f.groupBy("carrier", F.date_format("flight_date", "yyyy-MM").alias("flight_month")).agg(
        F.count(F.lit(1)).alias("flight_count"), (F.avg(_z("ARR_DEL15")) * 100.0).alias("delay_rate")
    )
    prev = F.lag("delay_rate").over(Window.partitionBy("carrier").orderBy("flight_month"))
    return per.select(
        "carrier", "flight_month", "flight_count", "delay_rate", prev.alias("prev_rate"),
        (F.col("delay_rate") - prev).alias("rate_change"),
    )


def cause_share_by_carrier(raw: DataFrame) -> DataFrame:
    """Per two-letter carrier, over operated flights that arrived 15 or more
    minutes late: the minutes of each of the five delay causes (missing as 0)
    and each cause's share of the carrier's cause minutes (null when the
    carrier logged none).  One aggregate over carriers, then one row per
    carrier and cause."""
    late = operated(with_flight_keys(raw)).filter(F.col("carrier").isNotNull() & (F.col("ARR_DEL15") == 1))
    wide = late.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("delayed_flights"), *[F.sum(_z(c)).alias(c) for c in CAUSE_COLUMNS]
    )
    total = sum((F.col(c) for c in CAUSE_COLUMNS[1:]), F.col(CAUSE_COLUMNS[0]))
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("cause"),
                F.lit(label).alias("cause_label"),
                F.lit(pos).alias("cause_position"),
                F.col(c).alias("cause_minutes"),
            )
            for c, pos, label in CAUSE_LABELS
        ]
    )
    long = wide.select("carrier", "delayed_flights", total.alias("_total"), F.inline(entries))
    return long.select(
        "carrier",
        "delayed_flights",
        "cause",
        "cause_label",
        "cause_position",
        "cause_minutes",
        F.when(F.col("_total") > 0, F.col("cause_minutes") / F.col("_total")).alias("share"),
    )


def route_dep_period_heatmap(raw: DataFrame, min_flights: int = 50) -> DataFrame:
    """Arrival delay rate per directed route and part of the day of the
    scheduled departure (0 night, 1 morning, 2 afternoon, 3 evening, 4 late),
    over operated flights with a valid clock value, keeping cells with at
    least ``min_flights`` flights.  One aggregate on (origin, dest, period)."""
    f = operated(raw).select(
        "ORIGIN", "DEST", dep_hour_from_hhmm("CRS_DEP_TIME").alias("dep_hour"), _z("ARR_DEL15").alias("late")
    ).filter(F.col("dep_hour").isNotNull())
    per = f.groupBy(
        F.col("ORIGIN").alias("origin"), F.col("DEST").alias("dest"), dep_period("dep_hour").alias("dep_period")
    ).agg(F.count(F.lit(1)).alias("flight_count"), (F.avg("late") * 100.0).alias("delay_rate"))
    return per.filter(F.col("flight_count") >= min_flights).select(
        "origin", "dest", F.concat_ws("_", "origin", "dest").alias("route"), "dep_period", "flight_count",
        "delay_rate",
    )
