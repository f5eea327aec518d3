"""How delays spread and change: connections, bad days, months and what was known when.

All tables here count a flight leg once, in its newest version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions.clock import minute_of_day
from flightdeck.operators.revisions import LEG_KEY, leg_rows
from flightdeck.session import stored

#: What tells two versions of a leg apart, the most important first; nulls sort lowest.
VERSION = ["received_at", "arr_delay", "arr_del15", "cancelled", "dest", "crs_arr", "dep_delay"]

#: Minutes between a scheduled arrival and the departures it connects to, and the least that a change takes.
CONNECTION, CHANGE = (45, 180), 30

#: Minutes before departure from and up to which delays at the airport count.
RECENT = (300, 120)

#: Days that a day is compared with.
USUAL_DAYS = 28

DAY = 24 * 60


def newest_legs(raw: DataFrame) -> DataFrame:
    """One row per leg with the columns ``VERSION``; rows without a complete leg key are left out.

    Few legs have several versions, so rows are dealt by leg first and sorted once, not also
    in each task that reads them."""
    rows = leg_rows(raw, F.col("CRS_ARR_TIME").alias("crs_arr")).dropna(subset=LEG_KEY).repartition(*LEG_KEY)
    return rows.groupBy(*LEG_KEY).agg(F.max(F.struct(*VERSION)).alias("v")).select(*LEG_KEY, "v.*")


def timed_legs(raw: DataFrame) -> DataFrame:
    """The newest legs with scheduled times ``departs`` and ``arrives`` in minutes since 1970.

    An arrival earlier in the day than the departure is on the next day.  Legs without a valid
    departure time are left out; ``arrives`` is null without a valid arrival time.  The legs are
    written once to the shared folder, as each job reads them several times."""
    leaves, lands, day = minute_of_day("crs_dep_hhmm"), minute_of_day("crs_arr"), F.unix_date("flight_date") * DAY
    legs = newest_legs(raw).withColumn("departs", day + leaves)
    legs = legs.withColumn("arrives", day + lands + F.when(lands < leaves, DAY).otherwise(0)).where("departs IS NOT NULL")
    return stored(legs, "legs")


def missed_connections(raw: DataFrame) -> DataFrame:
    """Possible changes of plane by airport and carrier, and how many of them failed.

    Flights meet by airport, carrier and a stretch of time as long as the wait may vary, so
    an arrival looks at two stretches and not at all departures of a hub.  Arrivals and
    departures that are alike in all that matters are counted before they meet."""
    legs = timed_legs(raw).where("arrives IS NOT NULL")
    least, most = CONNECTION
    stretch = most - least + 1
    off = F.coalesce(F.col("cancelled") == 1, F.lit(False))
    into = legs.groupBy(
        "carrier", F.col("dest").alias("airport"), F.col("origin").alias("came_from"), "arrives",
        (F.col("arrives") + F.col("arr_delay")).alias("landed"), (off | F.col("arr_delay").isNull()).alias("no_arrival"),
    ).agg(F.count("*").alias("n_in"))
    out = legs.groupBy(
        "carrier", F.col("origin").alias("airport"), F.col("dest").alias("goes_to"), "departs",
        (F.col("departs") + F.coalesce("dep_delay", F.lit(0))).alias("left"), off.alias("no_departure"),
    ).agg(F.count("*").alias("n_out"))
    first = F.floor((F.col("arrives") + least) / stretch)
    into = into.withColumn("stretch", F.explode(F.array(first, first + 1)))
    out = out.withColumn("stretch", F.floor(F.col("departs") / stretch))
    wait = F.col("departs") - F.col("arrives")
    pairs = into.join(out, ["carrier", "airport", "stretch"]).where(wait.between(least, most) & ~F.col("goes_to").eqNullSafe(F.col("came_from")))
    n, failed = F.col("n_in") * F.col("n_out"), F.col("no_arrival") | F.col("no_departure")
    counted = pairs.groupBy("airport", "carrier").agg(
        F.sum(n).alias("n_connections"),
        F.sum(F.when(failed, n).otherwise(0)).alias("n_cancelled"),
        F.sum(F.when(~failed & (F.col("left") - F.col("landed") < CHANGE), n).otherwise(0)).alias("n_missed"),
    )
    return counted.withColumn("broken_rate", (F.col("n_cancelled") + F.col("n_missed")) * 100.0 / F.col("n_connections"))


def recent_delay_features(raw: DataFrame) -> DataFrame:
    """For each leg, the delays at its airport that were known two hours before departure.

    Take-offs and landings are totalled by airport and minute first.  A total is then seen by the
    days whose departures it can matter to, so that the sums over time run within one
    airport's day.  What a flight can see is the difference of two running totals, which cost
    the same however many minutes lie between them."""
    legs = timed_legs(raw)
    begin, end = RECENT

    def events(kind: str, airport: str, time: str, delay: str) -> DataFrame:
        seen = legs.where((F.col("cancelled") == 0) & F.col(delay).isNotNull() & F.col(time).isNotNull() & F.col(airport).isNotNull())
        minute = F.ceil(F.col(time) + F.col(delay))
        totals = seen.groupBy(F.col(airport).alias("origin"), minute.alias("minute")).agg(
            F.count("*").alias(f"{kind}_n"), F.count_if(F.col(delay) >= 15).alias(f"{kind}_late"), F.sum(delay).alias(f"{kind}_minutes")
        )
        days = F.array_distinct(F.array(*(F.floor((F.col("minute") + m) / DAY) for m in (end, begin - 1))))
        return totals.withColumn("day", F.explode(days))

    asked = legs.select("origin", F.col("departs").cast("long").alias("minute")).distinct()
    asked = asked.withColumn("day", F.floor(F.col("minute") / DAY)).withColumn("asked", F.lit(True))
    every = asked
    for part in (events("dep", "origin", "departs", "dep_delay"), events("arr", "dest", "arrives", "arr_delay")):
        every = every.unionByName(part, allowMissingColumns=True)
    in_order = Window.partitionBy("origin", "day").orderBy("minute")

    def total(column: str, until: int) -> Column:
        return F.coalesce(F.sum(column).over(in_order.rangeBetween(Window.unboundedPreceding, -until)), F.lit(0))

    sums = [(total(c, end) - total(c, begin)).alias(c) for c in (f"{kind}_{of}" for kind in ("dep", "arr") for of in ("n", "late", "minutes"))]
    known = every.select("origin", "minute", "asked", *sums).where("asked").withColumnRenamed("minute", "departs")

    def share(kind: str, of: str) -> Column:
        return F.try_divide(F.col(f"{kind}_{of}").cast("double"), F.col(f"{kind}_n"))

    return legs.join(known, ["origin", "departs"]).select(
        *LEG_KEY,
        F.col("dep_n").alias("n_departed"), share("dep", "late").alias("departed_late_share"), share("dep", "minutes").alias("departed_mean_delay"),
        F.col("arr_n").alias("n_arrived"), share("arr", "late").alias("arrived_late_share"), share("arr", "minutes").alias("arrived_mean_delay"),
        "arr_del15",
    )


def disruption_episodes(raw: DataFrame) -> DataFrame:
    """Runs of days on which clearly more of an airport's flights were disrupted than in the four weeks before.

    A day is bad if its share of disrupted flights is more than two standard deviations above
    the mean of the 28 days before, all of which need flights."""
    fine = F.coalesce((F.col("cancelled") == 0) & (F.col("arr_del15") == 0), F.lit(False))
    days = newest_legs(raw).groupBy("origin", "flight_date").agg(
        F.count("*").alias("n"), F.count_if(F.col("cancelled") == 1).alias("off"), F.count_if(~fine).alias("bad")
    )
    share, day = F.col("bad") / F.col("n"), F.unix_date("flight_date")
    before = Window.partitionBy("origin").orderBy(day).rangeBetween(-USUAL_DAYS, -1)
    days = days.select("*", F.count("*").over(before).alias("known"), F.avg(share).over(before).alias("usual"), F.stddev_samp(share).over(before).alias("spread"))
    # The margin keeps equal shares from differing by rounding.
    bad = days.where((F.col("known") == USUAL_DAYS) & (share - F.col("usual") > 2 * F.col("spread") + 1e-12))
    run = day - F.row_number().over(Window.partitionBy("origin").orderBy("flight_date"))
    return bad.withColumn("run", run).groupBy("origin", "run").agg(
        F.min("flight_date").alias("first_day"),
        F.max("flight_date").alias("last_day"),
        F.count("*").cast("int").alias("n_days"),
        F.sum("n").alias("n_flights"),
        F.sum("off").alias("n_cancelled"),
        F.sum("bad").alias("n_disrupted"),
        (F.sum("bad") * 100.0 / F.sum("n")).alias("disrupted_rate"),
        (F.avg("usual") * 100).alias("usual_rate"),
    ).drop("run")


def delay_change_drivers(raw: DataFrame) -> DataFrame:
    """Split each month's change in the late-arrival rate by carrier, into where and how much it
    flew (``mix_effect``) and how punctual it was there (``rate_effect``).

    A cell is one carrier at one airport.  The flights are read once, and each cell's totals
    are compared with those of the latest earlier month that has flights."""
    month = F.date_format("flight_date", "yyyy-MM").alias("flight_month")
    cells = newest_legs(raw).where("cancelled = 0").groupBy(month, "carrier", "origin").agg(
        F.count("*").alias("n"), F.count_if(F.col("arr_del15") == 1).alias("late")
    )
    in_order = Window.partitionBy(F.lit(0)).orderBy("flight_month")  # over one row per month
    months = cells.groupBy("flight_month").agg(F.sum("n").alias("all"), F.sum("late").alias("all_late"))
    months = months.select("*", *(F.lag(c).over(in_order).alias(f"{c}_0") for c in ("flight_month", "all", "all_late"))).where("flight_month_0 IS NOT NULL")
    none = F.lit(0).cast("long")
    now = cells.select("flight_month", "carrier", "origin", "n", "late", none.alias("n_0"), none.alias("late_0"))
    then = cells.withColumnsRenamed({"flight_month": "flight_month_0", "n": "n_0", "late": "late_0"}).join(months.select("flight_month", "flight_month_0"), "flight_month_0")
    both = now.unionByName(then.select("flight_month", "carrier", "origin", "n_0", "late_0", none.alias("n"), none.alias("late")))
    both = both.groupBy("flight_month", "carrier", "origin").agg(*(F.sum(c).alias(c) for c in ("n", "late", "n_0", "late_0"))).join(months, "flight_month")

    rate = F.try_divide(F.col("late") * 100.0, F.col("n"))
    rate_0 = F.try_divide(F.col("late_0") * 100.0, F.col("n_0"))
    r1, r0 = F.coalesce(rate, rate_0), F.coalesce(rate_0, rate)
    s1, s0 = F.col("n") / F.col("all"), F.col("n_0") / F.col("all_0")
    all_1, all_0 = F.col("all_late") * 100.0 / F.col("all"), F.col("all_late_0") * 100.0 / F.col("all_0")
    return both.groupBy("flight_month", "carrier").agg(
        F.sum("n").alias("n_flights"),
        F.sum("n_0").alias("n_flights_before"),
        F.sum((s1 - s0) * (r0 + r1 - all_0 - all_1) / 2).alias("mix_effect"),
        F.sum((r1 - r0) * (s0 + s1) / 2).alias("rate_effect"),
        F.first(all_1 - all_0).alias("total_change"),
    )


def delay_rate_restatements(raw: DataFrame) -> DataFrame:
    """Each month's late-arrival rate as it was known after each delivered file.

    A leg's newest version may change with every file that has it.  Only these changes are
    summed by month and file, and a running total over the files gives what was known.  Rows
    are dealt by leg once, and all that follows up to the sums happens there."""
    files = raw.groupBy("source_file").agg(F.min("received_at").alias("first"))
    load_order = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("first", "source_file"))  # over one row per file
    files = files.select(F.col("source_file").alias("file"), load_order.alias("load_order"))
    rows = leg_rows(raw).dropna(subset=LEG_KEY)
    rows = rows.join(files, F.col("source_file").eqNullSafe(F.col("file"))).drop("file").repartition(*LEG_KEY)
    version = F.struct("received_at", "arr_delay", "arr_del15", "cancelled")
    by_file = rows.groupBy(*LEG_KEY, "load_order", "source_file").agg(F.max(version).alias("v"))
    upto = Window.partitionBy(*LEG_KEY).orderBy("load_order")
    known = by_file.withColumn("v", F.max("v").over(upto))
    off = F.coalesce(F.col("v.cancelled") == 1, F.lit(False)).cast("int")
    late = F.coalesce((F.col("v.cancelled") == 0) & (F.col("v.arr_del15") == 1), F.lit(False)).cast("int")
    known = known.select("flight_date", "load_order", "source_file", *LEG_KEY[1:], F.lit(1).alias("legs"), off.alias("off"), late.alias("late"))
    change = [(F.col(c) - F.coalesce(F.lag(c).over(upto), F.lit(0))).alias(c) for c in ("legs", "off", "late")]
    month = F.date_format("flight_date", "yyyy-MM").alias("flight_month")
    totals = known.select(month, "load_order", "source_file", *change).groupBy("flight_month", "load_order", "source_file").agg(
        *(F.sum(c).alias(c) for c in ("legs", "off", "late"))
    )
    so_far = Window.partitionBy("flight_month").orderBy("load_order")
    rates = totals.select("*", *(F.sum(c).over(so_far).alias(f"n_{c}") for c in ("legs", "off", "late")))
    rates = rates.withColumn("late_rate", F.try_divide(F.col("n_late") * 100.0, F.col("n_legs") - F.col("n_off")))
    first = F.first("late_rate").over(so_far)
    return rates.select(
        "source_file", "flight_month", "load_order", F.col("n_legs").alias("n_flights"), "n_late", "late_rate",
        first.alias("first_rate"), (F.col("late_rate") - first).alias("change"),
    )
