"""Merging deliveries into the stored flight legs, month by month.

The table has one part per flight month.  A delivery is compared with the months it has legs
of, and only months in which a leg is new or revised are written again.  Each part carries
its counts of legs, operated flights and late arrivals, from which the monthly delay rates
follow, so those of other months are neither read nor computed.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.operators.revisions import LEG_KEY, VALUE_COLUMNS, version_order
from flightdeck.session import stored
from flightdeck.sources.published import Part, PublishedTable

MONTH = "flight_month"

#: Columns of a stored leg; the month names the folder.
LEG_TYPE = (
    "flight_date date, carrier string, flight_num int, origin string, crs_dep_hhmm int, dest string, dep_delay double, "
    "dep_del15 int, arr_delay double, arr_del15 int, cancelled int, source_file string, received_at timestamp, flight_month string"
)

#: Totals that a month keeps, as conditions on its legs.
COUNTS = {"legs": "true", "operated": "cancelled = 0", "late": "cancelled = 0 and arr_del15 = 1"}


@dataclass(frozen=True)
class Merged:
    """What one delivery did to the stored legs."""

    new: int
    revised: int
    kept: int
    stored: int
    months: list[str]  #: months with new or revised legs


def by_month(legs: DataFrame) -> DataFrame:
    return legs.withColumn(MONTH, F.date_format("flight_date", "yyyy-MM"))


def read_legs(table: PublishedTable, months: set[str] | None = None) -> DataFrame:
    """The stored legs, all of them or those of some months."""
    folders: dict[str, list[str]] = {}
    for month, part in table.parts().items():
        if months is None or month in months:
            folders.setdefault(part.path, []).append(month)
    legs = table.spark.createDataFrame([], LEG_TYPE)
    for path, held in folders.items():
        legs = legs.unionByName(table.spark.read.schema(LEG_TYPE).parquet(path).where(F.col(MONTH).isin(held)))
    return legs


def monthly_rates(table: PublishedTable) -> DataFrame:
    """Late arrivals per hundred operated flights of each stored month."""
    rows = [(month, part.counts["operated"], part.counts["late"]) for month, part in sorted(table.parts().items())]
    counts = table.spark.createDataFrame(rows, "flight_month string, n_operated bigint, n_late bigint")
    return counts.withColumn("late_rate", F.try_divide(F.col("n_late") * 100.0, "n_operated"))


def _delivered(received: str, delay: str) -> Column:
    """What decides between two versions of a leg: the time of delivery, then the delay, null lowest."""
    return F.struct(F.col(received), F.col(delay).isNotNull(), F.coalesce(F.col(delay), F.lit(0.0)))


def merge_delivery(table: PublishedTable, rows: DataFrame) -> Merged:
    """Merge ``rows``, in the columns of ``leg_rows`` with complete keys, into the stored legs.

    A stored version gives way only to one that was received later or, at the same time,
    with a larger arrival delay.  So merging a delivery again changes nothing."""
    values = F.struct(*VALUE_COLUMNS)
    newest = by_month(rows.groupBy(*LEG_KEY).agg(F.max_by(values, version_order()).alias("v")).select(*LEG_KEY, "v.*"))
    months = {r[0] for r in by_month(rows.select("flight_date").distinct()).select(MONTH).distinct().collect()}
    legs = read_legs(table, months)

    before = legs.select(*LEG_KEY, F.col("received_at").alias("held_at"), F.col("arr_delay").alias("held_delay"), F.lit(True).alias("held"))
    change = F.when(F.col("held").isNull(), "new").when(_delivered("received_at", "arr_delay") > _delivered("held_at", "held_delay"), "revised")
    compared = newest.join(before, LEG_KEY, "left").withColumn("change", change).drop("held", "held_at", "held_delay")
    compared = stored(compared, "delivery")
    counts: Counter[str | None] = Counter()
    touched = set()
    for month, kind, n in compared.groupBy(MONTH, "change").count().collect():
        counts[kind] += n
        touched |= {month} if kind else set()

    parts = table.parts()
    if touched:
        changed = compared.where("change is not null").drop("change")
        others = legs.where(F.col(MONTH).isin(*touched)).join(changed.select(*LEG_KEY), LEG_KEY, "left_anti")
        path = table.new_folder()
        others.unionByName(changed).write.partitionBy(MONTH).parquet(path)
        totals = [F.count_if(F.expr(condition)).alias(name) for name, condition in COUNTS.items()]
        for month in table.spark.read.schema(LEG_TYPE).parquet(path).groupBy(MONTH).agg(*totals).collect():
            parts[month[MONTH]] = Part(path, {name: month[name] for name in COUNTS})
        table.publish(parts)
    total = sum(part.counts["legs"] for part in parts.values())
    return Merged(counts["new"], counts["revised"], counts[None], total, sorted(touched))
