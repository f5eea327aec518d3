"""Bounded-error aggregates for very large flight tables.

Both jobs keep a fixed-size sketch per group (a quantile summary or a
HyperLogLog register set), merged map-side, so their memory does not grow with
the rows of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.operators.flights import operated


def approx_delay_quantiles(raw: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of departure delay per
    origin over operated flights.  ``percentile_approx`` returns actual values
    of the group within a rank error of ``1 / accuracy`` of the group size."""
    f = operated(raw).filter(F.col("DEP_DELAY_NEW").isNotNull())
    q = F.percentile_approx("DEP_DELAY_NEW", [0.5, 0.9, 0.99], accuracy)
    per = f.groupBy(F.col("ORIGIN").alias("origin")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select("origin", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_distinct_routes(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per carrier: exact rows and approximate distinct routes (directed
    origin-destination pairs), flight numbers and origins.  ``rsd`` is the
    HyperLogLog++ relative standard deviation; 0.01 keeps the counts well
    inside 5% of the exact ones."""
    f = raw.filter(F.col("OP_UNIQUE_CARRIER").isNotNull())
    route = F.when(F.col("ORIGIN").isNotNull() & F.col("DEST").isNotNull(),
                   F.concat_ws("\u0001", F.col("ORIGIN"), F.col("DEST")))
    return f.groupBy(F.col("OP_UNIQUE_CARRIER").alias("carrier")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(route, rsd).alias("n_routes"),
        F.approx_count_distinct("OP_CARRIER_FL_NUM", rsd).alias("n_flight_numbers"),
        F.approx_count_distinct("ORIGIN", rsd).alias("n_origins"),
    )
