"""Jobs that compare months, carriers and airports, and their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.operators import comparisons as C
from flightdeck.plans.sql_common import SQL_FLIGHTS_CTE, sql_dep_hour
from flightdeck.sources import read_raw_flights


def delay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.delay_cube(read_raw_flights(spark, data_dir))


def adjusted_carrier_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.adjusted_carrier_delays(read_raw_flights(spark, data_dir))


DELAY_CUBE_SQL = f"""
WITH {SQL_FLIGHTS_CTE},
legs AS (
  SELECT strftime(flight_date, '%Y-%m') AS flight_month, OP_UNIQUE_CARRIER AS carrier, ORIGIN AS origin,
         CANCELLED, ARR_DEL15, ARR_DELAY_NEW
  FROM flights
  WHERE flight_date IS NOT NULL AND OP_UNIQUE_CARRIER IS NOT NULL AND OP_CARRIER_FL_NUM IS NOT NULL
    AND ORIGIN IS NOT NULL AND CRS_DEP_TIME IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY flight_date, OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, CAST(trunc(CRS_DEP_TIME) AS INTEGER)
    ORDER BY received_at DESC, ARR_DELAY_NEW DESC NULLS LAST, ARR_DEL15 DESC NULLS LAST, CANCELLED DESC NULLS LAST) = 1
)
SELECT flight_month, carrier, origin, count(*) AS n_flights, count(*) FILTER (CANCELLED = 1) AS n_cancelled,
       count(*) FILTER (CANCELLED = 0 AND ARR_DEL15 = 1) AS n_late,
       coalesce(sum(ARR_DELAY_NEW) FILTER (CANCELLED = 0 AND ARR_DEL15 = 1), 0) AS late_minutes,
       CASE WHEN n_flights > n_cancelled THEN n_late * 100.0 / (n_flights - n_cancelled) END AS late_rate
FROM legs GROUP BY CUBE (flight_month, carrier, origin)
"""

_HOUR = sql_dep_hour("CRS_DEP_TIME")

ADJUSTED_CARRIER_DELAYS_SQL = f"""
WITH {SQL_FLIGHTS_CTE},
operated AS (
  SELECT OP_UNIQUE_CARRIER AS carrier, coalesce(ARR_DEL15, 0) AS late, ORIGIN,
         CASE WHEN {_HOUR} <= 5 THEN 0 WHEN {_HOUR} <= 11 THEN 1 WHEN {_HOUR} <= 16 THEN 2
              WHEN {_HOUR} <= 20 THEN 3 WHEN {_HOUR} <= 23 THEN 4 ELSE 2 END AS period
  FROM flights WHERE CANCELLED = 0 AND OP_UNIQUE_CARRIER IS NOT NULL
),
rated AS (SELECT *, avg(late) OVER (PARTITION BY ORIGIN, period) AS cell_rate, avg(late) OVER () AS overall FROM operated)
SELECT carrier, count(*) AS n_flights, CAST(sum(late) AS BIGINT) AS n_late, sum(late) / count(*) * 100 AS delay_rate,
       sum(cell_rate) AS expected_late, CASE WHEN sum(cell_rate) > 0 THEN sum(late) / sum(cell_rate) END AS late_ratio,
       CASE WHEN sum(cell_rate) > 0 THEN sum(late) / sum(cell_rate) END * any_value(overall) * 100 AS adjusted_rate
FROM rated GROUP BY carrier
"""
