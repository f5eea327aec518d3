"""Jobs on how delays spread and change, and their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.operators import disruptions as D
from flightdeck.plans.sql_common import SQL_FLIGHTS_CTE, sql_hhmm_valid, sql_hhmm_whole
from flightdeck.sources import read_raw_flights


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.missed_connections(read_raw_flights(spark, data_dir))


def recent_delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.recent_delay_features(read_raw_flights(spark, data_dir))


def disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.disruption_episodes(read_raw_flights(spark, data_dir))


def delay_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.delay_change_drivers(read_raw_flights(spark, data_dir))


def delay_rate_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.delay_rate_restatements(read_raw_flights(spark, data_dir))


_KEYED = f"""{SQL_FLIGHTS_CTE},
keyed AS (
  SELECT flight_date, OP_UNIQUE_CARRIER AS carrier, OP_CARRIER_FL_NUM AS flight_num, ORIGIN AS origin,
         CAST(trunc(CRS_DEP_TIME) AS INTEGER) AS crs_dep_hhmm, DEST AS dest, CRS_ARR_TIME AS crs_arr, received_at, source_file,
         DEP_DELAY_NEW AS dep_delay, ARR_DELAY_NEW AS arr_delay, CAST(ARR_DEL15 AS INTEGER) AS arr_del15, CAST(CANCELLED AS INTEGER) AS cancelled
  FROM (SELECT * EXCLUDE (carrier, flight_num) FROM flights)
  WHERE flight_date IS NOT NULL AND OP_UNIQUE_CARRIER IS NOT NULL AND OP_CARRIER_FL_NUM IS NOT NULL
    AND ORIGIN IS NOT NULL AND CRS_DEP_TIME IS NOT NULL
)"""

_NEWEST = """received_at DESC, arr_delay DESC NULLS LAST, arr_del15 DESC NULLS LAST, cancelled DESC NULLS LAST,
    dest DESC NULLS LAST, crs_arr DESC NULLS LAST, dep_delay DESC NULLS LAST"""

_LEGS = f"""{_KEYED},
legs AS (
  SELECT * FROM keyed
  QUALIFY row_number() OVER (PARTITION BY flight_date, carrier, flight_num, origin, crs_dep_hhmm ORDER BY {_NEWEST}) = 1
)"""

_DEP, _ARR = sql_hhmm_whole("crs_dep_hhmm"), sql_hhmm_whole("crs_arr")

_TIMED = f"""{_LEGS},
timed AS (
  SELECT *, CAST(flight_date AS TIMESTAMP) + to_minutes({_DEP} // 100 * 60 + {_DEP} % 100) AS departs,
         CASE WHEN {sql_hhmm_valid("crs_arr")} THEN CAST(flight_date AS TIMESTAMP) + to_minutes({_ARR} // 100 * 60 + {_ARR} % 100)
           + to_days(CASE WHEN {_ARR} < {_DEP} THEN 1 ELSE 0 END) END AS arrives
  FROM legs WHERE {sql_hhmm_valid("crs_dep_hhmm")}
)"""

MISSED_CONNECTIONS_SQL = f"""
WITH {_TIMED},
pairs AS (
  SELECT a.dest AS airport, a.carrier, coalesce(a.cancelled = 1, false) OR coalesce(b.cancelled = 1, false) OR a.arr_delay IS NULL AS failed,
         date_diff('minute', a.arrives, b.departs) + coalesce(b.dep_delay, 0) - coalesce(a.arr_delay, 0) AS wait
  FROM timed a JOIN timed b ON a.carrier = b.carrier AND a.dest = b.origin AND b.dest IS DISTINCT FROM a.origin
    AND b.departs BETWEEN a.arrives + INTERVAL 45 MINUTE AND a.arrives + INTERVAL 180 MINUTE
  WHERE b.arrives IS NOT NULL
)
SELECT airport, carrier, count(*) AS n_connections, count(*) FILTER (failed) AS n_cancelled,
       count(*) FILTER (NOT failed AND wait < 30) AS n_missed, (n_cancelled + n_missed) * 100.0 / n_connections AS broken_rate
FROM pairs GROUP BY airport, carrier
"""

_SEEN = "e.at > t.departs - INTERVAL 5 HOUR AND e.at <= t.departs - INTERVAL 2 HOUR"

RECENT_DELAY_FEATURES_SQL = f"""
WITH {_TIMED},
events AS (
  SELECT origin AS airport, true AS departed, departs + to_seconds(dep_delay * 60) AS at, dep_delay AS delay
  FROM timed WHERE cancelled = 0 AND dep_delay IS NOT NULL
  UNION ALL
  SELECT dest, false, arrives + to_seconds(arr_delay * 60), arr_delay
  FROM timed WHERE cancelled = 0 AND arr_delay IS NOT NULL AND arrives IS NOT NULL
),
slots AS (SELECT DISTINCT origin, departs FROM timed),
seen AS (
  SELECT t.origin, t.departs, count(*) FILTER (e.departed) AS n_departed,
         avg(CAST(e.delay >= 15 AS INTEGER)) FILTER (e.departed) AS departed_late_share, avg(e.delay) FILTER (e.departed) AS departed_mean_delay,
         count(*) FILTER (NOT e.departed) AS n_arrived,
         avg(CAST(e.delay >= 15 AS INTEGER)) FILTER (NOT e.departed) AS arrived_late_share, avg(e.delay) FILTER (NOT e.departed) AS arrived_mean_delay
  FROM slots t JOIN events e ON e.airport = t.origin AND {_SEEN} GROUP BY t.origin, t.departs
)
SELECT flight_date, carrier, flight_num, origin, crs_dep_hhmm, coalesce(n_departed, 0) AS n_departed, departed_late_share, departed_mean_delay,
       coalesce(n_arrived, 0) AS n_arrived, arrived_late_share, arrived_mean_delay, arr_del15
FROM timed LEFT JOIN seen USING (origin, departs)
"""

DISRUPTION_EPISODES_SQL = f"""
WITH {_LEGS},
days AS (
  SELECT origin, flight_date AS day, count(*) AS n, count(*) FILTER (cancelled = 1) AS off,
         count(*) - count(*) FILTER (cancelled = 0 AND arr_del15 = 0) AS bad, bad / n AS share
  FROM legs GROUP BY origin, flight_date
),
usual AS (
  SELECT a.origin, a.day, any_value(a.n) AS n, any_value(a.off) AS off, any_value(a.bad) AS bad, avg(b.share) AS mean
  FROM days a JOIN days b ON a.origin = b.origin AND b.day BETWEEN a.day - 28 AND a.day - 1
  GROUP BY a.origin, a.day
  HAVING count(*) = 28 AND any_value(a.share) - avg(b.share) > 2 * stddev_samp(b.share) + 1e-12
),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY origin ORDER BY day) AS INTEGER) AS run FROM usual)
SELECT origin, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days, CAST(sum(n) AS BIGINT) AS n_flights,
       CAST(sum(off) AS BIGINT) AS n_cancelled, CAST(sum(bad) AS BIGINT) AS n_disrupted, sum(bad) * 100.0 / sum(n) AS disrupted_rate, avg(mean) * 100 AS usual_rate
FROM runs GROUP BY origin, run
"""

DELAY_CHANGE_DRIVERS_SQL = f"""
WITH {_LEGS},
flown AS (SELECT strftime(flight_date, '%Y-%m') AS m, carrier, origin, coalesce(arr_del15, 0) * 100.0 AS late FROM legs WHERE cancelled = 0),
cells AS (SELECT m, carrier, origin, count(*) AS n, avg(late) AS r FROM flown GROUP BY ALL),
months AS (SELECT m, count(*) AS n, avg(late) AS r, lag(m) OVER (ORDER BY m) AS before FROM flown GROUP BY m),
steps AS (SELECT a.m, a.before, a.n AS n1, a.r AS r1, b.n AS n0, b.r AS r0 FROM months a JOIN months b ON a.before = b.m),
present AS (SELECT DISTINCT s.*, carrier, origin FROM steps s JOIN cells c ON c.m IN (s.m, s.before)),
pairs AS (
  SELECT p.m, p.carrier, coalesce(a.n, 0) AS n, coalesce(b.n, 0) AS n_before, coalesce(a.n, 0) / n1 AS s1, coalesce(b.n, 0) / n0 AS s0,
         coalesce(a.r, b.r) AS c1, coalesce(b.r, a.r) AS c0, p.r1, p.r0
  FROM present p LEFT JOIN cells a ON (a.m, a.carrier, a.origin) = (p.m, p.carrier, p.origin)
    LEFT JOIN cells b ON (b.m, b.carrier, b.origin) = (p.before, p.carrier, p.origin)
)
SELECT m AS flight_month, carrier, CAST(sum(n) AS BIGINT) AS n_flights, CAST(sum(n_before) AS BIGINT) AS n_flights_before,
       sum((s1 - s0) * (c0 + c1 - r0 - r1) / 2) AS mix_effect, sum((c1 - c0) * (s0 + s1) / 2) AS rate_effect, any_value(r1 - r0) AS total_change
FROM pairs GROUP BY m, carrier
"""

DELAY_RATE_RESTATEMENTS_SQL = f"""
WITH {_KEYED},
files AS (SELECT source_file, CAST(row_number() OVER (ORDER BY min(received_at), source_file) AS INTEGER) AS load_order FROM raw_flights GROUP BY source_file),
delivered AS (SELECT *, strftime(flight_date, '%Y-%m') AS flight_month FROM keyed JOIN files USING (source_file)),
known AS (
  SELECT f.source_file, f.load_order, d.* EXCLUDE (source_file, load_order)
  FROM (SELECT DISTINCT source_file, load_order, flight_month FROM delivered) f
    JOIN delivered d ON d.flight_month = f.flight_month AND d.load_order <= f.load_order
  QUALIFY row_number() OVER (PARTITION BY f.load_order, flight_date, carrier, flight_num, origin, crs_dep_hhmm ORDER BY {_NEWEST}) = 1
),
rates AS (
  SELECT source_file, flight_month, load_order, count(*) AS n_flights, count(*) FILTER (cancelled = 0 AND arr_del15 = 1) AS n_late,
         n_late * 100.0 / nullif(n_flights - count(*) FILTER (cancelled = 1), 0) AS late_rate
  FROM known GROUP BY source_file, flight_month, load_order
)
SELECT *, first_value(late_rate) OVER (PARTITION BY flight_month ORDER BY load_order) AS first_rate, late_rate - first_rate AS change FROM rates
"""
