"""Report jobs over a folder of export tables.

Each job reads ``ontime_monthly`` and ``ontime_legacy`` (and the airport lookup
where it needs states) from ``data_dir`` and returns the report DataFrame.
The ``*_SQL`` constants restate each report in DuckDB SQL over the same
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.operators import approx as A
from flightdeck.operators import reports as R
from flightdeck.plans.sql_common import (
    SQL_FLIGHTS_CTE,
    SQL_MONTH_LABELS,
    SQL_US_LOOKUP_CTE,
    sql_dep_hour,
    sql_round_even,
)
from flightdeck.sources import read_airport_lookup, read_raw_flights


def monthly_departure_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_departure_delays(read_raw_flights(spark, data_dir))


def seasonal_departure_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.seasonal_departure_delays(read_raw_flights(spark, data_dir))


def regional_departure_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.regional_departure_delays(read_raw_flights(spark, data_dir), read_airport_lookup(spark, data_dir))


def airport_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.airport_delay_stats(read_raw_flights(spark, data_dir))


def airline_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.airline_delay_stats(read_raw_flights(spark, data_dir))


def rank_airports_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rank_airports_by_delay(read_raw_flights(spark, data_dir))


def rank_airlines_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rank_airlines_by_delay(read_raw_flights(spark, data_dir))


def busiest_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.busiest_airport(read_raw_flights(spark, data_dir))


def airlines_at_busiest_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.airlines_at_busiest_airport(read_raw_flights(spark, data_dir))


def busiest_airport_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.busiest_airport_summary(read_raw_flights(spark, data_dir))


def monthly_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_arrival_delays(read_raw_flights(spark, data_dir))


def hourly_delay_ripple(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hourly_delay_ripple(read_raw_flights(spark, data_dir))


def airline_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.airline_performance(read_raw_flights(spark, data_dir))


def delay_causes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.delay_causes_by_month(read_raw_flights(spark, data_dir))


def worst_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.worst_airports(read_raw_flights(spark, data_dir))


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cancellation_rates(read_raw_flights(spark, data_dir))


def delay_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.delay_correlations(read_raw_flights(spark, data_dir))


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.carrier_scorecard(read_raw_flights(spark, data_dir))


def monthly_delay_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_delay_dashboard(read_raw_flights(spark, data_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

_W = f"WITH {SQL_FLIGHTS_CTE}\n"

MONTHLY_DEPARTURE_DELAYS_SQL = _W + """
SELECT month, count(*) AS total, CAST(sum(coalesce(DEP_DEL15, 0)) AS BIGINT) AS delayed,
       CAST(sum(coalesce(DEP_DEL15, 0)) AS BIGINT) / count(*) * 100.0 AS delay_rate
FROM flights WHERE month IS NOT NULL GROUP BY month
"""

SEASONAL_DEPARTURE_DELAYS_SQL = _W + """
SELECT season, count(*) AS total, CAST(sum(coalesce(DEP_DEL15, 0)) AS BIGINT) AS delayed,
       CAST(sum(coalesce(DEP_DEL15, 0)) AS BIGINT) / count(*) * 100.0 AS delay_rate
FROM (SELECT *, CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month IN (3, 4, 5) THEN 'Spring'
                     WHEN month IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
      FROM flights WHERE month IS NOT NULL)
GROUP BY season
"""

_REGION_CASE = """CASE
  WHEN state IN ('CT','ME','MA','NH','RI','VT','NJ','NY','PA') THEN 'Northeast'
  WHEN state IN ('IL','IN','MI','OH','WI','IA','KS','MN','MO','NE','ND','SD') THEN 'Midwest'
  WHEN state IN ('DE','FL','GA','MD','NC','SC','VA','DC','WV','AL','KY','MS','TN','AR','LA','OK','TX') THEN 'South'
  WHEN state IN ('AZ','CO','ID','MT','NV','NM','UT','WY','AK','CA','HI','OR','WA') THEN 'West'
END"""

REGIONAL_DEPARTURE_DELAYS_SQL = f"""WITH {SQL_FLIGHTS_CTE}, {SQL_US_LOOKUP_CTE},
states AS (
  SELECT Code, CASE WHEN strpos(place, ', ') > 0 THEN place[strpos(place, ', ') + 2:] END AS state
  FROM (SELECT Code, CASE WHEN strpos(Description, ': ') > 0
                          THEN Description[:strpos(Description, ': ') - 1] ELSE Description END AS place
        FROM us_lookup)
),
regions AS (SELECT Code, {_REGION_CASE} AS region FROM states)
SELECT region, total, delayed, {sql_round_even('delayed / total * 100.0', 2)} AS delay_rate
FROM (
  SELECT r.region, count(*) AS total, CAST(sum(coalesce(f.DEP_DEL15, 0)) AS BIGINT) AS delayed
  FROM flights f JOIN regions r ON f.ORIGIN = r.Code
  WHERE r.region IS NOT NULL
  GROUP BY r.region
)
ORDER BY delayed DESC, region ASC
LIMIT 15
"""


def _stats_sql(key_expr: str, key_name: str, with_max: bool = True) -> str:
    mx = f", {sql_round_even('max(coalesce(DEP_DELAY_NEW, 0))', 2)} AS max_delay" if with_max else ""
    return f"""SELECT {key_expr} AS {key_name}, count(*) AS total_flights,
       {sql_round_even('avg(coalesce(DEP_DELAY_NEW, 0))', 2)} AS avg_delay_minutes,
       {sql_round_even('median(coalesce(DEP_DELAY_NEW, 0))', 2)} AS median_delay{mx}
FROM flights GROUP BY {key_expr}"""


AIRPORT_DELAY_STATS_SQL = _W + _stats_sql("ORIGIN", "origin")
AIRLINE_DELAY_STATS_SQL = _W + _stats_sql("airline_code", "airline_code")


def _rank_sql(key_expr: str, key_name: str) -> str:
    return f"""{_W}, stats AS ({_stats_sql(key_expr, key_name, with_max=False)})
SELECT * FROM (
  SELECT 'top' AS side,
         CAST(row_number() OVER (ORDER BY avg_delay_minutes DESC, {key_name} ASC) AS INTEGER) AS position,
         {key_name}, total_flights, avg_delay_minutes, median_delay FROM stats
) WHERE position <= 10
UNION ALL
SELECT * FROM (
  SELECT 'bottom' AS side,
         CAST(row_number() OVER (ORDER BY avg_delay_minutes ASC, {key_name} ASC) AS INTEGER) AS position,
         {key_name}, total_flights, avg_delay_minutes, median_delay FROM stats
) WHERE position <= 10
"""


RANK_AIRPORTS_BY_DELAY_SQL = _rank_sql("ORIGIN", "origin")
RANK_AIRLINES_BY_DELAY_SQL = _rank_sql("airline_code", "airline_code")

BUSIEST_AIRPORT_SQL = _W + """
SELECT ORIGIN AS origin, count(*) AS total_flights FROM flights
GROUP BY ORIGIN ORDER BY total_flights DESC, origin ASC LIMIT 1
"""

_BUSIEST_CTE = """, busiest AS (
  SELECT ORIGIN FROM flights GROUP BY ORIGIN ORDER BY count(*) DESC, ORIGIN ASC LIMIT 1
),
at_busiest AS (SELECT f.* FROM flights f JOIN busiest b ON f.ORIGIN = b.ORIGIN)
"""

AIRLINES_AT_BUSIEST_AIRPORT_SQL = _W + _BUSIEST_CTE + f"""
SELECT airline_code, total_flights, avg_delay_minutes, median_delay,
       CAST(row_number() OVER (ORDER BY total_flights DESC, airline_code ASC) AS INTEGER) AS volume_rank
FROM (
  SELECT airline_code, count(*) AS total_flights,
         {sql_round_even('avg(coalesce(DEP_DELAY_NEW, 0))', 2)} AS avg_delay_minutes,
         {sql_round_even('median(coalesce(DEP_DELAY_NEW, 0))', 2)} AS median_delay
  FROM at_busiest GROUP BY airline_code
)
"""

BUSIEST_AIRPORT_SUMMARY_SQL = _W + _BUSIEST_CTE + f"""
, per_airline AS (
  SELECT ORIGIN, airline_code, count(*) AS n,
         {sql_round_even('avg(coalesce(DEP_DELAY_NEW, 0))', 2)} AS avg
  FROM at_busiest GROUP BY ORIGIN, airline_code
),
best AS (SELECT airline_code, avg FROM per_airline ORDER BY avg ASC, n DESC, airline_code ASC LIMIT 1),
worst AS (SELECT airline_code, avg FROM per_airline ORDER BY avg DESC, n DESC, airline_code ASC LIMIT 1),
overall AS (
  SELECT ORIGIN AS origin, count(*) AS total_flights, count(DISTINCT airline_code) AS n_airlines,
         {sql_round_even('avg(coalesce(DEP_DELAY_NEW, 0))', 2)} AS avg_delay_minutes
  FROM at_busiest GROUP BY ORIGIN
)
SELECT o.origin, o.total_flights, o.n_airlines, o.avg_delay_minutes,
       b.airline_code AS best_airline, b.avg AS best_avg, w.airline_code AS worst_airline, w.avg AS worst_avg
FROM overall o, best b, worst w
"""

MONTHLY_ARRIVAL_DELAYS_SQL = _W + f"""
SELECT month, {SQL_MONTH_LABELS}[month] AS month_label, delay_rate,
       avg(delay_rate) OVER () AS avg_rate, delay_rate > avg(delay_rate) OVER () AS above_average
FROM (
  SELECT month, avg(coalesce(ARR_DEL15, 0)) * 100.0 AS delay_rate
  FROM flights WHERE is_cancelled = 0 AND month IS NOT NULL GROUP BY month
)
"""

HOURLY_DELAY_RIPPLE_SQL = _W + f"""
SELECT dep_hour, delay_rate, flight_count FROM (
  SELECT {sql_dep_hour('CRS_DEP_TIME')} AS dep_hour, avg(coalesce(ARR_DEL15, 0)) * 100.0 AS delay_rate,
         count(*) AS flight_count
  FROM flights WHERE is_cancelled = 0 AND {sql_dep_hour('CRS_DEP_TIME')} IS NOT NULL
  GROUP BY 1
) WHERE flight_count > 100
"""

AIRLINE_PERFORMANCE_SQL = _W + """
SELECT carrier, delay_rate, flight_count, avg(delay_rate) OVER () AS avg_rate,
       delay_rate > avg(delay_rate) OVER () AS above_average
FROM (
  SELECT carrier, avg(coalesce(ARR_DEL15, 0)) * 100.0 AS delay_rate, count(*) AS flight_count
  FROM flights WHERE is_cancelled = 0 AND carrier IS NOT NULL GROUP BY carrier
) WHERE flight_count > 500
"""

CANCELLATION_RATES_SQL = _W + """
SELECT carrier, cancel_rate, total_flights, avg(cancel_rate) OVER () AS avg_rate,
       cancel_rate > avg(cancel_rate) OVER () AS above_average
FROM (
  SELECT carrier, avg(coalesce(CANCELLED, 0)) * 100.0 AS cancel_rate, count(*) AS total_flights
  FROM flights WHERE carrier IS NOT NULL GROUP BY carrier
) WHERE total_flights > 500
"""

DELAY_CAUSES_BY_MONTH_SQL = _W + f"""
, wide AS (
  SELECT month,
         avg(coalesce(CARRIER_DELAY, 0)) AS c1, avg(coalesce(WEATHER_DELAY, 0)) AS c2,
         avg(coalesce(NAS_DELAY, 0)) AS c3, avg(coalesce(SECURITY_DELAY, 0)) AS c4,
         avg(coalesce(LATE_AIRCRAFT_DELAY, 0)) AS c5
  FROM flights WHERE is_cancelled = 0 AND month IS NOT NULL GROUP BY month
),
long AS (
  SELECT month, 'CARRIER_DELAY' AS cause, 'Carrier' AS cause_label, 1 AS cause_position, c1 AS avg_minutes FROM wide
  UNION ALL SELECT month, 'WEATHER_DELAY', 'Weather', 2, c2 FROM wide
  UNION ALL SELECT month, 'NAS_DELAY', 'NAS (Air Traffic)', 3, c3 FROM wide
  UNION ALL SELECT month, 'SECURITY_DELAY', 'Security', 4, c4 FROM wide
  UNION ALL SELECT month, 'LATE_AIRCRAFT_DELAY', 'Late Aircraft', 5, c5 FROM wide
)
SELECT month, {SQL_MONTH_LABELS}[month] AS month_label, cause, cause_label,
       CAST(cause_position AS INTEGER) AS cause_position, avg_minutes,
       sum(avg_minutes) OVER (PARTITION BY month ORDER BY cause_position
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_minutes
FROM long
"""

WORST_AIRPORTS_SQL = _W + """
SELECT CAST(row_number() OVER (ORDER BY avg_delay DESC, origin ASC) AS INTEGER) AS position,
       origin, avg_delay, flight_count
FROM (
  SELECT ORIGIN AS origin, avg(coalesce(ARR_DELAY_NEW, 0)) AS avg_delay, count(*) AS flight_count
  FROM flights WHERE is_cancelled = 0 GROUP BY ORIGIN
) WHERE flight_count >= 1000
ORDER BY avg_delay DESC, origin ASC LIMIT 15
"""

_CORR_VARS = [
    ("DEP_DELAY_NEW", "Dep Delay"),
    ("ARR_DELAY_NEW", "Arr Delay"),
    ("CARRIER_DELAY", "Carrier"),
    ("WEATHER_DELAY", "Weather"),
    ("NAS_DELAY", "NAS"),
    ("SECURITY_DELAY", "Security"),
    ("LATE_AIRCRAFT_DELAY", "Late Aircraft"),
]


def _correlations_sql() -> str:
    zero = ", ".join(f"coalesce({c}, 0) AS v{i}" for i, (c, _) in enumerate(_CORR_VARS))
    parts = []
    for i, (_, li) in enumerate(_CORR_VARS):
        for j, (_, lj) in enumerate(_CORR_VARS[: i + 1]):
            value = "1.0" if i == j else f"corr(v{i}, v{j})"
            parts.append(
                f"SELECT '{li}' AS row_var, '{lj}' AS col_var, "
                f"CASE WHEN var_pop(v{i}) > 0 AND var_pop(v{j}) > 0 THEN CAST({value} AS DOUBLE) END AS correlation "
                f"FROM ops"
            )
    return _W + f", ops AS (SELECT {zero} FROM flights WHERE is_cancelled = 0)\n" + "\nUNION ALL\n".join(parts)


DELAY_CORRELATIONS_SQL = _correlations_sql()

CARRIER_SCORECARD_SQL = _W + f"""
SELECT carrier, total_flights, cancel_rate, operated_flights, arr_delay_rate, avg_dep_delay,
       CAST(row_number() OVER (ORDER BY arr_delay_rate ASC NULLS LAST, carrier ASC) AS INTEGER) AS arr_rank
FROM (
  SELECT carrier, count(*) AS total_flights, avg(is_cancelled) * 100.0 AS cancel_rate,
         count(*) FILTER (WHERE is_cancelled = 0) AS operated_flights,
         avg(CASE WHEN is_cancelled = 0 THEN coalesce(ARR_DEL15, 0) END) * 100.0 AS arr_delay_rate,
         {sql_round_even('avg(coalesce(DEP_DELAY_NEW, 0))', 2)} AS avg_dep_delay
  FROM flights WHERE carrier IS NOT NULL GROUP BY carrier
) WHERE total_flights > 500
"""

MONTHLY_DELAY_DASHBOARD_SQL = _W + f"""
SELECT month, {SQL_MONTH_LABELS}[month] AS month_label, total_flights, dep_delay_rate, cancel_rate,
       arr_delay_rate,
       CASE greatest(s1, s2, s3, s4, s5)
         WHEN s1 THEN 'CARRIER_DELAY' WHEN s2 THEN 'WEATHER_DELAY' WHEN s3 THEN 'NAS_DELAY'
         WHEN s4 THEN 'SECURITY_DELAY' ELSE 'LATE_AIRCRAFT_DELAY' END AS top_cause,
       greatest(s1, s2, s3, s4, s5) AS top_cause_minutes
FROM (
  SELECT month, count(*) AS total_flights, avg(coalesce(DEP_DEL15, 0)) * 100.0 AS dep_delay_rate,
         avg(is_cancelled) * 100.0 AS cancel_rate,
         avg(CASE WHEN is_cancelled = 0 THEN coalesce(ARR_DEL15, 0) END) * 100.0 AS arr_delay_rate,
         sum(CASE WHEN is_cancelled = 0 THEN coalesce(CARRIER_DELAY, 0) ELSE 0 END) AS s1,
         sum(CASE WHEN is_cancelled = 0 THEN coalesce(WEATHER_DELAY, 0) ELSE 0 END) AS s2,
         sum(CASE WHEN is_cancelled = 0 THEN coalesce(NAS_DELAY, 0) ELSE 0 END) AS s3,
         sum(CASE WHEN is_cancelled = 0 THEN coalesce(SECURITY_DELAY, 0) ELSE 0 END) AS s4,
         sum(CASE WHEN is_cancelled = 0 THEN coalesce(LATE_AIRCRAFT_DELAY, 0) ELSE 0 END) AS s5
  FROM flights WHERE month IS NOT NULL GROUP BY month
)
"""


def route_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.route_delay_ranking(read_raw_flights(spark, data_dir))


def delay_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.delay_by_weekday_hour(read_raw_flights(spark, data_dir))


def carrier_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.carrier_month_trend(read_raw_flights(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_delay_quantiles(read_raw_flights(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_routes(read_raw_flights(spark, data_dir))

ROUTE_DELAY_RANKING_SQL = _W + """
SELECT CAST(row_number() OVER (ORDER BY delay_rate DESC, route ASC) AS INTEGER) AS position, route, flight_count,
       delay_rate, avg_arr_delay
FROM (
  SELECT concat_ws('_', ORIGIN, DEST) AS route, count(*) AS flight_count,
         avg(coalesce(ARR_DEL15, 0)) * 100.0 AS delay_rate, avg(coalesce(ARR_DELAY_NEW, 0)) AS avg_arr_delay
  FROM flights WHERE is_cancelled = 0 GROUP BY 1
) WHERE flight_count >= 100
ORDER BY delay_rate DESC, route ASC LIMIT 20
"""

DELAY_BY_WEEKDAY_HOUR_SQL = _W + f"""
SELECT day_of_week, dep_hour, count(*) AS flight_count, avg(late) * 100.0 AS delay_rate
FROM (SELECT CAST(isodow(flight_date) - 1 AS INTEGER) AS day_of_week, {sql_dep_hour('CRS_DEP_TIME')} AS dep_hour,
             coalesce(ARR_DEL15, 0) AS late
      FROM flights WHERE is_cancelled = 0)
WHERE day_of_week IS NOT NULL AND dep_hour IS NOT NULL
GROUP BY day_of_week, dep_hour
"""

CARRIER_MONTH_TREND_SQL = _W + """
SELECT carrier, flight_month, flight_count, delay_rate,
       lag(delay_rate) OVER (PARTITION BY carrier ORDER BY flight_month) AS prev_rate,
       delay_rate - lag(delay_rate) OVER (PARTITION BY carrier ORDER BY flight_month) AS rate_change
FROM (
  SELECT carrier, strftime(flight_date, '%Y-%m') AS flight_month, count(*) AS flight_count,
         avg(coalesce(ARR_DEL15, 0)) * 100.0 AS delay_rate
  FROM flights WHERE is_cancelled = 0 AND carrier IS NOT NULL AND flight_date IS NOT NULL GROUP BY 1, 2
)
"""


def cause_share_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cause_share_by_carrier(read_raw_flights(spark, data_dir))


CAUSE_SHARE_BY_CARRIER_SQL = _W + """
, wide AS (
  SELECT carrier, count(*) AS delayed_flights,
         sum(coalesce(CARRIER_DELAY, 0)) AS c1, sum(coalesce(WEATHER_DELAY, 0)) AS c2,
         sum(coalesce(NAS_DELAY, 0)) AS c3, sum(coalesce(SECURITY_DELAY, 0)) AS c4,
         sum(coalesce(LATE_AIRCRAFT_DELAY, 0)) AS c5
  FROM flights WHERE is_cancelled = 0 AND carrier IS NOT NULL AND ARR_DEL15 = 1 GROUP BY carrier
),
long AS (
  SELECT carrier, delayed_flights, c1 + c2 + c3 + c4 + c5 AS total,
         'CARRIER_DELAY' AS cause, 'Carrier' AS cause_label, 1 AS cause_position, c1 AS cause_minutes FROM wide
  UNION ALL SELECT carrier, delayed_flights, c1 + c2 + c3 + c4 + c5, 'WEATHER_DELAY', 'Weather', 2, c2 FROM wide
  UNION ALL SELECT carrier, delayed_flights, c1 + c2 + c3 + c4 + c5, 'NAS_DELAY', 'NAS (Air Traffic)', 3, c3 FROM wide
  UNION ALL SELECT carrier, delayed_flights, c1 + c2 + c3 + c4 + c5, 'SECURITY_DELAY', 'Security', 4, c4 FROM wide
  UNION ALL SELECT carrier, delayed_flights, c1 + c2 + c3 + c4 + c5, 'LATE_AIRCRAFT_DELAY', 'Late Aircraft', 5, c5
  FROM wide
)
SELECT carrier, delayed_flights, cause, cause_label, CAST(cause_position AS INTEGER) AS cause_position,
       cause_minutes, CASE WHEN total > 0 THEN cause_minutes / total END AS share
FROM long
"""


def route_dep_period_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.route_dep_period_heatmap(read_raw_flights(spark, data_dir))


ROUTE_DEP_PERIOD_HEATMAP_SQL = _W + f"""
SELECT origin, dest, concat_ws('_', origin, dest) AS route, dep_period, flight_count, delay_rate
FROM (
  SELECT ORIGIN AS origin, DEST AS dest,
         CASE WHEN dep_hour <= 5 THEN 0 WHEN dep_hour <= 11 THEN 1 WHEN dep_hour <= 16 THEN 2
              WHEN dep_hour <= 20 THEN 3 ELSE 4 END AS dep_period,
         count(*) AS flight_count, avg(late) * 100.0 AS delay_rate
  FROM (SELECT ORIGIN, DEST, {sql_dep_hour('CRS_DEP_TIME')} AS dep_hour, coalesce(ARR_DEL15, 0) AS late
        FROM flights WHERE is_cancelled = 0)
  WHERE dep_hour IS NOT NULL
  GROUP BY 1, 2, 3
)
WHERE flight_count >= 50
"""
