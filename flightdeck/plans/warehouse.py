"""Cleaning, airport and warehouse jobs over a folder of export tables.

Jobs that must persist their result (the cleaned table, the quarantine
table, the US airport table, the current legs and the warehouse) publish it as
the new version of a stored table, one for each ``data_dir``, and return what
they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.operators import airports as A
from flightdeck.operators import quality as Q
from flightdeck.operators import warehouse as W
from flightdeck.operators.cleaning import clean_flights, split_readable
from flightdeck.operators.revisions import current_legs, merge_revisions
from flightdeck.plans.sql_common import (
    SQL_FLIGHTS_CTE,
    SQL_US_LOOKUP_CTE,
    sql_clock_text,
    sql_hhmm_valid,
)
from flightdeck.sources import align_layouts, read_airport_lookup, read_raw_flights, read_table
from flightdeck.sources.published import Part, PublishedTable
from flightdeck.sources.warehouse import open_warehouse, write_warehouse

log = logging.getLogger(__name__)


def align_monthly_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_flights(spark, data_dir)


def clean_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean both export layouts into one flight table, which replaces the stored
    one, and return the written rows."""
    return PublishedTable(spark, "cleaned_flights", data_dir).replace(clean_flights(read_raw_flights(spark, data_dir)))


def parse_flight_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.parse_flight_dates(read_raw_flights(spark, data_dir))


def format_clock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.format_clock_times(read_raw_flights(spark, data_dir))


def validate_raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part the raw rows: those the cleaner can read go unchanged to the stored table
    ``readable_flights``, the others with their reasons to ``quarantine``, which is
    returned."""
    good, bad = split_readable(read_raw_flights(spark, data_dir))
    PublishedTable(spark, "readable_flights", data_dir).replace(good)
    return PublishedTable(spark, "quarantine", data_dir).replace(bad)


def late_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.late_delivery_audit(read_raw_flights(spark, data_dir))


def repeated_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {t: read_table(spark, data_dir, t) for t in ("ontime_monthly", "ontime_legacy")}
    return Q.repeated_row_audit(tables)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dataset_profile(read_raw_flights(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_flights(spark, data_dir)
    return Q.check_constraints(raw, W.flight_fact(W.warehouse_rows(raw)), read_airport_lookup(spark, data_dir))


def preview_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = W.warehouse_rows(read_raw_flights(spark, data_dir))
    cols = ["flight_date", "fl_unique_num", "crs_dep_time", "origin", "dest", "arr_delay"]
    return Q.preview(rows.select(*cols), cols, 3)


def modelling_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.modelling_extract(read_raw_flights(spark, data_dir), read_airport_lookup(spark, data_dir))


def airline_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.airline_dim(W.warehouse_rows(read_raw_flights(spark, data_dir)))


def airport_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.airport_dim(read_raw_flights(spark, data_dir), read_airport_lookup(spark, data_dir))


def unmatched_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.unmatched_airports(read_raw_flights(spark, data_dir), read_airport_lookup(spark, data_dir))


def flight_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.flight_fact(W.warehouse_rows(read_raw_flights(spark, data_dir)))


def delay_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.delay_fact(W.warehouse_rows(read_raw_flights(spark, data_dir)))


def cancellation_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.cancellation_fact(W.warehouse_rows(read_raw_flights(spark, data_dir)))


def load_flight_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the five warehouse tables, replacing the stored ones at once,
    list the flight airports that the lookup lacks in a table beside them, and report
    each written table's row count read back."""
    raw = read_raw_flights(spark, data_dir)
    lookup = read_airport_lookup(spark, data_dir)
    table = PublishedTable(spark, "warehouse", data_dir)
    target = table.new_folder()
    written = write_warehouse(W.build_warehouse(raw, lookup), target)
    stored = open_warehouse(spark, target)
    unmatched = f"{target}/unmatched_airport"
    stored["airport"].filter(F.col("city").isNull()).select("iata_code").write.parquet(unmatched)
    if missing := spark.read.schema("iata_code string").parquet(unmatched).count():
        log.warning("%d airports without a US lookup row, listed in %s", missing, unmatched)
    table.publish({name: Part(path) for name, path in written.items()})
    return Q.table_counts({name: stored[name] for name in ("airline", "airport", "flight", "delay", "cancellation")})


def upsert_flight_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both export tables, one delivery set after the other, into the stored
    table of current legs and return it."""
    table = PublishedTable(spark, "current_legs", data_dir)
    for name in ("ontime_legacy", "ontime_monthly"):
        current = table.read() if table.parts() else None
        table.replace(merge_revisions(current, align_layouts([read_table(spark, data_dir, name)])))
    return current_legs(table.read())


def filter_us_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.filter_us_airports(read_airport_lookup(spark, data_dir))


def prepare_us_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored US airport table and return it; log the lookup row counts
    before and after the US filter."""
    lookup = read_airport_lookup(spark, data_dir)
    written = PublishedTable(spark, "us_airports", data_dir).replace(A.us_airport_table(lookup))
    counts = Q.table_counts({"lookup": lookup, "us_airports": written}).collect()
    log.info("airport lookup rows before and after the US filter: %s", {r.table_name: r.n_rows for r in counts})
    return written


def parse_airport_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.parse_airport_lookup(read_airport_lookup(spark, data_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

_W = f"WITH {SQL_FLIGHTS_CTE}\n"

ALIGN_MONTHLY_LAYOUTS_SQL = """
SELECT FL_DATE, OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, ORIGIN_CITY_NAME, ORIGIN_STATE_ABR, DEST,
       DEST_CITY_NAME, DEST_STATE_ABR, CAST(CRS_DEP_TIME AS DOUBLE) AS CRS_DEP_TIME, DEP_TIME, DEP_DELAY_NEW,
       DEP_DEL15, CAST(CRS_ARR_TIME AS DOUBLE) AS CRS_ARR_TIME, ARR_TIME, ARR_DELAY_NEW, ARR_DEL15, CANCELLED,
       CRS_ELAPSED_TIME, ACTUAL_ELAPSED_TIME, AIR_TIME, FLIGHTS, DISTANCE, DISTANCE_GROUP, CARRIER_DELAY,
       WEATHER_DELAY, NAS_DELAY, SECURITY_DELAY, LATE_AIRCRAFT_DELAY, FIRST_DEP_TIME, TOTAL_ADD_GTIME,
       LONGEST_ADD_GTIME, source_file, received_at
FROM (SELECT * FROM ontime_monthly UNION ALL BY NAME SELECT * FROM ontime_legacy)
"""


def _z(c: str) -> str:
    return f"CAST(coalesce({c}, 0) AS DOUBLE)"


def _flag(c: str) -> str:
    return f"CAST(coalesce({c}, 0) AS INTEGER)"


_CLEAN_SELECT = f"""fl_code AS FL_CODE, flight_date AS FL_DATE, coalesce(ORIGIN, '0') AS ORIGIN,
       coalesce(DEST, '0') AS DEST,
       {sql_clock_text('coalesce(CRS_DEP_TIME, 0)')} AS CRS_DEP_TIME,
       {sql_clock_text('coalesce(DEP_TIME, 0)')} AS DEP_TIME,
       {_z('DEP_DELAY_NEW')} AS DEP_DELAY_NEW, {_flag('DEP_DEL15')} AS DEP_DEL15,
       {sql_clock_text('coalesce(CRS_ARR_TIME, 0)')} AS CRS_ARR_TIME,
       {sql_clock_text('coalesce(ARR_TIME, 0)')} AS ARR_TIME,
       {_z('ARR_DELAY_NEW')} AS ARR_DELAY_NEW, {_flag('ARR_DEL15')} AS ARR_DEL15,
       {_flag('CANCELLED')} AS CANCELLED, {_z('AIR_TIME')} AS AIR_TIME, {_z('FLIGHTS')} AS FLIGHTS,
       {_z('DISTANCE')} AS DISTANCE, {_z('CARRIER_DELAY')} AS CARRIER_DELAY,
       {_z('WEATHER_DELAY')} AS WEATHER_DELAY, {_z('NAS_DELAY')} AS NAS_DELAY,
       {_z('SECURITY_DELAY')} AS SECURITY_DELAY, {_z('LATE_AIRCRAFT_DELAY')} AS LATE_AIRCRAFT_DELAY,
       {_z('TOTAL_ADD_GTIME')} AS TOTAL_ADD_GTIME"""

CLEAN_MONTHLY_FILES_SQL = _W + f"SELECT {_CLEAN_SELECT} FROM flights"

PARSE_FLIGHT_DATES_SQL = _W + """
SELECT FL_DATE AS fl_date_text, any_value(flight_date) AS flight_date, count(*) AS n_rows
FROM flights GROUP BY FL_DATE
"""

FORMAT_CLOCK_TIMES_SQL = _W + f"""
, long AS (
  SELECT 'CRS_DEP_TIME' AS clock_column, CAST(CRS_DEP_TIME AS DOUBLE) AS raw_value FROM flights
  UNION ALL SELECT 'DEP_TIME', CAST(DEP_TIME AS DOUBLE) FROM flights
  UNION ALL SELECT 'CRS_ARR_TIME', CAST(CRS_ARR_TIME AS DOUBLE) FROM flights
  UNION ALL SELECT 'ARR_TIME', CAST(ARR_TIME AS DOUBLE) FROM flights
)
SELECT clock_column, raw_value, {sql_clock_text('raw_value')} AS clock_text, count(*) AS n_rows
FROM long WHERE raw_value IS NOT NULL GROUP BY clock_column, raw_value
"""


def _bad_clock_sql() -> str:
    parts = [f"({c} IS NOT NULL AND NOT {sql_hhmm_valid(c)})" for c in ("CRS_DEP_TIME", "DEP_TIME", "CRS_ARR_TIME", "ARR_TIME")]
    return " OR ".join(parts)


VALIDATE_RAW_FLIGHTS_SQL = _W + f"""
SELECT source_file, received_at, FL_DATE, OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST,
       CAST(CRS_DEP_TIME AS DOUBLE) AS CRS_DEP_TIME, reasons
FROM (
  SELECT *, list_filter([
      CASE WHEN {_bad_clock_sql()} THEN 'bad_clock' END,
      CASE WHEN flight_date IS NULL THEN 'bad_date' END,
      CASE WHEN OP_UNIQUE_CARRIER IS NULL OR OP_UNIQUE_CARRIER = '' THEN 'no_carrier' END,
      CASE WHEN OP_CARRIER_FL_NUM IS NULL THEN 'no_flight_number' END], lambda x: x IS NOT NULL) AS reasons
  FROM flights
) WHERE len(reasons) > 0
"""

LATE_DELIVERY_AUDIT_SQL = _W + """
SELECT source_file, file_month, flight_month, n_rows,
       CASE WHEN flight_month IS NOT NULL THEN months_late > 0 END AS is_late,
       CAST(months_late AS INTEGER) AS months_late
FROM (
  SELECT source_file, replace(substring(source_file, 1, 7), '_', '-') AS file_month, flight_month, n_rows,
         CASE WHEN flight_month IS NOT NULL THEN
           (CAST(substring(source_file, 1, 4) AS INTEGER) * 12 + CAST(substring(source_file, 6, 2) AS INTEGER))
           - (CAST(substring(flight_month, 1, 4) AS INTEGER) * 12 + CAST(substring(flight_month, 6, 2) AS INTEGER))
         END AS months_late
  FROM (SELECT source_file, strftime(flight_date, '%Y-%m') AS flight_month, count(*) AS n_rows
        FROM flights GROUP BY ALL)
)
"""

def _repeated_sql() -> str:
    parts = []
    for t in ("ontime_monthly", "ontime_legacy"):
        parts.append(
            f"""SELECT '{t}' AS table_name, source_file, CAST(sum(copies) AS BIGINT) AS n_rows,
       count(*) AS n_distinct, CAST(sum(copies) - count(*) AS BIGINT) AS n_extra
FROM (SELECT *, count(*) AS copies FROM (SELECT * FROM {t}) GROUP BY ALL)
GROUP BY source_file"""
        )
    return "\nUNION ALL\n".join(parts)


REPEATED_ROW_AUDIT_SQL = _repeated_sql()

DATASET_PROFILE_SQL = _W + """
SELECT count(*) AS total_flights, count(*) FILTER (WHERE is_cancelled = 0) AS operated_flights,
       count(DISTINCT carrier) AS n_carriers, count(DISTINCT ORIGIN) AS n_origins,
       list_sort(list_distinct(list(carrier) FILTER (WHERE carrier IS NOT NULL))) AS carriers
FROM flights
"""

_WAREHOUSE_CTE = f""", cleaned AS (SELECT {_CLEAN_SELECT} FROM flights),
wrows AS (
  SELECT concat_ws('_', coalesce(carrier, 'nan'), coalesce(flight_num, 'nan'),
                   coalesce(strftime(FL_DATE, '%Y-%m-%d'), 'nan')) AS flight_id,
         carrier, flight_num, *
  FROM (SELECT *, nullif(regexp_extract(FL_CODE, '^([A-Z]{{2}})', 1), '') AS carrier,
               nullif(regexp_extract(FL_CODE, '^[A-Z]{{2}}(\\d+)', 1), '') AS flight_num
        FROM cleaned)
)
"""

FLIGHT_FACT_SQL = _W + _WAREHOUSE_CTE + """
SELECT flight_id, FL_DATE AS flight_date, carrier, flight_num, FL_CODE AS fl_unique_num, ORIGIN AS origin,
       DEST AS dest, CRS_DEP_TIME AS crs_dep_time, DEP_TIME AS dep_time, DEP_DELAY_NEW AS dep_delay,
       DEP_DEL15 AS dep_del15, CRS_ARR_TIME AS crs_arr_time, ARR_TIME AS arr_time, ARR_DELAY_NEW AS arr_delay,
       ARR_DEL15 AS arr_del15, AIR_TIME AS air_time, DISTANCE AS distance, FLIGHTS AS flights
FROM wrows
"""

DELAY_FACT_SQL = _W + _WAREHOUSE_CTE + """
SELECT flight_id, CARRIER_DELAY AS carrier_delay, WEATHER_DELAY AS weather_delay, NAS_DELAY AS nas_delay,
       SECURITY_DELAY AS security_delay, LATE_AIRCRAFT_DELAY AS late_aircraft_delay,
       TOTAL_ADD_GTIME AS total_add_gtime
FROM wrows
"""

CANCELLATION_FACT_SQL = _W + _WAREHOUSE_CTE + """
SELECT flight_id, CANCELLED AS cancelled FROM wrows WHERE CANCELLED = 1
"""

AIRLINE_DIM_SQL = _W + """SELECT DISTINCT carrier AS carrier_code FROM flights"""

CHECK_CONSTRAINTS_SQL = _W + _WAREHOUSE_CTE + """
, codes AS (SELECT DISTINCT Code FROM airport_lookup)
SELECT 'pk_flight_key' AS rule,
       CAST((SELECT count(*) FROM wrows) - (SELECT count(*) FROM (SELECT DISTINCT FL_CODE, FL_DATE, CRS_DEP_TIME FROM wrows)) AS BIGINT) AS violations
UNION ALL SELECT 'duplicate_rows',
       CAST((SELECT count(*) FROM raw_flights) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_flights)) AS BIGINT)
UNION ALL SELECT 'null_flight_date', (SELECT count(*) FROM wrows WHERE FL_DATE IS NULL)
UNION ALL SELECT 'null_crs_dep_time', (SELECT count(*) FROM wrows WHERE CRS_DEP_TIME IS NULL)
UNION ALL SELECT 'null_crs_arr_time', (SELECT count(*) FROM wrows WHERE CRS_ARR_TIME IS NULL)
UNION ALL SELECT 'flight_id_too_long', (SELECT count(*) FROM wrows WHERE length(flight_id) > 10)
UNION ALL SELECT 'origin_not_in_lookup', (SELECT count(*) FROM wrows WHERE ORIGIN NOT IN (SELECT Code FROM codes))
UNION ALL SELECT 'dest_not_in_lookup', (SELECT count(*) FROM wrows WHERE DEST NOT IN (SELECT Code FROM codes))
"""

PREVIEW_FLIGHTS_SQL = _W + _WAREHOUSE_CTE + """
SELECT FL_DATE AS flight_date, FL_CODE AS fl_unique_num, CRS_DEP_TIME AS crs_dep_time, ORIGIN AS origin,
       DEST AS dest, ARR_DELAY_NEW AS arr_delay
FROM wrows
ORDER BY flight_date ASC NULLS FIRST, fl_unique_num ASC NULLS FIRST, crs_dep_time ASC NULLS FIRST,
         origin ASC NULLS FIRST, dest ASC NULLS FIRST, arr_delay ASC NULLS FIRST
LIMIT 3
"""

def _parsed_lookup_cte(lookup: str) -> str:
    """``parsed``: lookup rows split at the first colon, then the last comma."""
    strip = "'^\\s+|\\s+$', '', 'g'"
    return f"""parsed AS (
  SELECT Code AS iata_code,
         CASE WHEN strpos(place, ',') > 0 THEN regexp_replace(regexp_extract(place, '^(.*),', 1), {strip})
              ELSE regexp_replace(place, {strip}) END AS city,
         CASE WHEN strpos(place, ',') > 0
              THEN regexp_replace(regexp_extract(place, '([^,]*)$', 1), {strip}) END AS state,
         CASE WHEN strpos(Description, ':') > 0 THEN Description[strpos(Description, ':') + 1:] END AS airport_name
  FROM (SELECT Code, Description, split_part(Description, ':', 1) AS place FROM {lookup})
)"""


_US_ATTR_CTE = f", {SQL_US_LOOKUP_CTE}, {_parsed_lookup_cte('us_lookup')}\n"

MODELLING_EXTRACT_SQL = _W + _US_ATTR_CTE + f"""
SELECT flight_date, ORIGIN AS origin, DEST AS dest, DISTANCE AS distance,
       {sql_clock_text('CRS_DEP_TIME')} AS crs_dep_time, carrier,
       CAST(DEP_DEL15 AS INTEGER) AS dep_del15, CAST(ARR_DEL15 AS INTEGER) AS arr_del15,
       p.state AS origin_state
FROM flights f LEFT JOIN parsed p ON f.ORIGIN = p.iata_code
WHERE ARR_DEL15 IS NOT NULL
"""

AIRPORT_DIM_SQL = _W + _US_ATTR_CTE + """
, codes AS (SELECT ORIGIN AS iata_code FROM flights UNION SELECT DEST FROM flights)
SELECT c.iata_code, p.city, p.state, p.airport_name FROM codes c LEFT JOIN parsed p USING (iata_code)
"""

UNMATCHED_AIRPORTS_SQL = _W + f", {SQL_US_LOOKUP_CTE}" + """
, uses AS (SELECT ORIGIN AS iata_code FROM flights UNION ALL SELECT DEST FROM flights)
SELECT iata_code, count(*) AS n_flights FROM uses
WHERE iata_code IS NOT NULL AND iata_code NOT IN (SELECT Code FROM us_lookup)
GROUP BY iata_code
"""

FILTER_US_AIRPORTS_SQL = f"WITH {SQL_US_LOOKUP_CTE} SELECT Code, Description FROM us_lookup"

PREPARE_US_AIRPORTS_SQL = f"""WITH {SQL_US_LOOKUP_CTE}
SELECT Code AS airport_id, split_part(place, ', ', 1) AS city,
       CASE WHEN strpos(place, ', ') > 0 THEN place[strpos(place, ', ') + 2:] END AS state
FROM (SELECT Code, CASE WHEN strpos(Description, ': ') > 0 THEN Description[:strpos(Description, ': ') - 1]
                        ELSE Description END AS place FROM us_lookup)
"""

PARSE_AIRPORT_LOOKUP_SQL = f"WITH {_parsed_lookup_cte('airport_lookup')} SELECT * FROM parsed"

LOAD_FLIGHT_WAREHOUSE_SQL = _W + _WAREHOUSE_CTE + """
SELECT 'airline' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT carrier FROM wrows)) AS n_rows
UNION ALL SELECT 'airport', (SELECT count(*) FROM (SELECT ORIGIN FROM flights UNION SELECT DEST FROM flights))
UNION ALL SELECT 'flight', (SELECT count(*) FROM wrows)
UNION ALL SELECT 'delay', (SELECT count(*) FROM wrows)
UNION ALL SELECT 'cancellation', (SELECT count(*) FROM wrows WHERE CANCELLED = 1)
"""

UPSERT_FLIGHT_REVISIONS_SQL = _W + """
, v AS (
  SELECT flight_date, OP_UNIQUE_CARRIER AS carrier, OP_CARRIER_FL_NUM AS flight_num, ORIGIN AS origin,
         CAST(trunc(CRS_DEP_TIME) AS INTEGER) AS crs_dep_hhmm, DEST AS dest, DEP_DELAY_NEW AS dep_delay,
         CAST(DEP_DEL15 AS INTEGER) AS dep_del15, ARR_DELAY_NEW AS arr_delay, CAST(ARR_DEL15 AS INTEGER) AS arr_del15,
         CAST(CANCELLED AS INTEGER) AS cancelled, source_file, received_at
  FROM flights
  WHERE flight_date IS NOT NULL AND OP_UNIQUE_CARRIER IS NOT NULL AND OP_CARRIER_FL_NUM IS NOT NULL
    AND ORIGIN IS NOT NULL AND CRS_DEP_TIME IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER w AS rn,
         count(DISTINCT received_at) OVER (PARTITION BY flight_date, carrier, flight_num, origin, crs_dep_hhmm) AS n_versions
  FROM v
  WINDOW w AS (PARTITION BY flight_date, carrier, flight_num, origin, crs_dep_hhmm
               ORDER BY received_at DESC, arr_delay DESC NULLS LAST, coalesce(dep_delay, -1) DESC,
                        coalesce(cancelled, -1) DESC, coalesce(arr_del15, -1) DESC, coalesce(dep_del15, -1) DESC,
                        coalesce(dest, '') DESC, coalesce(source_file, '') DESC)
)
SELECT flight_date, carrier, flight_num, origin, crs_dep_hhmm, dest, dep_delay, dep_del15, arr_delay, arr_del15,
       cancelled, source_file, received_at, n_versions
FROM r WHERE rn = 1
"""
