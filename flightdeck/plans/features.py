"""Feature, encoding, sampling and splitting jobs over the export tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.operators import encoding as C
from flightdeck.operators import features as X
from flightdeck.operators import sampling as S
from flightdeck.plans.sql_common import SQL_FLIGHTS_CTE, SQL_MONTH_LABELS, sql_clock_text, sql_dep_hour, sql_hhmm_valid, sql_round_even
from flightdeck.sources import read_airport_lookup, read_raw_flights


def modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.modelling_rows(read_raw_flights(spark, data_dir), read_airport_lookup(spark, data_dir))


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.engineer_features(modelling_rows(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.calendar_features(read_raw_flights(spark, data_dir))


def departure_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.departure_hour_features(read_raw_flights(spark, data_dir))


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_rows(spark, data_dir)


def label_encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.label_codes(feature_rows(spark, data_dir), X.LABEL_ENCODED)


def target_encoding_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.target_encoding_table(feature_rows(spark, data_dir), X.TARGET_ENCODED)


def ordered_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the seed-42 split with the ordered target statistic of
    each raw categorical key, as the categorical boosting model consumes it."""
    rows = S.stratified_split(modelling_rows(spark, data_dir).select(*X.EXTRACT_COLUMNS), "arr_del15", 0.2, 42)
    train = X.engineer_features(rows.filter(F.col("split") == "train").drop("split"))
    keys = train.select(*X.CATEGORICAL_KEYS, "arr_del15")
    return C.ordered_target_encode(keys, X.CATEGORICAL_KEYS, "arr_del15", seed=42, smoothing=20.0)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.class_balance(modelling_rows(spark, data_dir), "arr_del15")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.class_weights(modelling_rows(spark, data_dir), "arr_del15")


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = modelling_rows(spark, data_dir).select(*X.EXTRACT_COLUMNS)
    return S.sample_rows(rows, fraction=0.2, seed=0)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = modelling_rows(spark, data_dir).select(*X.EXTRACT_COLUMNS)
    return S.stratified_split(rows, "arr_del15", test_size=0.2, seed=42)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = modelling_rows(spark, data_dir).select(*X.EXTRACT_COLUMNS)
    return S.stratified_folds(rows, "arr_del15", k=5, seed=42)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

_HOLIDAYS = [(1, 1), (1, 15), (2, 19), (5, 27), (7, 4), (9, 2), (11, 11), (11, 28), (12, 25), (12, 31)]


def _near_holiday_sql(d: str) -> str:
    parts = [f"abs(date_diff('day', make_date(year({d}), {m}, {day}), {d})) <= 2" for m, day in _HOLIDAYS]
    return f"CASE WHEN {d} IS NOT NULL AND ({' OR '.join(parts)}) THEN 1 ELSE 0 END"


def _calendar_sql(d: str) -> str:
    dow = f"(isodow({d}) - 1)"
    return f"""month({d}) AS month, CAST({dow} AS INTEGER) AS day_of_week,
       CASE WHEN {dow} >= 5 THEN 1 ELSE 0 END AS is_weekend,
       {_near_holiday_sql(d)} AS near_holiday,
       CASE WHEN month({d}) IN (6, 7, 8, 12) THEN 1 ELSE 0 END AS is_peak,
       sin(2 * pi() * month({d}) / 12) AS month_sin, cos(2 * pi() * month({d}) / 12) AS month_cos,
       sin(2 * pi() * {dow} / 7) AS dow_sin, cos(2 * pi() * {dow} / 7) AS dow_cos"""


CALENDAR_FEATURES_SQL = f"""WITH {SQL_FLIGHTS_CTE},
days AS (SELECT flight_date, count(*) AS n_rows FROM flights WHERE flight_date IS NOT NULL GROUP BY flight_date),
feat AS (SELECT flight_date, n_rows, {_calendar_sql('flight_date')} FROM days)
SELECT flight_date, month, day_of_week, is_weekend,
       CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month IN (3, 4, 5) THEN 'Spring'
            WHEN month IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
       {SQL_MONTH_LABELS}[month] AS month_label, near_holiday, is_peak, month_sin, month_cos, dow_sin, dow_cos, n_rows
FROM feat"""


def _hour_sql(h: str) -> str:
    return f"""CASE WHEN {h} BETWEEN 0 AND 5 THEN 0 WHEN {h} BETWEEN 6 AND 11 THEN 1 WHEN {h} BETWEEN 12 AND 16 THEN 2
            WHEN {h} BETWEEN 17 AND 20 THEN 3 WHEN {h} BETWEEN 21 AND 23 THEN 4 ELSE 2 END AS dep_period,
       CASE WHEN {h} IS NOT NULL AND {h} < 6 THEN 1 ELSE 0 END AS is_early_morning,
       sin(2 * pi() * {h} / 24) AS hour_sin, cos(2 * pi() * {h} / 24) AS hour_cos"""


DEPARTURE_HOUR_FEATURES_SQL = f"""WITH {SQL_FLIGHTS_CTE},
v AS (SELECT CAST(trunc(CRS_DEP_TIME) AS INTEGER) AS crs_dep_hhmm, count(*) AS n_rows FROM flights GROUP BY 1),
h AS (SELECT crs_dep_hhmm, n_rows, {sql_dep_hour('crs_dep_hhmm')} AS dep_hour FROM v)
SELECT crs_dep_hhmm, dep_hour, {_hour_sql('dep_hour')}, n_rows FROM h"""

_MODEL_ROWS_CTE = f"""{SQL_FLIGHTS_CTE},
us_lookup AS (
  SELECT * FROM airport_lookup WHERE strpos(Description, ', ') > 0
    AND substring(Description, strpos(Description, ', ') + 2, 2) IN (
      'AL','AK','AZ','AR','CA','CO','CT','DE','DC','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA',
      'ME','MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR',
      'PA','RI','SC','SD','TN','TX','UT','VT','VA','WA','WV','WI','WY')
),
states AS (
  SELECT Code, CASE WHEN strpos(place, ',') > 0
                    THEN regexp_replace(regexp_extract(place, '([^,]*)$', 1), '^\\s+|\\s+$', '', 'g') END AS origin_state
  FROM (SELECT Code, split_part(Description, ':', 1) AS place FROM us_lookup)
),
mrows AS (
  SELECT f.flight_date, f.ORIGIN AS origin, f.DEST AS dest, f.DISTANCE AS distance,
         {sql_clock_text('f.CRS_DEP_TIME')} AS crs_dep_time, f.OP_UNIQUE_CARRIER AS carrier,
         CAST(f.DEP_DEL15 AS INTEGER) AS dep_del15, CAST(f.ARR_DEL15 AS INTEGER) AS arr_del15,
         {sql_dep_hour('f.CRS_DEP_TIME')} AS dep_hour, s.origin_state
  FROM flights f LEFT JOIN states s ON f.ORIGIN = s.Code
  WHERE f.ARR_DEL15 IS NOT NULL AND f.flight_date IS NOT NULL AND coalesce({sql_hhmm_valid('f.CRS_DEP_TIME')}, false)
    AND regexp_matches(f.OP_UNIQUE_CARRIER, '^[A-Z]{{2}}$')
),
feat AS (
  SELECT carrier, origin, dest, {_calendar_sql('flight_date')}, dep_hour, {_hour_sql('dep_hour')},
         ln(1 + distance) AS log_distance, origin || '_' || dest AS route, carrier || '_' || origin AS carrier_origin,
         coalesce(origin_state, 'UNKNOWN') AS origin_state, arr_del15
  FROM mrows
),
feat2 AS (
  SELECT *, carrier || '_' || CAST(month AS VARCHAR) AS carrier_month,
         route || '_' || CAST(dep_period AS VARCHAR) AS route_dep_period
  FROM feat
)"""

ENGINEER_FEATURES_SQL = f"""WITH {_MODEL_ROWS_CTE}
SELECT carrier, origin, dest, month, day_of_week, is_weekend, dep_hour, dep_period, log_distance, hour_sin, hour_cos,
       month_sin, month_cos, dow_sin, dow_cos, near_holiday, is_peak, is_early_morning, route, carrier_origin,
       carrier_month, route_dep_period, origin_state, arr_del15
FROM feat2"""

_LABEL_COLS = ["dest", "origin_state", "carrier", "route", "carrier_origin", "carrier_month", "route_dep_period"]

LABEL_ENCODE_CATEGORICALS_SQL = f"""WITH {_MODEL_ROWS_CTE},
vals AS ({' UNION '.join(f"SELECT '{c}' AS column_name, coalesce({c}, 'UNKNOWN') AS value FROM feat2" for c in _LABEL_COLS)})
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "binary") - 1 AS INTEGER) AS code
FROM vals"""

_TE = {"dest": 20, "carrier": 20, "route": 50, "carrier_origin": 50, "carrier_month": 30, "route_dep_period": 80}

TARGET_ENCODING_TABLE_SQL = f"""WITH {_MODEL_ROWS_CTE},
st AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, {m} AS smoothing, coalesce({c}, 'UNKNOWN') AS value, arr_del15 FROM feat2" for c, m in _TE.items())}),
per AS (SELECT column_name, value, any_value(smoothing) AS smoothing, count(*) AS n_rows,
               CAST(sum(arr_del15) AS BIGINT) AS n_delayed FROM st GROUP BY column_name, value),
g AS (SELECT *, sum(n_delayed) OVER (PARTITION BY column_name) / sum(n_rows) OVER (PARTITION BY column_name) AS global_rate
      FROM per)
SELECT column_name, value, n_rows, n_delayed, CAST(smoothing AS INTEGER) AS smoothing, global_rate,
       (n_delayed + smoothing * global_rate) / (n_rows + smoothing) AS delay_rate
FROM g"""

CLASS_BALANCE_SQL = f"""WITH {_MODEL_ROWS_CTE}
SELECT arr_del15 AS label, count(*) AS n_rows, {sql_round_even('count(*) / sum(count(*)) OVER ()', 3)} AS share
FROM mrows GROUP BY arr_del15"""

CLASS_WEIGHTS_SQL = f"""WITH {_MODEL_ROWS_CTE},
c AS (SELECT arr_del15 AS label, count(*) AS n_rows FROM mrows GROUP BY arr_del15)
SELECT label, n_rows, sum(n_rows) OVER () / (2.0 * n_rows) AS balanced_weight,
       CASE WHEN label = 1 THEN (sum(n_rows) FILTER (WHERE label = 0) OVER ()) / (sum(n_rows) FILTER (WHERE label = 1) OVER ())
            ELSE 1.0 END AS scale_weight
FROM c"""
