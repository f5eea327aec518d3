"""Shared DuckDB SQL fragments for the reference queries that test the jobs.

The reference queries restate each job's result in plain SQL over the same
Parquet tables (registered as views under their table names), so a test can
compare the Spark job with an independent engine.
"""

# Date parsing for both FL_DATE layouts; anything else is NULL.
SQL_FLIGHT_DATE = r"""CASE
    WHEN regexp_matches(FL_DATE, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AP]M$')
        THEN CAST(try_strptime(FL_DATE, '%m/%d/%Y %I:%M:%S %p') AS DATE)
    WHEN regexp_matches(FL_DATE, '^\d{4}-\d{2}-\d{2}$')
        THEN CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE)
  END"""


def sql_hhmm_whole(col: str) -> str:
    """HHMM with the fraction dropped and 2400 read as 0."""
    v = f"CAST(trunc(CAST({col} AS DOUBLE)) AS BIGINT)"
    return f"(CASE WHEN {v} = 2400 THEN 0 ELSE {v} END)"


def sql_hhmm_valid(col: str) -> str:
    v = sql_hhmm_whole(col)
    return f"({v} >= 0 AND {v} // 100 <= 23 AND {v} % 100 <= 59)"


def sql_clock_text(col: str) -> str:
    v = sql_hhmm_whole(col)
    return f"(CASE WHEN {sql_hhmm_valid(col)} THEN printf('%02d:%02d:00', {v} // 100, {v} % 100) END)"


def sql_dep_hour(col: str) -> str:
    v = sql_hhmm_whole(col)
    return f"(CASE WHEN {sql_hhmm_valid(col)} THEN CAST({v} // 100 AS INTEGER) END)"


# Both export layouts appended by column name, with the derived keys every
# report uses.
SQL_FLIGHTS_CTE = f"""raw_flights AS (
  SELECT * FROM ontime_monthly
  UNION ALL BY NAME
  SELECT * FROM ontime_legacy
),
flights AS (
  SELECT *,
    month(flight_date) AS month,
    substring(fl_code, 1, 2) AS airline_code,
    nullif(regexp_extract(fl_code, '^([A-Z]{{2}})', 1), '') AS carrier,
    nullif(regexp_extract(fl_code, '^[A-Z]{{2}}(\\d+)', 1), '') AS flight_num,
    CAST(coalesce(CANCELLED, 0) AS INTEGER) AS is_cancelled
  FROM (
    SELECT *,
      {SQL_FLIGHT_DATE} AS flight_date,
      coalesce(OP_UNIQUE_CARRIER, '0') || coalesce(CAST(OP_CARRIER_FL_NUM AS VARCHAR), '0') AS fl_code
    FROM raw_flights
  )
)"""

# Month abbreviations, January first, as a DuckDB list literal.
SQL_MONTH_LABELS = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"

US_STATES_SQL_LIST = (
    "'AL','AK','AZ','AR','CA','CO','CT','DE','DC','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA',"
    "'ME','MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR',"
    "'PA','RI','SC','SD','TN','TX','UT','VT','VA','WA','WV','WI','WY'"
)

# US airport lookup rows: two characters after the first ', ' name a state or DC.
SQL_US_LOOKUP_CTE = f"""us_lookup AS (
  SELECT * FROM airport_lookup
  WHERE strpos(Description, ', ') > 0
    AND substring(Description, strpos(Description, ', ') + 2, 2) IN ({US_STATES_SQL_LIST})
)"""


def sql_round_even(expr: str, digits: int) -> str:
    scale = 10**digits
    return f"(round_even(CAST({expr} AS DOUBLE) * {scale}.0, 0) / {scale}.0)"
