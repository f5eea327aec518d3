"""Column expressions shared by the jobs.

Every helper returns a ``Column`` built from Spark's own functions, so the rules
run inside whole-stage code generation and never call back into Python.
"""

from flightdeck.functions.airports import (
    REGION_STATES,
    US_STATE_CODES,
    is_us_description,
    lookup_airport_name,
    lookup_city,
    lookup_state,
    region_of_state,
    us_place_city,
    us_place_state,
)
from flightdeck.functions.clock import (
    clock_text,
    dep_hour_from_hhmm,
    dep_hour_from_text,
    dep_hour_lenient,
    dep_period,
    hhmm_is_valid,
    is_early_morning,
)
from flightdeck.functions.codes import (
    airline_code,
    flight_code,
    flight_id,
    letter_carrier,
    letter_flight_number,
)
from flightdeck.functions.dates import (
    cyclical_cos,
    cyclical_sin,
    day_of_week,
    is_peak_month,
    month_label,
    near_holiday,
    parse_flight_date,
    season,
)
from flightdeck.functions.numeric import flag, round_half_even, zero_if_null

__all__ = [
    "REGION_STATES",
    "US_STATE_CODES",
    "airline_code",
    "clock_text",
    "cyclical_cos",
    "cyclical_sin",
    "day_of_week",
    "dep_hour_from_hhmm",
    "dep_hour_from_text",
    "dep_hour_lenient",
    "dep_period",
    "flag",
    "flight_code",
    "flight_id",
    "hhmm_is_valid",
    "is_early_morning",
    "is_peak_month",
    "is_us_description",
    "letter_carrier",
    "letter_flight_number",
    "lookup_airport_name",
    "lookup_city",
    "lookup_state",
    "month_label",
    "near_holiday",
    "parse_flight_date",
    "region_of_state",
    "round_half_even",
    "season",
    "us_place_city",
    "us_place_state",
    "zero_if_null",
]
