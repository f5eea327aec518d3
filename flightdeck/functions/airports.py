"""Airport lookup text: US filtering, splitting and census regions.

Lookup descriptions read ``City, ST: Airport Name``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightdeck.functions._util import as_col

# The 50 US state codes and DC.
US_STATE_CODES = (
    "AL AK AZ AR CA CO CT DE DC FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT NE NV NH "
    "NJ NM NY NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY"
).split()

# US census regions and their states (DC counts as South).
REGION_STATES = {
    "Northeast": "CT ME MA NH RI VT NJ NY PA".split(),
    "Midwest": "IL IN MI OH WI IA KS MN MO NE ND SD".split(),
    "South": "DE FL GA MD NC SC VA DC WV AL KY MS TN AR LA OK TX".split(),
    "West": "AZ CO ID MT NV NM UT WY AK CA HI OR WA".split(),
}


def _after_first_comma(desc: Column) -> Column:
    return F.when(F.instr(desc, ", ") > 0, F.get(F.split(desc, ", ", 2), 1))


def is_us_description(desc: Column | str) -> Column:
    """True when the two characters right after the first ``", "`` are a US
    state code or DC (case sensitive); false for null or anything else."""
    d = as_col(desc)
    state = F.substring(_after_first_comma(d), 1, 2)
    return F.coalesce(state.isin(*US_STATE_CODES), F.lit(False))


def us_place_city(desc: Column | str) -> Column:
    """City of a US description: the text before the first ``": "`` (all of it
    without one), then before its first ``", "``; untrimmed."""
    place = F.substring_index(as_col(desc), ": ", 1)
    return F.substring_index(place, ", ", 1)


def us_place_state(desc: Column | str) -> Column:
    """State of a US description: between the first ``", "`` and the first
    ``": "``; untrimmed."""
    place = F.substring_index(as_col(desc), ": ", 1)
    return _after_first_comma(place)


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _lookup_place(desc: Column) -> Column:
    return F.substring_index(desc, ":", 1)


def lookup_city(desc: Column | str) -> Column:
    """City for the airport dimension: the place before the first ``:``, cut at
    its last ``,`` and trimmed; the whole place when it has no comma."""
    place = _lookup_place(as_col(desc))
    return _strip(F.when(F.instr(place, ",") > 0, F.regexp_extract(place, r"^(.*),", 1)).otherwise(place))


def lookup_state(desc: Column | str) -> Column:
    """State for the airport dimension: the place after its last ``,``,
    trimmed; null without a comma."""
    place = _lookup_place(as_col(desc))
    return F.when(F.instr(place, ",") > 0, _strip(F.substring_index(place, ",", -1)))


def lookup_airport_name(desc: Column | str) -> Column:
    """Everything after the first ``:``, leading space kept; null without one."""
    d = as_col(desc)
    pos = F.instr(d, ":")
    return F.when(pos > 0, d.substr(pos + 1, F.length(d)))


def region_of_state(state: Column | str) -> Column:
    """Census region of a state code, null for anything else."""
    pairs = []
    for region, states in REGION_STATES.items():
        for s in states:
            pairs += [F.lit(s), F.lit(region)]
    return F.try_element_at(F.create_map(*pairs), as_col(state))
