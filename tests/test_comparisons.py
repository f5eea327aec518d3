"""Tables that compare months, carriers and airports."""

import datetime as dt
from itertools import product

import pytest

from flightdeck.operators import comparisons as C
from flightdeck.plans import comparisons as P
from flightdeck.sources import align_layouts
from tests.conftest import assert_same_rows

CASES = [(P.delay_cube, P.DELAY_CUBE_SQL), (P.adjusted_carrier_delays, P.ADJUSTED_CARRIER_DELAYS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, odd_dir, job, sql):
    for folder in (sf01, odd_dir):
        assert_same_rows(job(spark, folder), folder, sql)


def raw(spark, *rows):
    """Raw rows from (carrier, origin, departure, late, cancelled, flight number)."""
    kind = "OP_UNIQUE_CARRIER string, ORIGIN string, CRS_DEP_TIME int, ARR_DEL15 double, CANCELLED double, OP_CARRIER_FL_NUM int, FL_DATE string, ARR_DELAY_NEW double, received_at timestamp"
    made = [(*r, "2025-01-05", None if r[3] is None else 20.0 * r[3], dt.datetime(2025, 3, 1)) for r in rows]
    return align_layouts([spark.createDataFrame(made, kind)])


def test_every_level_of_the_cube_adds_up(spark, sf01):
    rows = P.delay_cube(spark, sf01).collect()
    (total,) = [r for r in rows if r[:3] == (None, None, None)]
    for kept in product([True, False], repeat=3):
        level = [r for r in rows if tuple(v is not None for v in r[:3]) == kept]
        for measure in ("n_flights", "n_cancelled", "n_late", "late_minutes"):
            assert sum(r[measure] for r in level) == pytest.approx(total[measure])


def test_cube_of_a_few_flights(spark):
    flights = raw(spark, ("AA", "ORD", 900, 1.0, 0.0, 1), ("AA", "ORD", 900, 1.0, 0.0, 1), ("AA", "LAX", 900, None, 1.0, 2), ("B6", "ORD", 900, 0.0, 0.0, 3), (None, "ORD", 900, 1.0, 0.0, 4))
    found = {r[:3]: r[3:] for r in map(tuple, C.delay_cube(flights).collect())}
    assert found[None, None, None] == (3, 1, 1, 20.0, 50.0)
    assert found["2025-01", "AA", "LAX"] == (1, 1, 0, 0.0, None)
    assert found[None, "AA", None] == (2, 1, 1, 20.0, 100.0)


def test_carriers_are_measured_by_their_own_departures(spark):
    """Half the evening flights are late whoever flies them, so flying in the evening is no fault."""
    evening = [(c, "ORD", 1800, float(k % 2), 0.0, k) for c in ("AA", "B6") for k in range(10)]
    morning = [("B6", "ORD", 800, 0.0, 0.0, k) for k in range(20)]
    found = {r.carrier: r for r in C.adjusted_carrier_delays(raw(spark, *evening, *morning)).collect()}
    assert (found["AA"].delay_rate, found["AA"].late_ratio) == (50.0, 1.0)
    assert found["B6"].late_ratio == 1.0 and found["AA"].adjusted_rate == pytest.approx(25.0)
    assert sum(r.expected_late for r in found.values()) == pytest.approx(sum(r.n_late for r in found.values()))
