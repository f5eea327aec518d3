"""Tables on how delays spread and change.  All flights built here are made up."""

import datetime as dt

import pytest

from flightdeck.operators import disruptions as D
from flightdeck.plans import comparisons as C
from flightdeck.plans import disruptions as P
from flightdeck.sources import align_layouts, read_raw_flights
from tests.conftest import assert_same_rows

JOBS = ["missed_connections", "recent_delay_features", "disruption_episodes", "delay_change_drivers", "delay_rate_restatements"]


@pytest.mark.parametrize("job", JOBS)
def test_matches_reference_sql(spark, sf01, odd_dir, job):
    for folder in (sf01, odd_dir):
        assert_same_rows(getattr(P, job)(spark, folder), folder, getattr(P, f"{job.upper()}_SQL"))


KIND = (
    "ORIGIN string, DEST string, CRS_DEP_TIME int, CRS_ARR_TIME int, DEP_DELAY_NEW double, ARR_DELAY_NEW double, ARR_DEL15 double, "
    "CANCELLED double, FL_DATE string, OP_UNIQUE_CARRIER string, OP_CARRIER_FL_NUM int, source_file string, received_at timestamp"
)


def raw(spark, *flights, day="2025-01-05"):
    """Raw rows from (origin, dest, departure, arrival, departure delay, arrival delay, cancelled)."""
    rows = [
        (*f[:6], None if f[5] is None else float(f[5] >= 15), float(f[6]), day, "AA", k, "a.csv", dt.datetime(2025, 3, 1)) for k, f in enumerate(flights)
    ]
    return align_layouts([spark.createDataFrame(rows, KIND)])


def test_connections_over_midnight(spark):
    into = ("LAX", "ORD", 2000, 2350, 0.0, 60.0, 0)
    outs = [("ORD", "JFK", 2359, 200, 0.0, 0.0, 0), ("ORD", "LAX", 2300, 100, 0.0, 0.0, 0)]
    assert D.missed_connections(raw(spark, into, *outs)).count() == 0
    late = ("LAX", "ORD", 1900, 2215, 0.0, 60.0, 0)  # 104 minutes to the first, and the other flies back
    (row,) = D.missed_connections(raw(spark, late, *outs)).collect()
    assert tuple(row) == ("ORD", "AA", 1, 0, 0, 0.0)
    (row,) = D.missed_connections(raw(spark, (*late[:5], 75.0, 0), *outs)).collect()
    assert tuple(row) == ("ORD", "AA", 1, 0, 1, 100.0)
    (row,) = D.missed_connections(raw(spark, (*late[:5], None, 1), *outs)).collect()
    assert tuple(row) == ("ORD", "AA", 1, 1, 0, 100.0)


@pytest.mark.parametrize("job", ["missed_connections", "recent_delay_features"])
def test_flights_are_read_once(spark, sf001, job):
    """What both sides of a connection, or all sums of delays, need comes from the stored legs."""
    files = getattr(D, job)(read_raw_flights(spark, sf001)).inputFiles()
    assert files and all("/legs-" in f for f in files)


def test_recent_delays_end_two_hours_before(spark):
    seen, after, edge = ("ORD", "JFK", 900, 1100, 60.0, 60.0, 0), ("ORD", "JFK", 901, 1100, 60.0, 0.0, 0), ("ORD", "JFK", 700, 800, 0.0, 0.0, 0)
    rows = {r.crs_dep_hhmm: r for r in D.recent_delay_features(raw(spark, seen, after, edge, ("ORD", "LAX", 1200, 1500, 0.0, 0.0, 0))).collect()}
    assert (rows[1200].n_departed, rows[1200].departed_mean_delay, rows[1200].n_arrived, rows[1200].arrived_mean_delay) == (1, 60.0, 0, None)


def test_delays_are_running_totals(spark, sf001, capsys):
    D.recent_delay_features(read_raw_flights(spark, sf001)).explain()
    frames = capsys.readouterr().out.split("specifiedwindowframe(")[1:]
    assert frames and all(f.startswith("RangeFrame, unboundedpreceding$()") for f in frames)


def test_effects_add_up_to_the_change(spark, sf01):
    months = {}
    for r in P.delay_change_drivers(spark, sf01).collect():
        months.setdefault(r.flight_month, []).append(r)
    assert months
    for rows in months.values():
        assert sum(r.mix_effect + r.rate_effect for r in rows) == pytest.approx(rows[0].total_change)


def test_last_restatement_is_the_current_rate(spark, sf01):
    last = {}
    for r in sorted(P.delay_rate_restatements(spark, sf01).collect(), key=lambda r: r.load_order):
        last[r.flight_month] = (r.n_flights, r.n_late, r.late_rate)
    cube = C.delay_cube(spark, sf01).where("flight_month IS NOT NULL AND carrier IS NULL AND origin IS NULL").collect()
    assert last == {r.flight_month: (r.n_flights, r.n_late, r.late_rate) for r in cube}


def test_rows_are_dealt_by_leg_once(spark, sf001, capsys):
    D.delay_rate_restatements(read_raw_flights(spark, sf001)).explain()
    assert capsys.readouterr().out.count("hashpartitioning(flight_date") == 1
