import pytest

from flightdeck.plans import reports as P
from tests.conftest import assert_same_rows

CASES = [
    (P.monthly_departure_delays, P.MONTHLY_DEPARTURE_DELAYS_SQL),
    (P.seasonal_departure_delays, P.SEASONAL_DEPARTURE_DELAYS_SQL),
    (P.regional_departure_delays, P.REGIONAL_DEPARTURE_DELAYS_SQL),
    (P.airport_delay_stats, P.AIRPORT_DELAY_STATS_SQL),
    (P.airline_delay_stats, P.AIRLINE_DELAY_STATS_SQL),
    (P.rank_airports_by_delay, P.RANK_AIRPORTS_BY_DELAY_SQL),
    (P.rank_airlines_by_delay, P.RANK_AIRLINES_BY_DELAY_SQL),
    (P.busiest_airport, P.BUSIEST_AIRPORT_SQL),
    (P.airlines_at_busiest_airport, P.AIRLINES_AT_BUSIEST_AIRPORT_SQL),
    (P.busiest_airport_summary, P.BUSIEST_AIRPORT_SUMMARY_SQL),
    (P.monthly_arrival_delays, P.MONTHLY_ARRIVAL_DELAYS_SQL),
    (P.hourly_delay_ripple, P.HOURLY_DELAY_RIPPLE_SQL),
    (P.airline_performance, P.AIRLINE_PERFORMANCE_SQL),
    (P.delay_causes_by_month, P.DELAY_CAUSES_BY_MONTH_SQL),
    (P.worst_airports, P.WORST_AIRPORTS_SQL),
    (P.cancellation_rates, P.CANCELLATION_RATES_SQL),
    (P.delay_correlations, P.DELAY_CORRELATIONS_SQL),
    (P.carrier_scorecard, P.CARRIER_SCORECARD_SQL),
    (P.monthly_delay_dashboard, P.MONTHLY_DELAY_DASHBOARD_SQL),
    (P.route_delay_ranking, P.ROUTE_DELAY_RANKING_SQL),
    (P.delay_by_weekday_hour, P.DELAY_BY_WEEKDAY_HOUR_SQL),
    (P.carrier_month_trend, P.CARRIER_MONTH_TREND_SQL),
    (P.cause_share_by_carrier, P.CAUSE_SHARE_BY_CARRIER_SQL),
    (P.route_dep_period_heatmap, P.ROUTE_DEP_PERIOD_HEATMAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_approx_quantiles_within_rank_error(spark, sf01):
    from tests.conftest import duck

    got = {r.origin: r for r in P.approx_delay_quantiles(spark, sf01).collect()}
    _, rows = duck(sf01, """
        WITH f AS (SELECT ORIGIN, DEP_DELAY_NEW FROM ontime_monthly WHERE coalesce(CANCELLED, 0) = 0
                   AND DEP_DELAY_NEW IS NOT NULL
                   UNION ALL SELECT ORIGIN, DEP_DELAY_NEW FROM ontime_legacy WHERE coalesce(CANCELLED, 0) = 0
                   AND DEP_DELAY_NEW IS NOT NULL)
        SELECT ORIGIN, list_sort(list(DEP_DELAY_NEW)) FROM f GROUP BY ORIGIN""")
    assert len(rows) == len(got)
    for origin, values in rows:
        r = got[origin]
        n = len(values)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (origin, q, v)
            assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark, sf01):
    from tests.conftest import duck

    got = {r.carrier: r for r in P.approx_distinct_routes(spark, sf01).collect()}
    _, rows = duck(sf01, """
        WITH f AS (SELECT * FROM ontime_monthly UNION ALL BY NAME SELECT * FROM ontime_legacy)
        SELECT OP_UNIQUE_CARRIER, count(*), count(DISTINCT (ORIGIN, DEST)), count(DISTINCT OP_CARRIER_FL_NUM),
               count(DISTINCT ORIGIN)
        FROM f WHERE OP_UNIQUE_CARRIER IS NOT NULL GROUP BY 1""")
    assert len(rows) == len(got)
    for carrier, n, routes, numbers, origins in rows:
        r = got[carrier]
        assert r.n_rows == n
        assert abs(r.n_routes - routes) <= 0.05 * routes
        assert abs(r.n_flight_numbers - numbers) <= 0.05 * numbers
        assert abs(r.n_origins - origins) <= 0.05 * origins
