import pytest

from flightdeck.operators.quality import repeated_row_audit
from flightdeck.plans import warehouse as P
from flightdeck.sources.warehouse import write_warehouse
from tests.conftest import assert_same_rows

CASES = [
    (P.align_monthly_layouts, P.ALIGN_MONTHLY_LAYOUTS_SQL),
    (P.clean_monthly_files, P.CLEAN_MONTHLY_FILES_SQL),
    (P.parse_flight_dates, P.PARSE_FLIGHT_DATES_SQL),
    (P.format_clock_times, P.FORMAT_CLOCK_TIMES_SQL),
    (P.validate_raw_flights, P.VALIDATE_RAW_FLIGHTS_SQL),
    (P.late_delivery_audit, P.LATE_DELIVERY_AUDIT_SQL),
    (P.repeated_row_audit, P.REPEATED_ROW_AUDIT_SQL),
    (P.dataset_profile, P.DATASET_PROFILE_SQL),
    (P.check_constraints, P.CHECK_CONSTRAINTS_SQL),
    (P.preview_flights, P.PREVIEW_FLIGHTS_SQL),
    (P.modelling_extract, P.MODELLING_EXTRACT_SQL),
    (P.airline_dim, P.AIRLINE_DIM_SQL),
    (P.airport_dim, P.AIRPORT_DIM_SQL),
    (P.unmatched_airports, P.UNMATCHED_AIRPORTS_SQL),
    (P.flight_fact, P.FLIGHT_FACT_SQL),
    (P.delay_fact, P.DELAY_FACT_SQL),
    (P.cancellation_fact, P.CANCELLATION_FACT_SQL),
    (P.load_flight_warehouse, P.LOAD_FLIGHT_WAREHOUSE_SQL),
    (P.filter_us_airports, P.FILTER_US_AIRPORTS_SQL),
    (P.prepare_us_airports, P.PREPARE_US_AIRPORTS_SQL),
    (P.parse_airport_lookup, P.PARSE_AIRPORT_LOOKUP_SQL),
    (P.upsert_flight_revisions, P.UPSERT_FLIGHT_REVISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_merge_is_idempotent_and_order_free(spark, odd_dir):
    from flightdeck.operators.revisions import current_legs, merge_revisions
    from flightdeck.sources import align_layouts, read_table

    legacy = align_layouts([read_table(spark, odd_dir, "ontime_legacy")])
    monthly = align_layouts([read_table(spark, odd_dir, "ontime_monthly")])
    forward = merge_revisions(merge_revisions(None, legacy), monthly)
    backward = merge_revisions(merge_revisions(None, monthly), legacy)
    twice = merge_revisions(forward, monthly)
    a = sorted(current_legs(forward).collect())
    assert a == sorted(current_legs(backward).collect())
    assert a == sorted(current_legs(twice).collect())


def test_a_month_is_written_by_few_tasks(spark, tmp_path):
    rows = spark.range(80).selectExpr("id", "date'2025-01-31' + cast(id % 2 as int) as flight_date").repartition(8)
    write_warehouse({"flight": rows}, str(tmp_path))
    written = spark.read.parquet(f"{tmp_path}/flight")
    assert len(written.inputFiles()) == 2
    assert {r.month: r["count"] for r in written.groupBy("month").count().collect()} == {1: 40, 2: 40}


def test_repeated_rows_are_grouped_after_they_are_dealt(spark, capsys):
    repeated_row_audit({"flights": spark.range(3).selectExpr("id", "'a.csv' as source_file")}).explain()
    assert "Aggregate" not in capsys.readouterr().out.split("Exchange")[-1]
