from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from flightdeck.functions import parse_flight_date
from flightdeck.session import scratch_path
from flightdeck.sources import read_table
from flightdeck.streaming.daily import read_daily_carrier_delays, run_daily_carrier_delays
from flightdeck.streaming.ingest import ingest_flights, read_ingested


def test_every_row_is_counted_or_dropped_when_the_newest_files_come_first(spark, sf001):
    root = scratch_path(spark, "newest-first")
    tables = {t: read_table(spark, sf001, t) for t in ("ontime_legacy", "ontime_monthly")}
    folders = [f"{root}/landing/{t}" for t in tables]
    received = F.date_format("received_at", "yyyy-MM")
    months = {t: sorted((r[0] for r in rows.select(received).distinct().collect()), reverse=True) for t, rows in tables.items()}
    for turn in range(3):  # each turn restarts the stream; the last one lands all that is left
        for t, rows in tables.items():
            some = months[t][turn : turn + 1] if turn < 2 else months[t][2:]
            rows.where(received.isin(some)).coalesce(1).write.mode("append").parquet(f"{root}/landing/{t}")
        run_daily_carrier_delays(spark, folders, f"{root}/daily", f"{root}/checkpoint")

    legs, dropped = {}, {}
    for rows in tables.values():
        date = parse_flight_date("FL_DATE").cast("timestamp")
        arrival = F.coalesce("ARR_DELAY_NEW", F.lit(-1.0))
        late = (F.col("ARR_DEL15") == 1).cast("int")
        for day, carrier, number, origin, dep, *version in rows.select(
            date, "OP_UNIQUE_CARRIER", F.col("OP_CARRIER_FL_NUM").cast("string"), "ORIGIN", F.col("CRS_DEP_TIME").cast("int"),
            "received_at", arrival, F.col("CANCELLED").cast("int"), F.coalesce(late, F.lit(0)),
        ).collect():
            if day is None or carrier is None:
                continue
            if version[0] > day + timedelta(days=50):
                dropped[day.date(), carrier] = dropped.get((day.date(), carrier), 0) + 1
            else:
                leg = day.date(), carrier, number, origin, dep
                legs[leg] = max(legs.get(leg, version), version)
    want = {key: [0, 0, 0, n] for key, n in dropped.items()}
    for leg, version in legs.items():
        row = want.setdefault(leg[:2], [0, 0, 0, 0])
        row[0], row[1], row[2] = row[0] + 1, row[1] + version[2], row[2] + version[3]

    got = read_daily_carrier_delays(spark, f"{root}/daily").collect()
    assert {(r.flight_date, r.carrier): [r.n_flights, r.n_cancelled, r.n_delayed, r.dropped_late] for r in got} == want
    assert len(got) == len(want)


@pytest.mark.parametrize("run", [ingest_flights, run_daily_carrier_delays])
def test_a_batch_takes_a_file_for_every_core(spark, sf001, run):
    root = scratch_path(spark, "many-files")
    rows = read_table(spark, sf001, "ontime_legacy")
    rows.repartition(spark.sparkContext.defaultParallelism).write.parquet(f"{root}/landing")
    run(spark, [f"{root}/landing"], f"{root}/table", f"{root}/checkpoint")
    batches = spark.read.text(f"{root}/checkpoint/commits").select("_metadata.file_name").distinct()
    assert batches.count() == 1
    if run is ingest_flights:
        assert read_ingested(spark, f"{root}/table").count() == rows.count()
