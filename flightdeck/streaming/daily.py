"""Daily per-carrier flight, cancellation and late-arrival counts from a stream
of delivered files, with revisions and a lateness limit.

* A flight leg (date, carrier, flight number, origin, scheduled departure)
  counts once, through its current version: the latest ``received_at``, ties
  to the larger arrival delay.
* A row received more than ``lateness_days`` after midnight of its flight
  date is not counted; it is tallied as dropped instead.  That depends on the
  row alone, so files may arrive in any order and every row is in one of the two.

Three tables under one folder hold the state: ``legs`` (current versions),
``counts`` (flights per day and carrier) and ``dropped`` (rows that came too
late).  A micro-batch merges its rows into the flight months that it touches
and writes those months anew under its batch id; the highest batch id of a month
is the current one.  A replayed batch starts from the batches before it and
replaces its own output, so a restart never double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions import parse_flight_date
from flightdeck.streaming.sources import flight_stream

LEG_KEY = ["flight_date", "carrier", "flight_num", "origin", "crs_dep_hhmm"]
PARTITIONS = ["batch_id", "flight_month"]
SCHEMAS = {
    "legs": "flight_date date, carrier string, flight_num string, origin string, crs_dep_hhmm int, "
    "version struct<received_at: timestamp, arr_delay: double, cancelled: int, delayed: int>, "
    "batch_id long, flight_month string",
    "counts": "flight_date date, carrier string, n_flights long, n_cancelled long, n_delayed long, "
    "batch_id long, flight_month string",
    "dropped": "flight_date date, carrier string, dropped_late long, batch_id long, flight_month string",
}


def leg_rows(rows: DataFrame, lateness_days: int) -> DataFrame:
    """Key, version and lateness of each delivered row.  Versions compare by their
    fields in order, nulls lowest."""
    date = parse_flight_date("FL_DATE")
    limit = F.unix_micros(date.cast("timestamp")) + F.lit(lateness_days * 86_400_000_000)
    return rows.select(
        date.alias("flight_date"),
        F.col("OP_UNIQUE_CARRIER").alias("carrier"),
        F.col("OP_CARRIER_FL_NUM").cast("string").alias("flight_num"),
        F.col("ORIGIN").alias("origin"),
        F.col("CRS_DEP_TIME").cast("long").cast("int").alias("crs_dep_hhmm"),
        F.struct(
            F.col("received_at").cast("timestamp").alias("received_at"),
            F.col("ARR_DELAY_NEW").cast("double").alias("arr_delay"),
            F.coalesce(F.col("CANCELLED"), F.lit(0.0)).cast("int").alias("cancelled"),
            F.when(F.col("ARR_DEL15") == 1, 1).otherwise(0).alias("delayed"),
        ).alias("version"),
        (F.unix_micros("received_at") > limit).alias("is_late"),
        F.date_format(date, "yyyy-MM").alias("flight_month"),
    ).filter(F.col("flight_date").isNotNull() & F.col("carrier").isNotNull())


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{path}/{table}")


def _write(rows: DataFrame, path: str, table: str, batch_id: int) -> None:
    """Write one batch's part of a table, replacing what an earlier try left."""
    rows = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(f"{path}/{table}")


def _current(rows: DataFrame, months: list[str] | None = None) -> DataFrame:
    """The rows that the last batch of each month has written.  Only partition
    values are collected, one pair for each month."""
    if months is not None:
        rows = rows.where(F.col("flight_month").isin(months))
    last = rows.groupBy("flight_month").agg(F.max("batch_id").alias("batch_id")).collect()
    return rows.where(F.concat_ws("/", "flight_month", "batch_id").isin([f"{r.flight_month}/{r.batch_id}" for r in last]))


def merge_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Fold one micro-batch of ``leg_rows`` into the tables under ``path``."""
    spark = batch.sparkSession
    batch = batch.persist()
    late = batch.where("is_late").groupBy("flight_month", "flight_date", "carrier")
    _write(late.agg(F.count("*").alias("dropped_late")), path, "dropped", batch_id)

    columns = ["flight_month", *LEG_KEY]
    incoming = batch.where("NOT is_late").select(*columns, "version")
    months = [r.flight_month for r in incoming.select("flight_month").distinct().collect()]
    before = _current(_read(spark, path, "legs").where(F.col("batch_id") < batch_id), months)
    legs = before.select(*columns, "version").unionByName(incoming).groupBy(*columns).agg(F.max("version").alias("version"))
    _write(legs, path, "legs", batch_id)

    merged = _read(spark, path, "legs").where(F.col("batch_id") == batch_id)
    counts = merged.groupBy("flight_month", "flight_date", "carrier").agg(
        F.count("*").alias("n_flights"),
        F.sum("version.cancelled").alias("n_cancelled"),
        F.sum("version.delayed").alias("n_delayed"),
    )
    _write(counts, path, "counts", batch_id)
    batch.unpersist()


def run_daily_carrier_delays(
    spark: SparkSession,
    folders: list[str],
    path: str,
    checkpoint: str,
    lateness_days: int = 50,
    max_files_per_trigger: int | None = None,
) -> None:
    """Merge every delivered file not yet seen into the tables under ``path``."""
    for table, schema in SCHEMAS.items():  # so that the first batch finds them
        spark.createDataFrame([], schema).write.mode("append").partitionBy(*PARTITIONS).parquet(f"{path}/{table}")
    query = (
        leg_rows(flight_stream(spark, folders, max_files_per_trigger), lateness_days)
        .writeStream.foreachBatch(lambda batch, batch_id: merge_batch(batch, batch_id, path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_daily_carrier_delays(spark: SparkSession, path: str) -> DataFrame:
    """The daily table: one row per flight date and carrier with any row."""
    counts = _current(_read(spark, path, "counts")).drop(*PARTITIONS)
    dropped = _read(spark, path, "dropped").groupBy("flight_date", "carrier").agg(F.sum("dropped_late").alias("dropped_late"))
    both = counts.join(dropped, ["flight_date", "carrier"], "full")
    both = both.fillna(0, ["n_flights", "n_cancelled", "n_delayed", "dropped_late"])
    operated = F.col("n_flights") - F.col("n_cancelled")
    rate = F.when(operated != 0, F.col("n_delayed") / operated * 100.0)
    return both.select("flight_date", "carrier", "n_flights", "n_cancelled", "n_delayed", rate.alias("delay_rate"), "dropped_late")
