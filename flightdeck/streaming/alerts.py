"""Alerts for airport codes that appear in delivered files but have no row in
the US airport lookup.

Per micro-batch the stream is joined to the static US lookup (codes without a
row survive the anti join), usage is summarised per code, and codes never
alerted before are written as alerts.  Both outputs are written under the
batch id, replacing that batch's output on a replay, and the "never alerted
before" check only looks at earlier batches, so a restart neither repeats nor
loses an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from flightdeck.operators.airports import filter_us_airports
from flightdeck.streaming.sources import flight_stream


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    try:
        return spark.read.parquet(path).filter(F.col("batch_id") < batch_id)
    except AnalysisException:
        return None


def run_unmatched_airport_alerts(
    spark: SparkSession,
    folders: list[str],
    lookup: DataFrame,
    usage_path: str,
    alerts_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    us_codes = filter_us_airports(lookup).select(F.col("Code").alias("iata_code"))
    uses = flight_stream(spark, folders, max_files_per_trigger).select(
        F.explode(F.array("ORIGIN", "DEST")).alias("iata_code"), "received_at", "source_file"
    ).filter(F.col("iata_code").isNotNull())
    unmatched = uses.join(us_codes, "iata_code", "left_anti")

    def handle(batch: DataFrame, batch_id: int) -> None:
        usage = batch.groupBy("iata_code").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min(F.struct("received_at", "source_file")).alias("first"),
        ).select("iata_code", "n_rows", F.col("first.received_at").alias("first_seen"),
                 F.col("first.source_file").alias("first_file"))
        usage.persist()
        _write_partition(usage, usage_path, batch_id)
        earlier = _earlier(spark, alerts_path, batch_id)
        fresh = usage.select("iata_code", "first_seen", "first_file")
        if earlier is not None:
            fresh = fresh.join(earlier.select("iata_code"), "iata_code", "left_anti")
        _write_partition(fresh.withColumn("alerted_in_batch", F.lit(batch_id)), alerts_path, batch_id)
        usage.unpersist()

    query = (
        unmatched.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def unmatched_airport_summary(usage: DataFrame) -> DataFrame:
    """Per unmatched code: earliest sighting, its file (smallest name on a tie)
    and all uses as origin or destination."""
    per = usage.groupBy("iata_code").agg(
        F.min(F.struct("first_seen", "first_file")).alias("first"), F.sum("n_rows").alias("n_rows")
    )
    return per.select(
        "iata_code",
        F.col("first.first_seen").alias("first_seen"),
        F.col("first.first_file").alias("first_file"),
        F.col("n_rows").cast("long").alias("n_rows"),
    )


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return spark.read.parquet(alerts_path)
