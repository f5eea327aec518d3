"""Streaming ingestion of delivered files into the cleaned flight table.

The file sink commits each micro-batch's files in its own log together with
the source offsets in the checkpoint, so a stopped and restarted job resumes
after the last committed batch and never writes a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.operators.cleaning import clean_flights
from flightdeck.streaming.sources import flight_stream

LINEAGE_COLUMNS = ["source_file", "received_at"]


def ingest_flights(
    spark: SparkSession,
    folders: list[str],
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Clean every delivered row not yet ingested and append it to the
    cleaned flight table at ``table_path``; runs until the files present at
    start are processed."""
    cleaned = clean_flights(flight_stream(spark, folders, max_files_per_trigger), keep=LINEAGE_COLUMNS)
    query = (
        cleaned.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The cleaned table as committed by the stream (only files in the sink's
    commit log are read)."""
    return spark.read.parquet(table_path)
