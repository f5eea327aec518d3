"""Delivered export files read as a stream.

Each export layout lands in its own folder; the folders are read as Parquet
file streams (oldest files first) and appended by column name into the raw
flight layout, exactly as the batch reader does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.sources.tables import align_layouts

#: Files of a micro-batch for each core, unless a stream is told how many to take.
FILES_PER_CORE = 4


def layout_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One layout folder as a file stream.  The schema comes from the Parquet
    footers already in the folder (a metadata read, no data scan).  A micro-batch
    takes enough files to keep all cores busy, unless ``max_files_per_trigger`` is given."""
    if max_files_per_trigger is None:
        max_files_per_trigger = FILES_PER_CORE * spark.sparkContext.defaultParallelism
    schema = spark.read.parquet(folder).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def flight_stream(spark: SparkSession, folders: list[str], max_files_per_trigger: int | None = None) -> DataFrame:
    """All layout folders as one aligned raw flight stream."""
    return align_layouts(layout_stream(spark, f, max_files_per_trigger) for f in folders)
