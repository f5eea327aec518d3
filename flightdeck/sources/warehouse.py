"""Writing and opening the Parquet flight warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_TABLES = ("airline", "airport", "flight", "delay", "cancellation")


def write_warehouse(tables: dict[str, DataFrame], path: str) -> dict[str, str]:
    """Write each table under ``path/<name>``, replacing earlier contents.

    The flight table is partitioned by year and month of ``flight_date`` so
    date-bounded reports read only the months they need.  Returns the written
    location of each table.
    """
    base = path.rstrip("/")
    written = {}
    for name, df in tables.items():
        target = f"{base}/{name}"
        writer = df
        if name == "flight":
            writer = df.withColumn("year", F.year("flight_date")).withColumn("month", F.month("flight_date"))
            # Each task gets about one shuffle block size of rows, from few months,
            # so what it sorts stays small; a busy month is spread over several tasks.
            (
                writer.hint("rebalance", "year", "month")
                .sortWithinPartitions("year", "month")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "static")
                .partitionBy("year", "month")
                .parquet(target)
            )
        else:
            writer.write.mode("overwrite").parquet(target)
        written[name] = target
    return written


def open_warehouse(spark: SparkSession, path: str, tables=WAREHOUSE_TABLES) -> dict[str, DataFrame]:
    """Read the stored tables and register each as a temporary view so they can
    be queried with ``spark.sql``."""
    base = path.rstrip("/")
    out = {}
    for name in tables:
        df = spark.read.parquet(f"{base}/{name}")
        df.createOrReplaceTempView(name)
        out[name] = df
    return out
