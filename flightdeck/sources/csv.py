"""CSV exports: reading monthly files with differing headers, and writing.

Spark's CSV reader binds columns by position once a schema is given, while
monthly exports may list their columns in different orders.  The reader
therefore groups files by header line and reads each group with its own
header, then appends the groups by name into the raw flight layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flightdeck.sources.tables import align_layouts


def list_files(spark: SparkSession, path: str, glob: str = "*.csv") -> list[str]:
    """Paths of the files under ``path`` matching ``glob`` (metadata only; the
    binary-file source reads no content when only ``path`` is selected)."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path")
    return sorted(r.path for r in listing.collect())


def file_header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """Column names of one CSV file.  Without schema inference Spark reads only
    the file's first line for this."""
    return tuple(spark.read.option("header", True).csv(file).columns)


def read_monthly_csvs(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Every monthly CSV under ``path`` appended by column name into the raw
    flight layout.  Duplicated rows stay; columns a file lacks are null."""
    files = list_files(spark, path, glob)
    if not files:
        raise FileNotFoundError(f"no files matching {glob} under {path}")
    groups: dict[tuple[str, ...], list[str]] = {}
    for f in files:
        groups.setdefault(file_header(spark, f), []).append(f)
    frames = [
        spark.read.option("header", True).option("escape", '"').option("multiLine", False).csv(sorted(fs))
        for fs in groups.values()
    ]
    return align_layouts(frames)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One CSV table with a header and a declared schema; quoted fields may
    hold commas."""
    return spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, replacing earlier output."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)
