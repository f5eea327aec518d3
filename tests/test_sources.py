import glob
import shutil

from pyspark.sql import functions as F

from flightdeck.sources import csv as CSV
from flightdeck.sources.tables import RAW_FLIGHT_COLUMNS, align_layouts


def _month(spark, rows, schema, folder, name):
    """Write one monthly CSV file named ``name`` into ``folder``."""
    out = f"{folder}/_{name}"
    CSV.write_csv(spark.createDataFrame(rows, schema).coalesce(1), out)
    shutil.copy(glob.glob(f"{out}/part-*.csv")[0], f"{folder}/{name}")


def test_monthly_csvs_append_by_column_name(spark, tmp_path):
    folder = str(tmp_path / "monthly")
    # Current layout: a city name with a quoted comma and a missing delay.
    current = [
        ("1/5/2025 12:00:00 AM", "AA", 101, "BOS", "Boston, MA", "JFK", 930.0, None, 0.0),
        ("1/6/2025 12:00:00 AM", None, 7, "SEA", None, "PDX", 2400.0, 12.0, 1.0),
    ]
    _month(spark, current,
           "FL_DATE string, OP_UNIQUE_CARRIER string, OP_CARRIER_FL_NUM int, ORIGIN string, "
           "ORIGIN_CITY_NAME string, DEST string, CRS_DEP_TIME double, DEP_DELAY_NEW double, CANCELLED double",
           folder, "2025_01.csv")
    # Older layout: other column order, no city and no cancellation column.
    legacy = [("PDX", 1455.0, "2024-12-30", 55, "DL", "SEA", 3.5)]
    _month(spark, legacy,
           "DEST string, CRS_DEP_TIME double, FL_DATE string, OP_CARRIER_FL_NUM int, OP_UNIQUE_CARRIER string, "
           "ORIGIN string, DEP_DELAY_NEW double",
           folder, "2024_12.csv")
    got = CSV.read_monthly_csvs(spark, folder)
    assert [f.name for f in got.schema.fields] == [n for n, _ in RAW_FLIGHT_COLUMNS]
    want = align_layouts([
        spark.createDataFrame(current, "FL_DATE string, OP_UNIQUE_CARRIER string, OP_CARRIER_FL_NUM int, "
                              "ORIGIN string, ORIGIN_CITY_NAME string, DEST string, CRS_DEP_TIME double, "
                              "DEP_DELAY_NEW double, CANCELLED double"),
        spark.createDataFrame(legacy, "DEST string, CRS_DEP_TIME double, FL_DATE string, OP_CARRIER_FL_NUM int, "
                              "OP_UNIQUE_CARRIER string, ORIGIN string, DEP_DELAY_NEW double"),
    ])
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    boston = got.filter(F.col("ORIGIN") == "BOS").first()
    assert boston.ORIGIN_CITY_NAME == "Boston, MA" and boston.DEP_DELAY_NEW is None


def test_csv_round_trip_with_schema(spark, tmp_path):
    schema = "Code string, Description string"
    rows = [("BOS", "Boston, MA: Logan International"), ("XXX", None), ("SJU", 'San Juan, PR: "Luis" Munoz')]
    path = str(tmp_path / "lookup")
    CSV.write_csv(spark.createDataFrame(rows, schema), path)
    back = CSV.read_csv(spark, path, spark.createDataFrame([], schema).schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
