"""flightdeck: airline on-time analytics on Spark.

Raw monthly on-time exports go in; a cleaned flight table, a small star-schema
warehouse, delay and cancellation reports, data-quality audits, streaming
ingestion and late-arrival models come out.  Everything is expressed as
DataFrame / Spark SQL / MLlib / Structured Streaming jobs so that the same code
runs on a laptop and on a large cluster.

Layout:

* ``functions``  column expressions (dates, clock times, codes, airports)
* ``sources``    reading the export layouts, CSV files and the warehouse
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, reports,
                 ranking, sampling, encoding, evaluation, models)
* ``streaming``  Structured Streaming jobs over delivered monthly files
* ``plans``      named jobs of ``(spark, data_dir) -> DataFrame`` over a folder
                 of Parquet tables
"""

__version__ = "0.1.0"
