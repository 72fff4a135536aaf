"""flatbed: turn messy, nested client exports into clean relational tables with Spark.

Layers:

* ``flatbed.functions`` -- ``Column`` builders (text repairs, literal parsing, dates, amounts, CSV text).
* ``flatbed.operators`` -- ``DataFrame -> DataFrame`` operators built from those columns.
* ``flatbed.sources``   -- readers and writers: Parquet, CSV text, JDBC, export line tables.
* ``flatbed.plans``     -- end-to-end batch jobs and reports over the bronze and export tables.
* ``flatbed.streaming`` -- Structured Streaming versions of the ingest and flatten jobs.
"""

__version__ = "0.1.0"
