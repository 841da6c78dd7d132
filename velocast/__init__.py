"""velocast: car-sharing demand and weather analytics on Spark.

The package is organised by layer:

* ``sources``   - reading the hourly tables, CSV uploads and writing results.
* ``functions`` - column expressions: calendar parts, category codes, p-values.
* ``operators`` - DataFrame-to-DataFrame building blocks (latest versions,
  sampling, normalisation, reports, statistics, time series, models).
* ``plans``     - runnable jobs of the form ``job(spark, tables_dir, ...)``.
* ``streaming`` - Structured Streaming jobs.
"""

__version__ = "0.1.0"
