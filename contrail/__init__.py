"""contrail: flight-operations analytics on Apache Spark.

The library turns delivered flight records into cleaned tables, grouped
reports, data-quality profiles, a route network and statistical models
(k-means, least squares, logistic regression). Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
work is planned by Catalyst and runs on the executors; only small fitted
statistics (medians, centroids, p x p matrices) ever reach the Spark driver.

Layout:

* ``contrail.sources``   - reading the flight tables and CSV exports, saving results
* ``contrail.functions`` - column expressions and small numeric helpers
* ``contrail.operators`` - table-generic operators (quantiles, preparation, reports, models)
* ``contrail.plans``     - the named queries over a data folder, each ``(spark, data_dir) -> DataFrame``
* ``contrail.streaming`` - incremental versions of the ingest and summary jobs
"""

__version__ = "0.1.0"
