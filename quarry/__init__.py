"""quarry: Spark jobs for web access-log analytics and film-rating recommenders.

The package is a set of functions that take and return Spark DataFrames:

* ``quarry.sources``   readers and writers for raw logs, rating exports and catalogues
* ``quarry.functions`` column expressions (log-line fields, host rules, genre splitting)
* ``quarry.operators`` table operators (ranking, shares, grids, exact time splits, models)
* ``quarry.plans``     complete jobs, each a function of ``(spark, data_dir)``
* ``quarry.streaming`` Structured Streaming versions of the ingest and counting jobs
"""

__version__ = "0.1.0"
