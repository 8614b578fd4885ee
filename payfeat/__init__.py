"""payfeat: point-in-time payment features, lagged group ranks and feature selection on Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``payfeat.sources``   read and validate payment logs and raw payment files, write tables
* ``payfeat.functions`` column expressions shared by the jobs (day windows, codes, scores)
* ``payfeat.operators`` relational building blocks (snapshot joins, ranks, lagged windows,
  current-log resolution, distributed row index, folds, sampling, metrics)
* ``payfeat.plans``     whole jobs built from the operators (training sets, group ranks,
  feature selection, reports, batch and incremental builds)
* ``payfeat.streaming`` Structured Streaming ingestion of the payment log
* ``payfeat.jobs``      one function per job, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
