"""sensilab: sensor and device analytics as Spark DataFrame jobs.

The package turns raw device messages, document exports, log files and reader output into
statistics, filled time series, Fourier features, trained models and streaming alerts. Every
job is a DataFrame-in, DataFrame-out function; the heavy lifting runs on Spark executors.

Sub-packages:
    functions  column expressions (parsing, hashing, text) used by many jobs
    operators  reusable distributed operators (ordering, statistics, spectra, matrices)
    sources    readers and writers for documents, delimited trees, JSON arrays and exports
    models     Spark ML fits and a data-parallel dense network
    streaming  Structured Streaming jobs (subscribe, ingest, alerts, count windows)
    plans      the named jobs, each taking (spark, table_dir) and returning a DataFrame
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Python steps of a job travel with the code they need, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
