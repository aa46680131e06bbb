"""scanvox: LiDAR point-cloud analytics on Apache Spark.

The package ingests PLY scans and their lookups, publishes tables as JSON
messages, validates points in batch or with Structured Streaming, derives
distance and colour features, profiles the data and downsamples it to
per-voxel means.  Every step is a DataFrame transformation so that Catalyst
plans it and the work is spread across the cluster.

Layout:

* ``functions`` - column expressions (features, voxel keys, validation rules).
* ``operators`` - ``DataFrame -> DataFrame`` steps built from those columns.
* ``sources`` / ``sinks`` - readers and writers for tables, files and topics.
* ``streaming`` - the continuous message cleaner.
* ``plans`` - end-to-end jobs over a folder of stored tables.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# The Python code that runs inside tasks (PLY record decoding, colour-scale
# parsing) is pickled by value and shipped with each task, so executors do
# not need this package installed or on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
