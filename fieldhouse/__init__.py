"""fieldhouse: team-season analytics on Spark.

Loads landed sports-feed responses, flattens and pivots them into
team-season tables, derives rate features, fits and compares regression
models for the season win ratio, and stores predictions. Every data-sized
step is a Spark DataFrame job.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Python tasks (vectorised UDFs, per-partition
# model updates) are shipped by value, so executors need no copy of this
# package on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
