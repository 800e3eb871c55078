"""Football analytics on Spark: tracking, match events, a tactical model and live dashboards."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the NumPy helpers used in tasks are serialised with the task and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
