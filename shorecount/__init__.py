"""Small-area population estimates and coastal flood exposure on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
