"""PySpark analytics for the exports and daily deliveries of a local-business review site."""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
