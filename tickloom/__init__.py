"""Market-tick analytics on Spark: from raw ticker JSON through bronze and silver to gold tables."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle helpers used in Python tasks by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
