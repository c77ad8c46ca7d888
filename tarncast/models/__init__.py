"""Model fitting. A fitted model is a table, with one row per site or other group."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy helpers that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
