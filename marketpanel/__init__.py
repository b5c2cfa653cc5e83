"""A daily equity data lake on PySpark: prices, returns, risk factors and research on them."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy routines that run inside tasks by value, so executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
