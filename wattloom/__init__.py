"""Spark jobs that load, profile, aggregate and model half-hourly electricity readings."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's code by value, so executors only need the third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
