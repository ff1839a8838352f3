"""Modulation classification and link-quality analytics for radio (I/Q) recordings, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.5.0"

# Pickle executor-side helpers by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
