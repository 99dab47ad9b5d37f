"""Payment reconciliation and data quality on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task code by value, so executors need PyArrow and NumPy installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
