"""Fair clustering and frequency analysis for large tables and streams, on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the NumPy helpers with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
