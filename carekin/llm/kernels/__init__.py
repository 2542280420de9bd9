"""NumPy kernels that run in Spark tasks on bounded-size batches. Spark handles the partitioning.

These modules are pickled by value, so executors don't need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
