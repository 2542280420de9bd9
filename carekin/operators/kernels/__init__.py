"""NumPy kernels that run inside tasks, on bounded-size blocks that Spark builds and partitions.

The modules are pickled by value, so executors need NumPy and Arrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
