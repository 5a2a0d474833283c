"""NumPy kernels that run inside Spark tasks, on a few megabytes of text or one tile of vectors at a time.

They are pickled by value with each task, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
