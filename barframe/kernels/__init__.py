"""NumPy kernels that run inside Spark tasks on batches of bounded size.

Kernels are pickled by value with the task closure, so executors need NumPy, pandas and PyArrow but
do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
