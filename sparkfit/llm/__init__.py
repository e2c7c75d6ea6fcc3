"""Operators that turn a raw text collection into language-model training data.

Python functions of this package run inside Spark tasks.  They are sent to the executors
with each task (pickled by value), so the package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
