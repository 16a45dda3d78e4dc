"""Operators for preprocessing a text corpus for language model training.

Nothing else in the library imports this package. Its task code is pickled by value, so executors
need numpy, PyArrow and xxhash but do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
