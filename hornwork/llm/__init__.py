"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
