"""Operators that prepare a text corpus for training a language model.

Each operator selects only the columns it needs, so other input columns never collide with its own.
Null text is always treated as an empty string. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that the library need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
