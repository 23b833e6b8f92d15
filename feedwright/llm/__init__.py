"""Operators that prepare a text corpus for language model training. Nothing else in the library imports them.

Each operator's docstring lists its required input columns. Any other columns are ignored.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
