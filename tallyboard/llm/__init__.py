"""Operators that turn a text corpus into training data. No other subpackage depends on them.

Spark handles partitioning, shuffles and joins; within each task, NumPy processes batches of a few
megabytes.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
