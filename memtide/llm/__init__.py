"""Operators that prepare a text corpus for training a language model.

Nothing else in memtide depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need memtide installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
