"""Operators that prepare a text corpus for training language models."""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions by value, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
