"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors need only the third-party libraries, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
