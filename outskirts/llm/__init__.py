"""Operators that prepare a text corpus for training language models."""

import sys

from pyspark import cloudpickle

# Pickle the helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
