"""Prepare a text corpus for language model training: extract, filter, score, tokenize, shard.

Nothing else in the library imports this package. Its README.md describes the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
