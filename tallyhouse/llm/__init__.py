"""Corpus preprocessing for language-model training: scoring, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. See its README for the operators and their shared conventions.
"""

import sys

from pyspark import cloudpickle

# Pickle the numpy kernels by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
