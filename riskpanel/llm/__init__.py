"""Text corpus preparation for language models: filtering, deduplication, mixing and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with task closures and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
