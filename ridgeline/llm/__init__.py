"""Operators that prepare text corpora for training: cleaning, deduplication, filtering, mixing."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with their code, so workers don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
