"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions that run in Python tasks travel with the job, so that executors need the
# libraries these operators use but not this package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
