"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function over DataFrames with its own
parameters, and a thin ``(spark, base_dir)`` query that applies it to the
``documents`` table.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
