"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (any table, any
column names); ``queries`` applies them to a folder of corpus tables with
production parameters.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions, so workers need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
