"""Training-data operators: decontamination, deduplication, mixing, token files, filters and neighbour search.

Each operator takes DataFrames and parameters; ``jobs`` applies them to whole tables.
Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with them, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
