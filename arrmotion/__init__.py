"""Recurring-revenue movement analysis and SQL-template retrieval jobs on Spark."""

import sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python workers (grouped-map and
# stateful pandas functions) are shipped by value, so executors do not need
# the package installed.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])
