"""Spark jobs for ad-serving and keyed event feeds.

Functions of this package that run inside Python workers (prefix scans,
per-key folds, user-defined aggregates) are pickled by value, so executors
need only PySpark, pandas, NumPy and PyArrow, not an install of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
