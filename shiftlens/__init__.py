"""shiftlens: shift-aware score modelling on Spark.

Operators for predicting a bounded numeric outcome from student profile tables
with one free-text column, when the rows to be scored come from a different
population than the labelled rows. Everything runs as Spark DataFrame / MLlib
jobs; the driver only holds fitted parameters (coefficients, vocabularies,
small per-cohort tables).
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Tasks carry this package's functions and modules with them, so executors
# need no installed copy of the package (any submodule is covered).
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
