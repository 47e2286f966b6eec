"""Operators for preparing language-model training text.

Each module holds one operator on DataFrames and the job that applies it to a
folder of tables.  Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions and fitted models travel with the job, so executors need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
