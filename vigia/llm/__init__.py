"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` applies them to the
tables of a folder. Nothing else in ``vigia`` imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Task functions travel by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
