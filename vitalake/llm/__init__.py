"""Preprocessing of text corpora for language model training.

Operators take and return DataFrames. A document table has an integer ``doc_id`` and a ``text`` column.
When an operator passes its input columns through, an output column overwrites any input column of the
same name; no other column name collisions occur.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
