"""Operators that prepare text corpora for training language models.

Each operator takes a DataFrame of documents, reads only ``doc_id`` and ``text`` (other columns may have any
name), and returns one row per input row, including duplicate rows and rows with null ids.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
