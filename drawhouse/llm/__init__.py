"""Operators that prepare a text corpus for training: filter, deduplicate, clean, score and mix.

Input columns are read by name (`doc_id`, `text`, ...); other columns are ignored or passed through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value with each task so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
